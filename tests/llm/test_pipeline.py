"""The pipeline's stages on small invented documents with columns named like the stages' own."""

import random

import pytest

import corpus_pipeline
from txlake.llm import packing
from txlake.session import materialize, scratch_dir

EXTRA = {"items": "i", "toxicity": "t", "quality_score": "q", "bits": "b", "start": "s", "held": "h", "component_id": "c"}


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Made-up documents: clean, toxic, copied, with a shared passage, with a benchmark item, and one with a million spaces."""
    rng = random.Random(8)
    folder = str(tmp_path_factory.mktemp("lake"))
    passage, item = prose(rng, 70), prose(rng, 30)
    texts = {n: prose(rng, 120) for n in range(40)}
    texts |= {n: f"{prose(rng, 60)} grobulous vexwad grobulous. {prose(rng, 40)}" for n in range(40, 60)}
    texts |= {60: texts[0], 61: f"{prose(rng, 90)}\n{passage}\n{prose(rng, 90)}", 62: f"{prose(rng, 90)}\n{passage}\n{prose(rng, 90)}",
              63: f"{prose(rng, 90)} {item} {prose(rng, 90)}", 64: f"{prose(rng, 20)}{' ' * 1_000_000}{prose(rng, 20)}", 65: None, 66: ""}
    rows = [(n, t, "en", "s", len(t or ""), *EXTRA.values()) for n, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)) \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, 1, int(40 <= n < 60)) for n in range(58)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_each_stage_takes_out_what_it_should_and_keeps_every_column(spark, lake):
    folder, texts, passage = lake
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone, work = docs.columns, [], scratch_dir(spark, "stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {row["doc_id"] for row in docs.collect()}
        docs = materialize(stage(spark, docs, folder), f"{work}/{name}")
        kept = {row["doc_id"]: row for row in docs.collect()}
        assert docs.columns == columns
        assert all(row[c] == value for row in kept.values() for c, value in EXTRA.items())
        gone.append(before - set(kept))
    # The two texts without words have equal fingerprints, so one of them stays.
    assert gone == [set(range(40, 60)), {60, 66}, set(), {63}]
    assert passage in kept[61]["text"] and passage not in kept[62]["text"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p["doc_id"] for row in packed for p in row["pieces"]} == set(kept)
    assert all(len(row["tokens"]) <= packing.CAPACITY for row in packed)
