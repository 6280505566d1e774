"""Corpus operators on small invented rows: brute-force results, odd rows and empty tables."""

import collections
import random
import re
import zlib
from difflib import SequenceMatcher

import pytest
import xxhash
from pyspark.sql import functions as F

from txlake.llm import decontamination, licences, line_frequency, packing, passages, quality, simhash, toxicity
from txlake.llm.components import connected_components
from txlake.session import scratch_dir

SCHEMA = "doc_id long, text string, host string, id long, bits string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def sentences(rng, n):
    """Invented text: sentences of six to twenty random words."""
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(rng.randint(6, 20))) + "." for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [sentences(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " extra.", None, "", " \n\t ", "one", "word " * 9000, texts[2].replace(" ", "\n", 3)]
    return [(n, t, f"h{n % 3}", None if n % 2 else 7, "x") for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def roots_of(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(35)] + [(n, n + 1) for n in range(100, 112)]
    links = spark.createDataFrame([*pairs, (4, 4), (None, 1)], "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(links, scratch_dir(spark, "cc")).collect()}
    assert got == roots_of((a, b) for a, b in pairs if a != b)


def plain_fingerprint(text):
    words = WORD.findall((text or "").lower())
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_all_pairs(spark, docs, rows):
    got = simhash.near_duplicates(docs, scratch_dir(spark, "simhash")).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    expected = roots_of((a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(rows) + 2
    assert all(r["bits"] % 2**64 == prints[r["doc_id"]] and r["component_id"] == expected[r["doc_id"]] for r in got)


def test_simhash_parts_do_not_change_the_links(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ (1 << rng.randint(0, 63)) for v in list(values)[:80]}
    ids = {n: v for n, v in enumerate(sorted(values))}
    table = spark.createDataFrame([(n, v - 2**64 if v >> 63 else v) for n, v in ids.items()], "id long, bits long")
    expected = roots_of((a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= 4)
    for part_rows in (400_000, 7):
        found = [tuple(r) for r in simhash.links(table, part_rows=part_rows).collect()]
        assert roots_of(found) == expected


def test_pasted_passages_are_found_and_other_text_is_left_alone(spark):
    rng = random.Random(3)
    passage = sentences(rng, 6)
    edited = passage.replace(passage.split()[30], "changed", 1)
    texts = {n: sentences(rng, 12) for n in range(12)}
    for n, piece in ((3, passage), (5, passage), (8, edited)):
        texts[n] = f"{texts[n]} {piece} {sentences(rng, 2)}"
    table = spark.createDataFrame([*texts.items(), (20, None), (21, "")], "doc_id long, text string")
    found = passages.repeated_passages(table, scratch_dir(spark, "passages"))
    spans = found.collect()
    assert {r["doc_id"] for r in spans} == {3, 5, 8}
    assert all((r["doc_id"] == 3) == r["kept"] and r["first_doc_id"] == 3 for r in spans)
    left = {r["doc_id"]: r["text"] for r in passages.remove_passages(table, found).collect()}
    assert set(left) == {*texts, 20, 21} and left[3] == texts[3] and left[0] == texts[0]
    assert len(left[5]) < len(texts[5]) - len(passage) * 0.7 and texts[5][:200] == left[5][:200]


def test_passages_are_found_in_any_layout_and_up_to_their_edges(spark):
    rng = random.Random(8)
    plain = lambda n: sentences(rng, n).replace(".", "").split()
    lines = lambda words: "\n".join(" ".join(words[n:n + 4]) for n in range(0, len(words), 4))
    verse, long_line, middle = plain(12)[:60], plain(12)[:60], f"{' '.join(plain(4)[:14])}. {' '.join(plain(4)[:23])}. {' '.join(plain(4)[:14])}"
    texts = {}
    for n in (0, 10):
        texts[n] = f"{lines(plain(3)[:17 + n // 10])}\n{lines(verse)}\n{lines(plain(3)[:18])}"
        texts[n + 1] = " ".join([*plain(9)[:50 + n], *long_line, *plain(9)[:40]])
        texts[n + 2] = f"{sentences(rng, 5)} {' '.join(plain(2)[:6])} {middle} {' '.join(plain(2)[:6])}. {sentences(rng, 5)}"
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = passages.repeated_passages(table, scratch_dir(spark, "layouts"))
    assert {r["doc_id"] for r in found.collect()} == set(texts)
    left = {r["doc_id"]: r["text"].split() for r in passages.remove_passages(table, found).collect()}
    for n, passage in enumerate((verse, long_line, middle.split())):
        assert left[n] == texts[n].split()
        assert len(left[n + 10]) == len(texts[n + 10].split()) - len(passage)


def test_large_bands_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART_ROWS", 3)
    sets = {n: list(range(n, n + 30)) for n in range(0, 12)} | {50: list(range(500, 530))}
    hashes = spark.createDataFrame(list(sets.items()), "content long, hashes array<long>")
    meeting = hashes.select(F.lit(1).cast("long").alias("band"), "content", F.lit(len(sets)).cast("long").alias("size"))
    links = [tuple(r) for r in passages.verified_links(meeting, hashes).collect()]
    assert roots_of(links) == {n: 0 for n in range(12)}


def test_empty_tables_give_empty_results(spark, nothing):
    folder = scratch_dir(spark, "nothing")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.train(nothing, labels) is None and quality.train(nothing, labels) is None
    results = [simhash.near_duplicates(nothing, f"{folder}/1"), passages.repeated_passages(nothing, f"{folder}/3"),
               line_frequency.apply_quality_rules(nothing, f"{folder}/2"), packing.pack(nothing), licences.scan(nothing),
               toxicity.score(nothing, None), quality.score(nothing, None), decontamination.contained_items(nothing, items, f"{folder}/10")]
    assert [r.count() for r in results] == [0] * len(results)


def test_every_token_is_packed_once(docs, rows):
    sequences = packing.pack(docs, capacity=64).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    held = collections.defaultdict(list)
    for s in sequences:
        assert len(s["tokens"]) <= 64
        for p in s["pieces"]:
            ids = s["tokens"][p["offset"]:p["offset"] + p["length"]]
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)) == p["ids_crc32"]
            held[p["doc_id"]].append((p["start"], ids))
        assert sum(p["length"] for p in s["pieces"]) == len(s["tokens"])
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer.from_file(f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc_id, text, *_ in rows[2:]:
        assert [i for _, ids in sorted(held[doc_id]) for i in ids] == [*own.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(len(s["tokens"]) for s in sequences) > 0.9 * 64 * len(sequences)


def test_line_facts_match_plain_counting(spark, docs, rows):
    got = {r["doc_id"]: r for r in line_frequency.apply_quality_rules(docs, scratch_dir(spark, "lines")).collect()}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_boilerplate_lines_are_cut_and_depleted_documents_rejected(spark):
    rng = random.Random(4)
    banner = "home news contact " * 20
    texts = [(n, "h", f"{banner}\n{sentences(rng, 20)}") for n in range(30)] + [(99, "h", f"{banner}\n{' '.join(sentences(rng, 1).split()[:5])}")]
    table = spark.createDataFrame(texts, "doc_id long, host string, text string")
    kept = {r["doc_id"]: (r["lost_words"], r["base_failed"]) for r in line_frequency.apply_quality_rules(table, scratch_dir(spark, "cut")).collect()}
    assert all(lost == 60 for lost, _ in kept.values())
    left = {r["doc_id"]: r["text"] for r in line_frequency.remove_frequent_lines(table, scratch_dir(spark, "cut")).collect()}
    assert left == {n: t.split("\n")[1] for n, _, t in texts}


def test_verdicts_from_frequent_lines_match_plain_counting(spark):
    rng = random.Random(12)
    common = [sentences(rng, 4) for _ in range(5)]
    texts = [(n, rng.choice("gh"), "\n".join([*rng.choices(common, k=rng.randrange(5)), sentences(rng, rng.randrange(2, 14))])) for n in range(90)]
    texts += [(200 + n, "h", texts[0][2]) for n in range(40)]  # copies count as one document
    tidy = lambda line: " ".join(line.lower().split())
    lost = {}
    for n, host, text in texts:
        others = {t for _, h, t in texts if h == host}
        limit = max(line_frequency.MIN_DOCUMENTS, line_frequency.MAX_SHARE * len(others))
        frequent = {line for line in common if sum(tidy(line) in map(tidy, t.split("\n")) for t in others) > limit}
        lost[n] = sum(len(line.split()) for line in text.split("\n") if line in frequent)
    got = line_frequency.apply_quality_rules(spark.createDataFrame(texts, "doc_id long, host string, text string"), scratch_dir(spark, "kept")).collect()
    assert {r["doc_id"]: r["lost_words"] for r in got} == lost
    assert {r["doc_id"]: r["kept"] for r in got} == {r["doc_id"]: not r["base_failed"] and lost[r["doc_id"]] <= r["n_words"] / 2 for r in got}
    assert {r["kept"] for r in got if not r["base_failed"]} == {True, False}


def test_a_line_on_part_of_a_very_large_host_is_frequent(spark):
    rows = spark.range(10000).selectExpr("'h' AS host", "id AS text_hash", "explode(IF(id < 900, array(1L, id + 10), array(id + 10))) AS hash")
    assert [r["hash"] for r in line_frequency.frequent_lines(rows).collect()] == [1]
    assert line_frequency.frequent_lines(rows, max_documents=900).count() == 0


def test_benchmark_items_are_found_by_containment(spark):
    rng = random.Random(6)
    items = {n: " ".join(sentences(rng, 3).split()[:size]) for n, size in enumerate((3, 5, 12, 40))}
    texts = [(1, f"{sentences(rng, 40)} {items[3].upper()} {sentences(rng, 4)}"), (2, f"{sentences(rng, 2)}, {items[2]}; {items[1]}"),
             (3, items[0]), (4, " ".join(items[3].split()[:20])), (5, None), (6, "")]
    found = decontamination.contained_items(spark.createDataFrame(texts, "doc_id long, text string"),
                                            spark.createDataFrame([*items.items(), (9, None), (None, "a b")], "item_id long, text string"),
                                            scratch_dir(spark, "leaks"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 3), (2, 2), (2, 1), (3, 0)}


def test_licence_names_and_notices(spark):
    notice = "x y. Licensed under the Apache License, Version 2.0. End"
    mit = licences.TEMPLATES[3][2]
    table = spark.createDataFrame([(1, notice), (2, f"intro {mit} outro"), (3, "CC BY, mit\nlicense"), (4, None), (5, "licensed under version 2")],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in licences.scan(table).collect()}
    assert (got[1]["base_labels"], got[1]["labels"], got[1]["first_word"], got[1]["score"]) == ("apache", "apache,apache-2.0", 5, 1.0)
    assert (got[2]["base_labels"], got[2]["labels"], got[2]["n_base"]) == ("", "mit", 0)
    assert (got[3]["labels"], got[3]["first_word"], got[3]["last_word"]) == ("cc-by,mit", 0, 2)
    assert [(got[n]["labels"], got[n]["score"]) for n in (4, 5)] == [("", 0.0)] * 2


def test_edited_notices_are_found_where_comparing_every_place_finds_them(spark):
    mit = licences.TEMPLATES[3][2]
    table = [(1, mit.replace("to any person", "to any other person")), (2, mit.replace("without restriction", "with restriction")), (3, mit[:200])]
    scanned = licences.scan(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in scanned} == {1: "mit", 2: "", 3: ""}

    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(300)}"
    notices = [(f"n{n}", (), " ".join(word() for _ in range(size))) for n, size in enumerate((6, 12, 25, 60))]
    texts = []
    for n in range(80):
        label, _, wording = rng.choice(notices)
        words = wording.split()
        for _ in range(rng.choice((0, 0, 1, len(words) // 2))):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice(([], [word()], [words[at], word()]))
        texts.append((n, " ".join([*(word() for _ in range(rng.randrange(40))), *words, *(word() for _ in range(rng.randrange(40)))])))

    def found(text, wording):
        words, notice = text.split(), wording.split()
        windows = (words[at:at + len(notice) * 5 // 4 + 2] for at in range(len(words)))
        return any(sum(b.size for b in SequenceMatcher(None, notice, w, autojunk=False).get_matching_blocks()) >= licences.COVERAGE * len(notice) for w in windows)

    got = {r["doc_id"]: r["labels"] for r in licences.scan(spark.createDataFrame(texts, "doc_id long, text string"), notices).collect()}
    assert got == {n: ",".join(label for label, _, wording in notices if found(text, wording)) for n, text in texts}


def test_classifiers_tell_marked_texts_apart():
    rng = random.Random(8)
    plain = [sentences(rng, 8) for _ in range(160)]
    # Invented insults and symbol junk for the test.
    rude = [t.replace(" ", " dreadfulfool ", 4) if n % 4 == 0 else t for n, t in enumerate(plain)]
    model = toxicity.load(toxicity.fit(rude[:120], [int(n % 4 == 0) for n in range(120)]))
    assert [toxicity.probability(t, model) >= toxicity.THRESHOLD for t in rude[120:]] == [n % 4 == 0 for n in range(120, 160)]
    junk = [t.replace(" ", "*** ") if n % 4 == 0 else t for n, t in enumerate(plain)]
    model = quality.load(quality.fit(junk[:120], [int(n % 4 != 0) for n in range(120)]))
    assert [quality.probability(t.encode(), model) >= 0.5 for t in junk[120:]] == [n % 4 != 0 for n in range(120, 160)]


def test_few_toxic_texts_are_enough_and_stay_in_the_sample(spark):
    rng = random.Random(12)
    # Invented texts: every hundredth holds a made-up insult.
    texts = [sentences(rng, 4) + (" you utter grobblewock" if n % 100 == 0 else "") for n in range(1000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 100 == 0)) for n in range(800)], "doc_id long, toxic int")
    model = toxicity.load(toxicity.train(table, labels, rows=200))
    assert [n for n in range(800, 1000) if toxicity.probability(texts[n], model) >= toxicity.THRESHOLD] == [800, 900]


def test_factorisation_machine_sums_all_pairs():
    import numpy as np
    rng = np.random.default_rng(0)
    ids, x, weights, factors = np.array([3, 1, 5]), rng.random(3), rng.random(8), rng.random((8, 4))
    raw, _ = quality.margins(ids, x, np.array([0]), 0.5, weights, factors)
    pairs = sum(factors[ids[i]] @ factors[ids[j]] * x[i] * x[j] for i in range(3) for j in range(i))
    assert raw[0] == pytest.approx(0.5 + weights[ids] @ x + pairs)


def test_similar_paragraphs_match_all_pairs_and_templates_stay_cheap():
    rng = random.Random(4)
    template = set(range(60))
    sets = [{*rng.sample(sorted(template), rng.randint(40, 60)), *(rng.randrange(1000) for _ in range(rng.randint(0, 20)))} for _ in range(300)]
    sets += [set(rng.choices(range(30), k=rng.randint(1, 12))) for _ in range(100)] + sets[:5]
    near = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = list(passages.similar(list(range(len(sets))), sets))
    assert roots_of(found) == roots_of(near) and set(found) <= {*near, *((b, a) for a, b in near)}

    def compared(n):
        """Comparisons among n paragraphs that share two thirds of a template."""
        class Counted(set):
            calls = 0

            def __and__(self, other):
                Counted.calls += 1
                return set.__and__(self, other)

        list(passages.similar(list(range(n)), [Counted({*range(40), *range(100 + 20 * k, 120 + 20 * k)}) for k in range(n)]))
        return Counted.calls

    assert compared(2000) == compared(1000) == 0
