"""Quality rules from cross-document line frequency, after basic rules on each text.

Navigation, banners and footers repeat over the documents of a host.  Every line
is normalised and hashed, the distinct documents holding it are counted per
host, lines above the host's limit count as boilerplate, and a document that
would lose most of its words with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import materialize, read_table, scratch_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_DOCUMENTS = 10
MAX_SHARE = 0.1
MAX_DOCUMENTS = 500
MAX_LOST = 0.5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FACTS = (f"doc_id long, host string, row_id long, text_hash long, {', '.join(f'{c} long' for c in COUNTS)}, "
         "lines array<struct<hash: long, words: int>>")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    pairs = ids[:-1] * len(numbers) + ids[1:]
    order = np.argsort(pairs, kind="stable")
    ranks = np.empty(len(pairs), np.int64)
    ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
    windows = ranks[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= again
    return int(covered.sum())


def text_facts(text: bytes) -> tuple[int, int, int, int, int, dict[int, int]]:
    """Word, word character, symbol, repeated line and repeated word counts, and words per distinct normalised line."""
    words = text.split()
    word_chars = len(text.translate(None, SPACES + CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    seen, repeats, lines = set(), 0, {}
    for line in text.split(b"\n"):
        parts = line.lower().split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(parts)
    return len(words), word_chars, symbols, repeats, repeated_words(words), lines


def document_facts(docs: DataFrame) -> DataFrame:
    """One row of facts per row of ``docs`` (``doc_id``, ``host``, ``text``); a NULL text has no words."""

    kind = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or b""
                *counts, lines = text_facts(text)
                rows.append((row_id, xxhash.xxh64_intdigest(text) - (1 << 63), *counts,
                             [{"hash": h, "words": w} for h, w in lines.items()]))
                row_id += 1
            if rows:
                *longs, lines = zip(*rows)
                columns = [batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in longs), pa.array(lines, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "host", "row_id", "text_hash", *COUNTS, "lines"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("host", F.lit("")).alias("host"), F.col("text").cast("binary").alias("text")
    return docs.select(*columns).mapInArrow(run, FACTS)


def frequent_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE,
                   max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host`` and ``hash`` of lines held by more distinct documents of their host than its limit.

    The limit is ``max_share`` of the host's distinct documents, ``min_documents``
    at least and ``max_documents`` at most: a banner on part of a very large host
    is boilerplate too.  Exact copies of a text count as one document, so copying a page
    does not turn its own lines into boilerplate.
    """
    texts = lines.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    held = lines.select("host", "hash", "text_hash").distinct().groupBy("host", "hash").agg(F.count("*").alias("holders"))
    limit = F.least(F.greatest(F.lit(min_documents), F.col("documents") * max_share), F.lit(max_documents))
    return held.where(F.col("holders") > min_documents).join(texts, "host").where(F.col("holders") > limit).select("host", "hash")


def apply_quality_rules(docs: DataFrame, folder: str, max_lost: float = MAX_LOST) -> DataFrame:
    """The facts of every document, ``lost_words``, ``base_failed`` and the verdict ``kept``.

    ``docs`` has ``doc_id``, ``host`` and ``text``.  Facts are written once under
    ``folder`` and read back, as both the line counts and the verdicts need them.
    Repeated rows are judged one by one; a document without lines loses nothing.
    """
    facts = materialize(document_facts(docs), f"{folder}/facts")
    lines = facts.select("row_id", "host", "text_hash", F.inline("lines"))
    lost = (lines.join(frequent_lines(lines), ["host", "hash"], "left_semi")
            .groupBy("row_id").agg(F.sum("words").alias("lost_words")))
    words, repeats = F.col("n_words"), F.col("n_repeat_words")
    return (facts.drop("lines", "text_hash", "host").join(lost, "row_id", "left").drop("row_id")
            .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * words)))


def remove_frequent_lines(docs: DataFrame, folder: str, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` (one row per id) without the lines above their host's limit."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("at", "line"))
    key = F.trim(F.regexp_replace(F.lower("line"), r"[ \t\x0B\f\r]+", " "))
    lines = materialize(split.withColumn("hash", F.when(key != "", F.xxhash64(key))), f"{folder}/lines")
    frequent = frequent_lines(lines.where("hash is not null"), min_documents, max_share).withColumn("cut", F.lit(True))
    left = F.when(F.col("cut").isNull(), F.struct("at", "line"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(left)), lambda x: x["line"]), "\n")
    return lines.join(frequent, ["host", "hash"], "left").groupBy("doc_id").agg(joined.alias("text"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every document, its ``source`` being the host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    judged = apply_quality_rules(docs, scratch_dir(spark, "line-quality"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words")
