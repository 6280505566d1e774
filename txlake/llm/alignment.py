"""Aligns the tokens that two vocabularies make of the same text.

Both sequences of tokens cover the same bytes.  Sorted by where they start, with
the furthest end so far kept alongside, they fall into groups: a new one begins
where a token starts at or after that end.  Within a group, every token of one
side is linked to the tokens of the other that share a byte with it.
Documents are laid end to end, so one pass aligns many of them.

How often two tokens are linked in the whole corpus shows which token of the
other vocabulary stands for a given one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txlake.llm.packing import encode, encoding
from txlake.session import materialize, read_table, scratch_dir

CHUNK = 1 << 19  # characters of text that is aligned at a time
COMMON_SHARE = 1_000_000  # pairs with one in so many links are common, so there are no more common pairs than this
SEPARATORS = b",|;"  # between tokens of one side, the two sides of a group, and groups
WORD = re.compile(" *[^ ]+| +")
REMEMBERED = 200_000  # words kept in memory by a worker
LONGEST_REMEMBERED = 64
COLUMNS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>"


class Words(dict):
    """Maps a word with the spaces before it to the bytes of its ids, as no piece reaches over the end of a word."""

    def __init__(self, model: bytes):
        super().__init__()
        self.vocabulary = SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> bytes:
        # The library puts a space in front, but not of an empty text.
        found = self.vocabulary.encode(word[1:]) if word != " " else [self.vocabulary.piece_to_id("▁")]
        ids = np.array(found, np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Vocabularies:
    """A byte-level vocabulary A and one with pieces B, with the bytes and the written ids of their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.definition, self.words = definition, Words(model)
        a, b = encoding(definition), self.words.vocabulary
        self.a_bytes = [a.decode_single_token_bytes(n) for n in range(a.n_vocab)]
        pieces = [b.id_to_piece(n) for n in range(b.vocab_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, side)), np.int32) for side in (self.a_bytes, self.b_bytes))
        self.written = [b"%d%c" % (n, s) for s in SEPARATORS for n in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none unless both spell a space and the text."""
        if text:
            spelled = " " + text
            a = encode(spelled, self.definition, special=False).view(np.int32)
            b = np.frombuffer(b"".join(map(self.words.__getitem__, WORD.findall(spelled))), np.int32)
            # Bytes are never lost by A; B may write a character in another way.
            if b"".join(map(self.b_bytes.__getitem__, b.tolist())) == spelled.encode():
                return a, b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


@lru_cache(1)
def vocabularies(definition: str, model: bytes) -> Vocabularies:
    """Both vocabularies, kept by a worker from task to task."""
    return Vocabularies(definition, model)


def align(known: Vocabularies, texts: list[str | None]) -> dict[str, pa.Array]:
    """Counts, written groups and links of each text."""
    sides = [known.encode(text) for text in texts]
    a, b = (np.concatenate(side) for side in zip(*sides))
    n_a, n_b = (np.array(list(map(len, side))) for side in zip(*sides))
    doc_a, doc_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    a_ends, b_ends = known.a_sizes[a].cumsum(dtype=np.int32), known.b_sizes[b].cumsum(dtype=np.int32)
    a_starts, b_starts = a_ends - known.a_sizes[a], b_ends - known.b_sizes[b]

    # Groups: tokens of both sides by start, cut where one starts at the furthest end so far.
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort([starts])
    reached = np.maximum.accumulate(ends[order])
    first = np.append(True, starts[order][1:] >= reached[:-1])[:len(order)]
    group = np.empty(len(order), np.int32)
    group[order] = first.cumsum(dtype=np.int32) - 1
    n_groups = np.bincount(np.concatenate([doc_a, doc_b])[order][first], minlength=len(texts))

    # Groups as text: each id with the sign that follows it.
    side = np.repeat(np.array([0, 1], np.int8), [len(a), len(b)])
    order = np.lexsort([side, group])
    next_side, next_group = np.append(side[order][1:], 0), np.append(group[order][1:], -1)
    sign = np.where(next_group != group[order], 2, (next_side != side[order]).astype(int))
    written = list(map(known.written.__getitem__, (np.concatenate([a, b])[order] + sign * (len(known.written) // 3)).tolist()))
    cuts = np.append(0, (n_a + n_b).cumsum()).tolist()
    groups = [b"".join(written[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]

    # Links: for each token of A, the tokens of B from the first that ends after its start to the last that starts before its end.
    low, high = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    times = high - low
    n_links = np.bincount(doc_a, times, minlength=len(texts)).astype(np.int64)
    met = np.arange(times.sum()) + np.repeat(low - times.cumsum() + times, times)
    keys, times = np.unique(np.repeat(doc_a << 40 | a.astype(np.int64) << 20, times) | b[met], return_counts=True)
    pairs = pa.StructArray.from_arrays(
        [pa.array((keys >> 20 & 0xFFFFF).astype(np.int32)), pa.array((keys & 0xFFFFF).astype(np.int32)), pa.array(times.astype(np.int32))], ["a", "b", "times"])
    offsets = np.searchsorted(keys >> 40, np.arange(len(texts) + 1)).astype(np.int32)
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "n_links": pa.array(n_links),
            "groups": pa.array(groups, pa.binary()).cast(pa.string()), "links": pa.ListArray.from_arrays(offsets, pairs)}


def aligned(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Groups and links of every row of ``docs``, which is numbered by ``row``.

    ``first`` is the file of a byte-level vocabulary A and ``second`` that of a
    vocabulary B with pieces, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.  ``groups``
    reads ``a1,a2|b1;a3|b2,b3``.  ``links`` counts each pair of tokens that share
    a byte.  A text that is NULL, empty, or that B cannot spell exactly has no
    tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(second or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        files = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, next_row = vocabularies(*files), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = np.append(0, np.cumsum([len(text.as_py() or "") for text in batch.column("text")]))
            start = 0
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + CHUNK, "right")) - 1)
                part = batch.slice(start, end - start)
                rows = pa.array(np.arange(next_row, next_row + len(part)))
                yield pa.RecordBatch.from_pydict({"row": rows, "doc_id": part.column("doc_id")} | align(known, part.column("text").to_pylist()))
                start, next_row = end, next_row + len(part)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COLUMNS)


def link_counts(found: DataFrame) -> DataFrame:
    """``a``, ``b``, how many links of the corpus join them, and whether no other ``a`` is linked to that ``b`` more often."""
    counts = found.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def link_support(found: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` with links, ``n_best`` of them that are the best of their B token, and ``count_sum``, the sum of their counts.

    Counts of common pairs go to every task; only links of rarer pairs are shuffled.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    common, rare = (counts.where(test) for test in (F.col("count") * COMMON_SHARE >= total, F.col("count") * COMMON_SHARE < total))
    links = found.select("row", F.inline("links"))
    joined = links.join(F.broadcast(common), ["a", "b"]).unionByName(
        links.join(F.broadcast(common), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    return joined.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("count")).alias("count_sum"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual its links are in the corpus."""
    folder = scratch_dir(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = materialize(aligned(read_table(spark, tables_dir, "documents")).withColumn("groups", digest), f"{folder}/links")
    support = link_support(found, materialize(link_counts(found), f"{folder}/counts"))
    return found.join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), F.col("groups").alias("groups_sha256"))
