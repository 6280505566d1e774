"""Harmonic packing of tokenised documents into sequences of fixed capacity.

Pieces are classed by the reciprocal of their share of a sequence: class k holds
pieces that fit k times, and every sequence of that class takes exactly k of
them.  Documents may be cut, so a piece that would fill its place badly is cut
to the exact size of the next class.  Small pieces are laid end to end.  Each
task fills its own sequences; nothing is shuffled, and at most one sequence per
task is left partly empty.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txlake.session import read_table

CAPACITY = 1024
CLASSES = 16
WASTE = 1 / 16
END_OF_DOCUMENT = 0

PIECE = "doc_id: long, start: long, length: long, ids_crc32: long, doc_tokens: long, offset: long"
SEQUENCES = f"sequence_id long, pieces array<struct<{PIECE}>>, tokens array<int>"
# How byte-level vocabularies split text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The look-ahead in that pattern runs out of stack on a very long run of white space.
LONG_BLANK = re.compile(r"\s{10000}")


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoding(definition: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary file, whose ids must follow the order of its merges."""
    stored = json.loads(definition)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    alphabet, vocabulary = printable_bytes(), stored["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in stored["model"]["merges"]]
    if stored["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("the tokenizer file does not hold a byte-level vocabulary in merge order")
    ranks = {bytes(alphabet[c] for c in token): n for token, n in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def unhurried_encoding(definition: str, special: bool) -> Tokenizer:
    """The same vocabulary in a slower library, which takes runs of white space of any length."""
    made = Tokenizer.from_str(definition)
    made.encode_special_tokens = not special
    return made


def encode(text: str, definition: str, special: bool = True) -> np.ndarray:
    """Ids of a whole text as little-endian 32-bit integers; ``special`` strings in it get their own ids or are plain text."""
    if LONG_BLANK.search(text):
        return np.array(unhurried_encoding(definition, special).encode(text, add_special_tokens=False).ids, "<u4")
    allowed = "all" if special else set()
    return encoding(definition).encode_to_numpy(text, allowed_special=allowed, disallowed_special=()).astype("<u4")


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Sizes and classes of the pieces of a document, in order; class 0 is for small pieces."""
    parts = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if k >= CLASSES:
            parts.append((rest, 0))
            break
        size = rest if rest >= (1 - WASTE) * (capacity // k) else capacity // (k + 1)
        parts.append((size, capacity // size if size < rest else k))
        rest -= size
    return parts


class Packer:
    """Open sequences of one task: a list of pieces per class, each ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity, self.open, self.room = capacity, {k: [] for k in range(CLASSES + 1)}, capacity

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document's pieces; yields the sequences that are full."""
        total, start = len(ids) // 4, 0
        for size, k in cut(total, self.capacity):
            piece = (doc_id, start, total, ids[4 * start:4 * (start + size)])
            start += size
            if k:
                self.open[k].append(piece)
                if len(self.open[k]) == k:
                    yield self.open[k]
                    self.open[k] = []
            else:
                yield from self.lay(piece)

    def lay(self, piece: tuple) -> Iterator[list[tuple]]:
        """Continue the sequence of small pieces, cutting where it is full."""
        doc_id, start, total, ids = piece
        while ids:
            head, ids = ids[:4 * self.room], ids[4 * self.room:]
            self.open[0].append((doc_id, start, total, head))
            start += len(head) // 4
            self.room -= len(head) // 4
            if not self.room:
                yield self.open[0]
                self.open[0], self.room = [], self.capacity

    def finish(self) -> Iterator[list[tuple]]:
        """Join what the other classes hold to the small pieces; only the last sequence needs padding."""
        for k in range(1, CLASSES + 1):
            for piece in self.open[k]:
                yield from self.lay(piece)
        if self.open[0]:
            yield self.open[0]


def sequence_batch(first_id: int, sequences: list[list[tuple]], with_tokens: bool) -> pa.RecordBatch:
    rows = []
    for pieces in sequences:
        offset, row = 0, []
        for doc_id, start, total, ids in pieces:
            row.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, offset))
            offset += len(ids) // 4
        rows.append(row)
    names = [f.split(":")[0] for f in PIECE.split(", ")]
    columns = [pa.array(c, pa.int64()) for c in zip(*(p for row in rows for p in row))]
    pieces = pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), pa.StructArray.from_arrays(columns, names))
    tokens = [b"".join(p[3] for p in s) if with_tokens else b"" for s in sequences]
    values = np.frombuffer(b"".join(tokens), "<i4")
    tokens = pa.ListArray.from_arrays(np.cumsum([0, *(len(t) // 4 for t in tokens)], dtype=np.int32), values)
    ids = pa.array(np.arange(first_id, first_id + len(rows)))
    return pa.RecordBatch.from_arrays([ids, pieces, tokens], names=["sequence_id", "pieces", "tokens"])


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_tokens: bool = True) -> DataFrame:
    """One row per sequence: ``sequence_id``, its ``pieces`` in order and its ``tokens``.

    ``tokenizer`` is the file of a byte-level vocabulary, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  Every
    document ends with token 0; an empty or NULL text is that token alone.
    Repeated rows are packed as often as they occur.  Sequences are never
    longer than ``capacity``; pad them when training batches are formed.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity)
        next_id, full = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                full += packer.add(doc_id, encode(text.as_py() or "", definition).tobytes() + end)
                if len(full) >= 256:
                    yield sequence_batch(next_id, full, with_tokens)
                    next_id, full = next_id + len(full), []
        full += packer.finish()
        if full:
            yield sequence_batch(next_id, full, with_tokens)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEQUENCES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    sequences = pack(read_table(spark, tables_dir, "documents"), with_tokens=False)
    return sequences.select("sequence_id", F.inline("pieces"))
