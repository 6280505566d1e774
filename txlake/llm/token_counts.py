"""Exact token counts for every prefix of a text, so budgets need no second encoding.

A byte-pair encoding has a useful property: neighbours in it are pairs that the
merge rules leave apart, and a text has exactly one division into vocabulary
pieces of which all neighbours are such pairs.  The last piece of each prefix
therefore follows from the last pieces of shorter prefixes, and one pass of
dynamic programming counts the tokens of all prefixes.  Pieces never reach over
the start of a run of spaces, so the pass is made once for every distinct word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txlake.session import read_table

TOKEN_LIMIT = 4096
SPACE = "▁"  # how the vocabulary writes a space; a text is read as if one came before it
REMEMBERED = 1_000_000  # words, and pairs of pieces, kept in memory by a worker
LONGEST_REMEMBERED = 64


class PrefixCounter(dict):
    """Maps a word with the spaces before it to its ``steps``: by how much each character changes the count."""

    def __init__(self, model: bytes):
        super().__init__()
        vocabulary = SentencePieceProcessor(model_proto=model)
        ordinary = [n for n in range(vocabulary.vocab_size())
                    if not (vocabulary.is_control(n) or vocabulary.is_unknown(n) or vocabulary.is_byte(n))]
        self.scores = {vocabulary.id_to_piece(n): vocabulary.get_score(n) for n in ordinary}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that reach over the end of a word")
        letters = "".join(re.escape(piece) for piece in self.scores if len(piece) == 1 and piece != SPACE)
        self.units = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.DOTALL)
        self.endings = Automaton()
        for n, piece in enumerate(self.scores, 1):
            self.endings.add_word(piece, (len(piece), n))
        self.endings.make_automaton()
        self.sizes = {n << 32: len(piece) for n, piece in enumerate(self.scores, 1)}
        self.apart = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, ends with just these two."""
        parts = list(left + right)
        while True:
            joined = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts == [left, right]
            n = min(joined)[1]
            parts[n:n + 2] = [parts[n] + parts[n + 1]]

    def __missing__(self, unit: str) -> bytes:
        if len(unit) == 1 and unit not in self.scores:
            return bytes([len(unit.encode())])  # a character outside the vocabulary is written as its bytes
        last, counts, apart, steps = [0] * (len(unit) + 1), [0] * (len(unit) + 1), self.apart, bytearray()
        for end, (size, piece) in self.endings.iter(unit):  # all pieces that end at a character, the longest first
            if len(steps) > end:
                continue
            start = end + 1 - size
            if start:
                pair = last[start] + piece
                if pair not in apart:
                    if len(apart) >= REMEMBERED:
                        apart.clear()
                    apart[pair] = self.stay_apart(unit[start - self.sizes[last[start]]:start], unit[start:end + 1])
                if not apart[pair]:
                    continue
            last[end + 1] = piece << 32
            counts[end + 1] = counts[start] + 1
            steps.append(counts[end + 1] - counts[end] & 255)
        steps = bytes(steps)
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[unit] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """The step of every character of ``text``; the count of a prefix is the sum of its steps."""
        if not text:
            return b""
        made = b"".join(map(self.__getitem__, self.units.findall(SPACE + text.replace(" ", SPACE))))
        first = (made[0] + made[1]) & 255  # the space put in front belongs to the first character
        return bytes([first]) + made[2:]


@lru_cache(1)
def counter(model: bytes) -> PrefixCounter:
    """The counter of a vocabulary, kept by a worker from task to task."""
    return PrefixCounter(model)


def prefix_counts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` of every row of ``docs``.

    ``steps`` holds one signed byte per character; the first n of them add up to
    the number of tokens of the first n characters, as the vocabulary would
    encode them alone.  ``model`` is the file of a byte-pair vocabulary with
    spaces written as pieces, by default ``piece_bpe_32k.model`` in the folder
    that TOKENIZER_DIR names.  A NULL text counts as empty and has no steps;
    repeated rows are counted one by one.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = counter(vocabulary)
        for batch in batches:
            steps = [words.steps(text.as_py() or "") for text in batch.column("text")]
            totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                names=["doc_id", "n_bytes", "n_tokens", "steps"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, steps binary")


def tokens_before(steps: Column, characters: int) -> Column:
    """Tokens of the first ``characters`` characters, or of the whole text if it is shorter."""

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        return column.map(lambda s: int(np.frombuffer(s[:characters], np.int8).sum(dtype=np.int64)))

    return count(steps)


def longest_prefix(steps: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    @F.pandas_udf("long")
    def cut(column: pd.Series) -> pd.Series:
        def last(s: bytes) -> int:
            return int(np.flatnonzero(np.append(0, np.frombuffer(s, np.int8).cumsum(dtype=np.int64)) <= budget)[-1])

        return column.map(last)

    return cut(steps)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    counted = prefix_counts(read_table(spark, tables_dir, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
