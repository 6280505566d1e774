"""Quality scores from a factorisation machine over words, structure and text metadata.

A text is a sparse vector: hashed words with their share of the text, and
buckets of structure statistics (symbols, capitals, repetition, word and line
lengths, size).  Besides a weight, every feature has a short factor vector;
pairs of features interact through the dot product of theirs.  The sum over all
pairs is half the squared sum minus the sum of squares, so scoring is linear in
the number of features.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.labelled import fit_in_one_task, fold, labelled_sample
from txlake.session import read_table

WORD_BUCKETS = 1 << 16
STEPS = 16
FACTORS = 4
TRAINING_ROWS = 3000
THRESHOLD = 0.3

NAMES = ("symbols", "capitals", "digits", "punctuation", "repeated_words", "word_length", "line_length", "size")
FEATURES = WORD_BUCKETS + len(NAMES) * STEPS
CLASSES = np.zeros(256, np.uint8)
CLASSES[list(b"#*$%&|<>")] = 1
CLASSES[ord("A"):ord("Z") + 1] = 2
CLASSES[ord("0"):ord("9") + 1] = 3
CLASSES[list(b"!?;:=_~^+")] = 4


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a whole UTF-8 text and their values."""
    words = text.split()
    n = max(len(words), 1)
    ids = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32(WORD_BUCKETS - 1)
    ids.sort()
    first = np.flatnonzero(np.diff(ids, prepend=WORD_BUCKETS))
    counts = np.diff(first, append=len(ids))
    kinds = np.zeros(5)
    for at in range(0, len(text), 1 << 22):
        kinds += np.bincount(CLASSES[np.frombuffer(text, np.uint8, min(1 << 22, len(text) - at), at)], minlength=5)
    size = max(len(text), 1)
    shares = np.append(kinds[1:] / size, 1 - len(first) / n)
    steps = np.concatenate([
        np.sqrt(shares) * STEPS,
        [size / n, np.log2(1 + size / (1 + text.count(b"\n"))), np.log2(size)],
    ]).clip(0, STEPS - 1).astype(np.int64)
    structure = WORD_BUCKETS + np.arange(len(NAMES)) * STEPS + steps
    return (np.concatenate([ids[first].astype(np.int64), structure]),
            np.concatenate([np.sqrt(counts / n), np.ones(len(NAMES))]))


def margins(ids: np.ndarray, x: np.ndarray, starts: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
    """Raw scores of several texts laid end to end, and the factor sums that gradients need."""
    scaled = factors[ids] * x[:, None]
    sums = np.add.reduceat(scaled, starts)
    pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
    return bias + np.add.reduceat(weights[ids] * x, starts) + pairs, sums


def fit(texts: list[str], labels: list[int]) -> bytes:
    """Full-batch adaptive gradient descent on the logistic loss."""
    y = np.array(labels, np.float64)
    rows = [features(t.encode("utf-8", "replace")) for t in texts]
    lengths = [len(i) for i, _ in rows]
    starts, doc = np.cumsum([0, *lengths[:-1]]), np.repeat(np.arange(len(rows)), lengths)
    used, ids = np.unique(np.concatenate([i for i, _ in rows]), return_inverse=True)
    x = np.concatenate([v for _, v in rows])
    weights, factors = np.zeros(len(used)), np.random.default_rng(7).normal(0, 0.05, (len(used), FACTORS))
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    bias, speed, factor_speed = base, np.full(len(used), 1e-6), np.full((len(used), FACTORS), 1e-6)
    for _ in range(60):
        raw, sums = margins(ids, x, starts, bias, weights, factors)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
        pull = x * error[doc]
        slope = np.bincount(ids, pull, len(used)) + 1e-4 * weights
        square = np.bincount(ids, pull * x, len(used))
        speed += slope ** 2
        weights -= 0.1 * slope / np.sqrt(speed)
        for f in range(FACTORS):
            slope = np.bincount(ids, pull * sums[doc, f], len(used)) - square * factors[:, f] + 1e-4 * factors[:, f]
            factor_speed[:, f] += slope ** 2
            factors[:, f] -= 0.02 * slope / np.sqrt(factor_speed[:, f])
    buffer = io.BytesIO()
    np.savez_compressed(buffer, used=used, weights=weights.astype(np.float32), factors=factors.astype(np.float32), bias=bias)
    return buffer.getvalue()


def load(model: bytes | None) -> tuple[float, np.ndarray, np.ndarray]:
    weights, factors = np.zeros(FEATURES), np.zeros((FEATURES, FACTORS))
    if not model:
        return 0.0, weights, factors
    stored = np.load(io.BytesIO(model))
    weights[stored["used"]], factors[stored["used"]] = stored["weights"], stored["factors"]
    return float(stored["bias"]), weights, factors


def probability(text: bytes, model: tuple[float, np.ndarray, np.ndarray]) -> float:
    ids, x = features(text)
    raw, _ = margins(ids, x, np.array([0]), *model)
    return float(1 / (1 + np.exp(-np.clip(raw[0], -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes | None:
    """Fit on at most ``rows`` labelled documents; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1)."""
    return fit_in_one_task(labelled_sample(docs, labels, "quality", rows), fit)


def score(docs: DataFrame, model: bytes | None, column: str = "quality_score") -> DataFrame:
    """``docs`` with its columns and ``column``, a double between 0 and 1, from whole texts; it replaces a column of that name.

    NULL counts as an empty text, which has structure features only.  Without
    any training text every score is 0.5.
    """
    carried = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load(model)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            scores = [probability(t.as_py() or b"", loaded) for t in texts]
            columns = [*(batch.column(c) for c in carried), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, column])

    schema = docs.select(carried).withColumn(column, F.lit(0.0)).schema
    return docs.select(carried).mapInArrow(run, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks the fifth whose labels were not used for training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
