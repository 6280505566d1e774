"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram present in a text is a feature whose value is its naive Bayes
log-count ratio between toxic and other training texts; a logistic regression
weighs these values.  The ratio makes the few telling n-grams loud and the many
neutral ones silent, so one insult is heard in a long document.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm.labelled import fit_in_one_task, fold, labelled_sample
from txlake.session import read_table

ORDERS = (5, 8)
BITS = 22
CHUNK = 1 << 20
TRAINING_ROWS = 8000
RARE_ROWS = 2000  # toxic training texts that are taken before all others
MIN_TEXTS = 10  # training texts that must hold an n-gram before it counts, if there are many toxic ones
MIN_TOXIC = 3  # toxic ones among them, or 2 if there are no more
MIN_RATIO = 1.5  # log-count ratio from which an n-gram speaks for toxicity
THRESHOLD = 0.3


def ngrams(text: str, wanted: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of a whole text for which ``wanted`` is not zero.

    Text is lower-cased and one space stands for any white space.  Long texts
    are hashed in overlapping chunks, so memory stays bounded.
    """
    text = f" {' '.join(text.lower().split())} "
    found = [np.zeros(0, np.int32)]
    for at in range(0, len(text), CHUNK):
        points = np.frombuffer(text[at:at + CHUNK + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        h = np.zeros(len(points), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            if len(points) < n:
                break
            h = h[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] * np.uint32(0x9E3779B1)
            if n in ORDERS:
                ids = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)
                found.append(ids[wanted[ids] != 0].astype(np.int32))
    ids = np.sort(np.concatenate(found))
    return ids[np.diff(ids, prepend=-1) != 0]


def fit(texts: list[str], labels: list[int]) -> bytes:
    """Weights of the n-gram buckets (ratio times regression weight) and, last, the intercept."""
    y = np.array(labels, np.float64)
    every, held = np.ones(1 << BITS, np.int8), np.zeros((2, 1 << BITS), np.int32)
    for text, label in zip(texts, labels):
        held[label, ngrams(text, every)] += 1
    toxic, other = (held[1] + 1) / (y.sum() + 2), (held[0] + 1) / (len(y) - y.sum() + 2)
    least = np.clip(y.sum() // 20, MIN_TOXIC, MIN_TEXTS)  # few toxic texts share few n-grams
    telling = (held.sum(axis=0) >= least) & (held[1] >= np.clip(y.sum(), 2, MIN_TOXIC))
    ratio = np.where(telling, np.log(toxic / other), 0.0)
    ratio[ratio < MIN_RATIO] = 0
    rows = [ngrams(text, ratio) for text in texts]
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, col = np.unique(np.concatenate(rows), return_inverse=True)
    x, weights, bias = ratio[used][col], np.zeros(len(used)), 0.0
    speed, speed_bias = np.full(len(used), 1e-6), 1e-6
    for _ in range(150):
        margin = np.bincount(doc, x * weights[col], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        slope = np.bincount(col, x * error[doc], len(used)) + 1e-3 * weights
        speed += slope ** 2
        speed_bias += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(speed)
        bias -= 0.1 * error.sum() / np.sqrt(speed_bias)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, at=np.append(used, 1 << BITS), value=np.append(weights * ratio[used], bias))
    return buffer.getvalue()


def load(model: bytes | None) -> np.ndarray:
    weights = np.zeros((1 << BITS) + 1, np.float32)
    if model:
        stored = np.load(io.BytesIO(model))
        weights[stored["at"].astype(np.int64)] = stored["value"]
    return weights


def probability(text: str, weights: np.ndarray) -> float:
    margin = float(weights[ngrams(text, weights)].sum(dtype=np.float64)) + float(weights[-1])
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes | None:
    """Fit on at most ``rows`` labelled documents; ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1)."""
    return fit_in_one_task(labelled_sample(docs, labels, "toxic", rows, RARE_ROWS), fit)


def score(docs: DataFrame, model: bytes | None, column: str = "toxicity") -> DataFrame:
    """``docs`` with its columns and ``column``, a double between 0 and 1 that replaces a column of that name.

    Whole texts are scored; NULL counts as empty.  An empty text gets the
    intercept's score, and without any training text every score is 0.5.
    """
    carried = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = load(model)
        for batch in batches:
            scores = [probability(t or "", weights) for t in batch.column("text").to_pylist()]
            columns = [*(batch.column(c) for c in carried), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, column])

    schema = docs.select(carried).withColumn(column, F.lit(0.0)).schema
    return docs.select(carried).mapInArrow(run, schema)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of three quarters of the documents; the remaining fold is for measuring."""
    return read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were not used for training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, training_labels(spark, tables_dir))
    scored = score(docs.select("text", "doc_id"), model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
