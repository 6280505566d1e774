"""Bounded labelled samples and one-task model fitting for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text; 0 for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, rare: int = 0) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` labelled ids, the first in hash order.

    Up to ``rare`` ids with label 1 are taken before all others, so that a rare
    label is not lost in the sample.
    Ids are chosen from the labels alone, so the side that is broadcast never
    exceeds ``rows`` rows and the texts of all other documents stay where they are.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label")))
    order = F.xxhash64("_id"), F.col("_id")
    chosen = known.orderBy(*order).limit(rows)
    if rare:
        first = known.where("label = 1").orderBy(*order).limit(min(rare, rows)).withColumn("turn", F.lit(0))
        both = first.union(chosen.withColumn("turn", F.lit(1))).groupBy("_id", "label").agg(F.min("turn").alias("turn"))
        chosen = both.orderBy("turn", *order).limit(rows).drop("turn")
    return (docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "_id").select("_id", "text", "label"))


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[str], list[int]], bytes]) -> bytes | None:
    """Run ``fit(texts, labels)`` in one executor task; None if the sample is empty.

    Rows are ordered first, so the model does not depend on how they arrive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((i, t, y) for b in batches for i, t, y in zip(*(c.to_pylist() for c in b.columns)))
        if rows:
            model = fit([t for _, t, _ in rows], [y for _, _, y in rows])
            yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else None
