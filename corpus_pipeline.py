"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
passages that other documents have are cut, documents that hold benchmark items
go, and the rest is tokenised and packed.  Every stage takes and returns a
DataFrame with the columns of ``documents``; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.llm import decontamination, packing, passages, simhash, toxicity
from txlake.llm.labelled import unused_name
from txlake.session import materialize, read_table, scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold by a classifier fitted on the labelled ones."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    column = unused_name(docs, "toxicity")
    return toxicity.score(docs, model, column).where(F.col(column) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group; documents without an id stay."""
    found = simhash.near_duplicates(docs, scratch_dir(spark, "near-duplicates"))
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that a document of smaller id has; ``n_chars`` follows the text."""
    found = passages.repeated_passages(docs, scratch_dir(spark, "passages"))
    return passages.remove_passages(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contained_items(docs, read_table(spark, tables_dir, "benchmark"), scratch_dir(spark, "leaks"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences with the pieces of documents in them."""
    return packing.pack(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back as the next one's input."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
