"""Benchmark decontamination: find short test items inside long documents.

An item leaks if a document contains most of its word shingles.  Items are
partitioned by size, and each keeps only its smallest shingle hashes, as many as
its partition needs to be found almost surely.  A document that holds one of
them is a candidate; the exact share of the item's shingles decides.  Everything
is built from DataFrame functions.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import materialize, read_table, scratch_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-6  # greatest chance that no kept hash of a leaked item is in the document
LARGEST_SIZE = 30  # items of 2**30 shingles or more form the last partition


def shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's word shingles; a shorter text is one shingle, a text without words has none.

    Words are lower-cased runs of letters and digits.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + n) for n in range(words)))))

    # The one-element array lets the words be computed once and used for every shingle.
    return F.coalesce(F.transform(F.array(split), hashed)[0], F.array().cast("array<bigint>"))


def kept_hashes(size: int, containment: float = CONTAINMENT, miss: float = MISS) -> int:
    """How many smallest hashes an item of ``size`` shingles keeps.

    Hashes are a random draw, so this is the least draw that avoids every
    shared shingle with at most the given chance.
    """
    absent = int(size * (1 - containment) + 1e-9)
    return next(n for n in range(1, size + 1) if comb(absent, n) <= miss * comb(size, n))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, distinct ``hashes`` in order and their number ``n``; repeated ids are separate items joined into one."""
    hashes = items.where("item_id is not null").select("item_id", F.explode(shingles(F.col("text"))).alias("hash"))
    return hashes.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes")).withColumn("n", F.size("hashes"))


def sketches(known: DataFrame) -> DataFrame:
    """``hash``, ``item_id`` and ``n`` of the hashes kept for each item, by size partition."""
    kept = F.array(*(F.lit(max(kept_hashes(size) for size in range(1 << p, min(2 << p, (1 << p) + 64)))) for p in range(LARGEST_SIZE)))
    partition = F.least(F.floor(F.log2("n")).cast("int"), F.lit(LARGEST_SIZE - 1))
    return known.select("item_id", "n", F.explode(F.slice("hashes", F.lit(1), F.get(kept, partition))).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, folder: str, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` wherever a document holds that share of an item's shingles or more.

    The kept hashes and the candidates are written below ``folder``, so that
    Spark knows their size and broadcasts them only while they are small.
    Repeated document ids count as one document with the best share.  Items
    without words and rows without an id match nothing.
    """
    known = materialize(item_shingles(items), f"{folder}/items")
    wanted = materialize(sketches(known), f"{folder}/sketches")
    texts = docs.where("doc_id is not null").select("doc_id", shingles(F.col("text")).alias("held"))
    exploded = texts.select("doc_id", F.size("held").alias("size"), F.explode("held").alias("hash"))
    large_enough = F.col("size") >= containment * F.col("n")
    candidates = exploded.join(wanted, "hash").where(large_enough).groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    found = docs.select("doc_id", "text").join(materialize(candidates, f"{folder}/candidates"), "doc_id")
    checked = found.select("doc_id", shingles(F.col("text")).alias("held"), F.explode("items").alias("item_id")).join(known, "item_id")
    share = F.size(F.array_intersect("hashes", "held")) / F.col("n")
    return (checked.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return contained_items(docs, read_table(spark, tables_dir, "benchmark"), scratch_dir(spark, "benchmark-leaks"))
