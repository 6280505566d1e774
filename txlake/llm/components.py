"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.session import materialize

SALTS = 8  # parts into which the links of one vertex are dealt


def spread_join(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Give every link the smallest neighbour of its vertex ``u``; the links of a busy vertex go to several tasks."""
    salted = centres.select("u", "m", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return links.withColumn("salt", (F.pmod(F.xxhash64("v"), F.lit(SALTS))).cast("int")).join(salted, ["u", "salt"])


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every vertex of ``links``.

    ``links`` has the columns ``a`` and ``b``, numbers of any integer type.
    Every round links each vertex's larger neighbours to its smallest one, then
    its smaller neighbours; the number of links never grows, and all components
    are stars after a number of rounds that follows the logarithm of their size.
    Rounds are written below ``folder``, so a lost executor repeats one round at
    most.  NULL ends and loops are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = materialize(links.where("a is not null and b is not null and a != b").select(high.alias("v"), low.alias("u")).distinct(), f"{folder}/links-0")
    settled, turn = None, 0
    while True:
        turn += 1
        both = stars.select("u", "v").union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = spread_join(both.where("v > u"), least).select("v", F.col("m").alias("u")).distinct()
        # Each vertex v now has smaller neighbours u only; link them all to the smallest.
        least = larger.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("u"), "m")
        smaller = spread_join(larger.select(F.col("v").alias("u"), F.col("u").alias("v")), least).where("v != m").select("v", F.col("m").alias("u"))
        joined = smaller.union(least.select(F.col("u").alias("v"), F.col("m").alias("u"))).distinct()
        stars = materialize(joined, f"{folder}/links-{turn}")
        digest = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if digest == settled:
            break
        settled = digest
    centres = stars.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
    return stars.select(F.col("v").alias("vertex"), F.col("u").alias("component")).union(centres)
