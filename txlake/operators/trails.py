"""Reachability over timed transfers: where money may have gone from a set of phones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.session import materialize


def follow(starts: DataFrame, transfers: DataFrame, folder: str) -> DataFrame:
    """Every phone on a trail of transfers in time order, with the fewest ``hops`` and the earliest ``reached_at``.

    ``starts`` has ``msisdn`` and ``reached_at``, ``transfers`` has ``sender``,
    ``receiver`` and ``at``.  Each round follows the transfers of the phones that
    the round before reached earlier than any other, and keeps the phones that
    are new or reached earlier than so far.  A round's phones are written under
    ``folder``, so a lost executor never repeats earlier rounds.  It ends when
    nothing improves: after as many rounds as the longest trail that gains time.
    """
    spark, found = starts.sparkSession, f"{folder}/found"
    moves = materialize(transfers.where("sender <> receiver").distinct(), f"{folder}/transfers")
    starts.groupBy("msisdn").agg(F.min("reached_at").alias("reached_at")).write.parquet(f"{found}/hops=0")
    schema, hops = "msisdn string, reached_at timestamp, hops int", 0
    while not (latest := spark.read.parquet(f"{found}/hops={hops}")).isEmpty():
        known = spark.read.schema(schema).parquet(found).select(F.col("msisdn").alias("known"), F.col("reached_at").alias("known_at"))
        reached = (moves.join(latest, (F.col("sender") == F.col("msisdn")) & (F.col("at") >= F.col("reached_at")))
                   .groupBy(F.col("receiver").alias("msisdn")).agg(F.min("at").alias("reached_at")))
        hops += 1
        earlier = (F.col("msisdn") == F.col("known")) & (F.col("known_at") <= F.col("reached_at"))
        reached.join(known, earlier, "left_anti").write.parquet(f"{found}/hops={hops}")
    return (spark.read.schema(schema).parquet(found).groupBy("msisdn")
            .agg(F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at")))
