"""Gapless surrogate keys 1..n in a global order, without a single-partition window over a large table.

Tables are range-partitioned on the order, sorted within each partition and
tagged with their partition and position, then checkpointed so that both
passes below see exactly the same partitions.  Per-partition counts (one small
row per partition) give each partition's offset; a key is the offset plus the
row's position.  Work and memory per task stay proportional to a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlake.session import checkpoint_root


def surrogate_keys(df: DataFrame, order: list[Column], key: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering rows 1..n without gaps in ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_txl_pid", F.spark_partition_id())
              .withColumn("_txl_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_txl_pid").agg(F.count(F.lit(1)).alias("_txl_n"), F.min("_txl_mid").alias("_txl_first"))
    w = Window.orderBy("_txl_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_txl_offset", F.coalesce(F.sum("_txl_n").over(w), F.lit(0))).drop("_txl_n")
    keyed = ranged.join(F.broadcast(offsets), "_txl_pid")
    return (keyed.withColumn(key, (F.col("_txl_offset") + F.col("_txl_mid") - F.col("_txl_first") + 1).cast("bigint"))
            .drop("_txl_pid", "_txl_mid", "_txl_first", "_txl_offset"))
