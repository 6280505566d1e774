"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import read_if_exists


def write_epoch(df: DataFrame, root: str, partition_by=("epoch",)) -> None:
    """Write one micro-batch's rows, replacing only the partitions they belong to."""
    (df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
       .partitionBy(*partition_by).parquet(root))


def store_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Keep one micro-batch's rows by ``day``; the rows of a day are gathered first, else every task writes a file for every day."""
    write_epoch(df.withColumn("epoch", F.lit(epoch).cast("bigint")).hint("rebalance", "day"), root, ("day", "epoch"))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``; none if no batch has written there yet."""
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
