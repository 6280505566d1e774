"""Continuous landing of delivered files into bronze.

Each file lands under its own batch id ``b-<file_id>`` with its delivery time
as landing time.  A file id already landed is skipped, so a re-delivered file
never lands twice; replaying a micro-batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.plans.landing import Delivery
from txlake.sources import bronze
from txlake.session import read_if_exists
from txlake.streaming.common import read_written, run_available, write_epoch

STATUS_SCHEMA = "file_id bigint, dataset_name string, file_name string, status string, reason string, rows_read bigint, epoch bigint"


def landing_batch(spark: SparkSession, bronze_root: str, status_root: str):
    """The ``foreachBatch`` function landing one micro-batch of deliveries."""

    def process(batch: DataFrame, epoch: int) -> None:
        files = batch
        seen = read_if_exists(spark, status_root, STATUS_SCHEMA)
        if seen is not None:
            earlier = seen.where(F.col("epoch") < epoch).select(F.col("file_id").alias("_seen")).distinct()
            files = files.join(earlier, files["file_id"] == earlier["_seen"], "left_anti")
        files = files.dropDuplicates(["file_id"])
        d = Delivery(spark, files, f"{status_root}/_work/epoch-{epoch}")
        batch_id = F.concat(F.lit("b-"), F.col("file_id").cast("string"))

        def write(dataset: str) -> None:
            rows = d.bronze_rows(dataset, None, batch_id, ingested_col="delivered_at")
            bronze.write_landing(rows, f"{bronze_root}/{dataset}")

        d.each_dataset(write)
        status = d.status.select("file_id", "dataset_name", "file_name", "status", "reason",
                                 F.col("data_records").alias("rows_read"), F.lit(epoch).cast("bigint").alias("epoch"))
        write_epoch(status, status_root)

    return process


def land_continuously(spark: SparkSession, deliveries: DataFrame, bronze_root: str, status_root: str,
                      checkpoint: str) -> None:
    """Run the landing stream over everything delivered so far; call again to resume."""
    run_available(deliveries, landing_batch(spark, bronze_root, status_root), checkpoint)


def landed_status(spark: SparkSession, status_root: str) -> DataFrame:
    """One row per landed file: the status of its first landing."""
    s = read_written(spark, status_root, STATUS_SCHEMA)
    first = s.groupBy("file_id").agg(F.min("epoch").alias("_first"))
    return (s.join(first, (s["file_id"] == first["file_id"]) & (s["epoch"] == first["_first"]), "left_semi")
            .select("file_id", "dataset_name", "file_name", "status", "reason", "rows_read"))
