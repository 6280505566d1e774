"""Continuous velocity alerts: senders reaching a threshold of transactions within a window.

Timed rows are kept in a store partitioned by coarse time bucket and batch.
A new batch can only raise the window counts of rows up to one window before
its own rows, so each batch recounts just the (sender, bucket) partitions it
touches, with look-ahead rows from the next bucket, and emits the alerts it
finds.  Counts only grow as rows arrive, late rows included, so the greatest
emitted count per sender is its peak and the least alerting time is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import fraud
from txlake.plans.fraud import VELOCITY_THRESHOLD, VELOCITY_WINDOW_S, timed_senders
from txlake.streaming.common import read_written, run_available, store_epoch, write_epoch

BUCKET_S = 21_600
DAY_US = 86_400 * fraud.MICROS
STORE_SCHEMA = "transaction_id string, sender_msisdn string, initiated_at timestamp, bucket bigint, day bigint, epoch bigint"


def velocity_batch(spark: SparkSession, store_root: str, alerts_root: str, threshold: int = VELOCITY_THRESHOLD,
                   window_s: int = VELOCITY_WINDOW_S, bucket_s: int = BUCKET_S):
    span = bucket_s * fraud.MICROS

    def process(batch: DataFrame, epoch: int) -> None:
        arrived = timed_senders(batch).withColumn("bucket", F.floor(F.unix_micros("initiated_at") / F.lit(span)))
        store_epoch(arrived.withColumn("day", F.floor(F.unix_micros("initiated_at") / F.lit(DAY_US))), store_root, epoch)
        store = read_written(spark, store_root, STORE_SCHEMA)
        new = store.where(F.col("epoch") == epoch)
        touched = new.select("sender_msisdn", "bucket").unionByName(
            new.select("sender_msisdn", (F.col("bucket") - 1).alias("bucket"))).distinct()
        buckets = sorted({r["bucket"] for r in touched.select("bucket").distinct().collect()})
        if not buckets:
            return
        needed = touched.unionByName(touched.select("sender_msisdn", (F.col("bucket") + 1).alias("bucket"))).distinct()
        wanted = sorted({*buckets, *(b + 1 for b in buckets)})
        days = sorted({(b * span) // DAY_US for b in wanted} | {((b + 1) * span - 1) // DAY_US for b in wanted})
        stored = store.where(F.col("day").isin(days) & F.col("bucket").isin(wanted))
        rows = stored.join(needed, ["sender_msisdn", "bucket"], "left_semi")
        counts = fraud.start_counts(rows, "sender_msisdn", "initiated_at", window_s, bucket_s).withColumnRenamed("_txl_b", "bucket")
        counts = counts.join(touched, ["sender_msisdn", "bucket"], "left_semi")
        alerts = (counts.where(F.col("window_count") >= threshold).groupBy("sender_msisdn")
                  .agg(F.max("window_count").cast("bigint").alias("peak"), F.timestamp_micros(F.min("_txl_us")).alias("first_alert_at"))
                  .withColumn("epoch", F.lit(epoch).cast("bigint")))
        write_epoch(alerts, alerts_root)

    return process


def alert_continuously(spark: SparkSession, transactions: DataFrame, store_root: str, alerts_root: str,
                       checkpoint: str, **params) -> None:
    run_available(transactions, velocity_batch(spark, store_root, alerts_root, **params), checkpoint)


def current_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Per alerted sender: the peak window count and the first time it reached the threshold."""
    a = read_written(spark, alerts_root, "sender_msisdn string, peak bigint, first_alert_at timestamp, epoch bigint")
    return a.groupBy("sender_msisdn").agg(F.max("peak").alias("peak"), F.min("first_alert_at").alias("first_alert_at"))
