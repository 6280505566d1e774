"""Continuous mirror-transfer alerts, emitted when the second transfer of a pair arrives.

Transfers are kept in a store partitioned by day and batch.  A batch pairs
its own rows with each other and with stored rows of earlier batches in the
neighbouring days, so every pair is found exactly once, in the batch of its
later row, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.operators import fraud
from txlake.plans.fraud import MIRROR_TOLERANCE_S, raw_transfers
from txlake.streaming.common import read_written, run_available, store_epoch, write_epoch

DAY_US = 86_400 * fraud.MICROS
STORE_SCHEMA = "id string, snd string, rcv string, amt double, us bigint, bucket bigint, day bigint, epoch bigint"


def mirror_batch(spark: SparkSession, store_root: str, alerts_root: str, tolerance_s: int = MIRROR_TOLERANCE_S):
    def process(batch: DataFrame, epoch: int) -> None:
        arrived = fraud.mirror_base(raw_transfers(batch), tolerance_s)
        store_epoch(arrived.withColumn("day", F.floor(F.col("us") / F.lit(DAY_US))), store_root, epoch)
        store = read_written(spark, store_root, STORE_SCHEMA)
        new = store.where(F.col("epoch") == epoch)
        days = sorted({r["day"] for r in new.select("day").distinct().collect()})
        if not days:
            return
        near = sorted({d + k for d in days for k in (-1, 0, 1)})
        cols = ["id", "snd", "rcv", "amt", "us", "bucket"]
        candidates = store.where(F.col("day").isin(near) & (F.col("epoch") <= epoch)).select(*cols, (F.col("epoch") < epoch).alias("_old"))
        m = fraud.mirror_matches(new.select(*cols), candidates, tolerance_s, ordered=False)
        m = m.where(F.col("r__old") | (F.col("id") < F.col("r_id")))
        pairs = fraud.oriented_pairs(m).withColumn("epoch", F.lit(epoch).cast("bigint"))
        write_epoch(pairs, alerts_root)

    return process


def alert_continuously(spark: SparkSession, transactions: DataFrame, store_root: str, alerts_root: str,
                       checkpoint: str, **params) -> None:
    run_available(transactions, mirror_batch(spark, store_root, alerts_root, **params), checkpoint)


def current_pairs(spark: SparkSession, alerts_root: str) -> DataFrame:
    schema = ("transaction_id_a string, transaction_id_b string, sender_msisdn_a string, receiver_msisdn_a string, "
              "amount double, delta_seconds double, epoch bigint")
    return read_written(spark, alerts_root, schema).drop("epoch")
