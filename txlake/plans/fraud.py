"""Fraud signals on raw transactions: mirror transfers and bursts of activity by one sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.functions.casts import to_double, to_timestamp_utc
from txlake.functions.phones import is_valid_msisdn
from txlake.model import REASONS_COLUMN
from txlake.operators import fraud, rules, trails
from txlake.plans import sql_text
from txlake.plans.silver import SilverInputs
from txlake.session import ensure_utc, materialize, scratch_dir
from txlake.sources.bronze import read_bronze

VELOCITY_THRESHOLD = 25
VELOCITY_WINDOW_S = 600
MIRROR_TOLERANCE_S = 60


def raw_transfers(bronze_tx: DataFrame) -> DataFrame:
    """Raw TRANSFER rows with the amount and initiation time read leniently; phones as stored."""
    return (bronze_tx.where(F.col("transaction_type") == "TRANSFER")
            .select("transaction_id", "sender_msisdn", "receiver_msisdn",
                    to_double("amount").alias("amount"), to_timestamp_utc("initiated_at").alias("initiated_at")))


def timed_senders(bronze_tx: DataFrame) -> DataFrame:
    """Raw rows with a sender and a parseable initiation time."""
    return (bronze_tx.select("transaction_id", "sender_msisdn", to_timestamp_utc("initiated_at").alias("initiated_at"))
            .where(F.col("sender_msisdn").isNotNull() & F.col("initiated_at").isNotNull()))


def build_mirror_transfers(bronze_tx: DataFrame, tolerance_s: int = MIRROR_TOLERANCE_S) -> DataFrame:
    return fraud.mirror_pairs(raw_transfers(bronze_tx), tolerance_s)


def build_velocity_window(bronze_tx: DataFrame, window_s: int = VELOCITY_WINDOW_S) -> DataFrame:
    return fraud.window_counts(timed_senders(bronze_tx), "sender_msisdn", "initiated_at", window_s)


def build_velocity_suspects(bronze_tx: DataFrame, threshold: int = VELOCITY_THRESHOLD,
                            window_s: int = VELOCITY_WINDOW_S) -> DataFrame:
    p = fraud.peaks(build_velocity_window(bronze_tx, window_s), "sender_msisdn")
    return p.where(F.col("peak") >= threshold).orderBy(F.col("peak").desc(), F.col("sender_msisdn"))


def mirror_pair_counts(pairs: DataFrame) -> DataFrame:
    ids = pairs.groupBy("transaction_id_a", "transaction_id_b").agg(F.count(F.lit(1)).alias("_n"))
    return ids.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("pairs"),
                   F.count(F.lit(1)).cast("bigint").alias("distinct_id_pairs"))


def mirror_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sends B an amount and B sends A the same amount within 60 s; one row per pair of raw rows."""
    ensure_utc(spark)
    return build_mirror_transfers(read_bronze(spark, tables_dir, "transactions"))


def mirror_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mirror_pair_counts(mirror_transfers(spark, tables_dir))


def velocity_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw transaction, the sender's transactions in the ten minutes starting at it."""
    ensure_utc(spark)
    return build_velocity_window(read_bronze(spark, tables_dir, "transactions"))


def velocity_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders reaching 25 or more transactions within ten minutes, with their peak."""
    ensure_utc(spark)
    return build_velocity_suspects(read_bronze(spark, tables_dir, "transactions"))


def suspicious_transactions(flagged: DataFrame) -> DataFrame:
    """One row per transaction and anomaly: failed rules, mirror transfers and abnormal velocity.

    ``flagged`` holds deduplicated, typed transactions with their rejection
    reasons.  Mirrors and velocity look only at valid phones.
    """
    columns = ["transaction_id", "anomaly", "sender_msisdn", "amount", "initiated_at"]
    rules_failed = flagged.withColumn("anomaly", F.explode(REASONS_COLUMN)).select(*columns)
    senders = flagged.where(is_valid_msisdn("sender_msisdn"))
    pairs = fraud.mirror_pairs(senders.where((F.col("transaction_type") == "TRANSFER") & is_valid_msisdn("receiver_msisdn")),
                               MIRROR_TOLERANCE_S)
    ids = pairs.select(F.explode(F.array("transaction_id_a", "transaction_id_b")).alias("transaction_id")).distinct()
    mirrors = flagged.join(ids, "transaction_id", "left_semi").withColumn("anomaly", F.lit("MIRROR_TRANSFER")).select(*columns)
    bursts = abnormal_velocity(flagged).withColumn("anomaly", F.lit("VELOCITY")).select(*columns)
    return rules_failed.unionByName(mirrors).unionByName(bursts)


def abnormal_velocity(flagged: DataFrame) -> DataFrame:
    """Transactions in a burst of their sender; only valid phones count."""
    timed = flagged.where(is_valid_msisdn("sender_msisdn")).select("transaction_id", "sender_msisdn", "amount", "initiated_at")
    counts = fraud.window_counts(timed, "sender_msisdn", "initiated_at", VELOCITY_WINDOW_S)
    return fraud.burst_members(counts, "sender_msisdn", "initiated_at", VELOCITY_THRESHOLD, VELOCITY_WINDOW_S)


def anomaly_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every suspicious transaction with each anomaly it shows, on cleaned data without duplicates."""
    flagged = SilverInputs(spark, tables_dir).flagged_transactions()
    return suspicious_transactions(materialize(flagged, f"{scratch_dir(spark, 'anomaly_register')}/flagged"))


def money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone that money of senders with abnormal velocity may have reached, through accepted transfers."""
    work = scratch_dir(spark, "money_trail")
    flagged = materialize(SilverInputs(spark, tables_dir).flagged_transactions(), f"{work}/flagged")
    suspects = abnormal_velocity(flagged).groupBy(F.col("sender_msisdn").alias("msisdn")).agg(F.min("initiated_at").alias("reached_at"))
    transfers = rules.accepted(flagged).where(
        (F.col("transaction_type") == "TRANSFER") & (F.col("transaction_status") == "SUCCESS") & (F.col("amount") > 0)
        & is_valid_msisdn("sender_msisdn") & is_valid_msisdn("receiver_msisdn") & F.col("initiated_at").isNotNull())
    return trails.follow(suspects, transfers.select(F.col("sender_msisdn").alias("sender"), F.col("receiver_msisdn").alias("receiver"),
                                                    F.col("initiated_at").alias("at")), work)


# ---------------------------------------------------------------- reference statements (DuckDB)
# Independent SQL statements of what the jobs above return, used to test them.

_TRANSFERS = (
    f"SELECT transaction_id AS id, sender_msisdn AS snd, receiver_msisdn AS rcv, {sql_text.num('amount')} AS amt, "
    f"epoch_us({sql_text.ts('initiated_at')}) AS us FROM bronze_transactions WHERE transaction_type = 'TRANSFER'")
MIRROR_TRANSFERS_SQL = (
    f"WITH t AS ({_TRANSFERS}) SELECT a.id AS transaction_id_a, b.id AS transaction_id_b, a.snd AS sender_msisdn_a, "
    f"a.rcv AS receiver_msisdn_a, a.amt AS amount, abs(b.us - a.us) / 1000000.0 AS delta_seconds "
    f"FROM t a JOIN t b ON a.snd = b.rcv AND a.rcv = b.snd AND a.amt = b.amt AND a.id < b.id "
    f"AND abs(b.us - a.us) <= {MIRROR_TOLERANCE_S * 1_000_000}")
MIRROR_PAIR_COUNT_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS pairs, CAST(count(DISTINCT (transaction_id_a, transaction_id_b)) AS BIGINT) "
    f"AS distinct_id_pairs FROM ({MIRROR_TRANSFERS_SQL})")
VELOCITY_WINDOW_SQL = (
    f"SELECT transaction_id, sender_msisdn, initiated_at, CAST(count(*) OVER (PARTITION BY sender_msisdn "
    f"ORDER BY epoch_us(initiated_at) RANGE BETWEEN CURRENT ROW AND {VELOCITY_WINDOW_S * 1_000_000} FOLLOWING) AS BIGINT) "
    f"AS window_count FROM (SELECT transaction_id, sender_msisdn, {sql_text.ts('initiated_at')} AS initiated_at "
    f"FROM bronze_transactions) WHERE sender_msisdn IS NOT NULL AND initiated_at IS NOT NULL")
VELOCITY_SUSPECTS_SQL = (
    f"SELECT sender_msisdn, peak FROM (SELECT sender_msisdn, CAST(CASE WHEN count(*) >= 2 THEN max(window_count) ELSE 0 END "
    f"AS BIGINT) AS peak FROM ({VELOCITY_WINDOW_SQL}) GROUP BY sender_msisdn) WHERE peak >= {VELOCITY_THRESHOLD} "
    f"ORDER BY peak DESC, sender_msisdn")
_VALID = r"regexp_full_match({}, '\+[0-9]{{10,15}}')"
ANOMALY_REGISTER_SQL = (
    f"WITH f AS (SELECT *, epoch_us(initiated_at) AS us FROM ({sql_text.flagged_transactions()})), "
    f"v AS (SELECT * FROM f WHERE {_VALID.format('sender_msisdn')}), "
    f"m AS (SELECT * FROM v WHERE transaction_type = 'TRANSFER' AND transaction_id IS NOT NULL "
    f"AND {_VALID.format('receiver_msisdn')}), "
    f"w AS (SELECT sender_msisdn, us, count(*) OVER (PARTITION BY sender_msisdn ORDER BY us RANGE BETWEEN CURRENT ROW "
    f"AND {VELOCITY_WINDOW_S * 1_000_000} FOLLOWING) AS n FROM v WHERE us IS NOT NULL), "
    f"a AS (SELECT f.*, unnest(_rejection_reasons) AS anomaly FROM f UNION ALL "
    f"SELECT m.*, 'MIRROR_TRANSFER' FROM m WHERE EXISTS (SELECT 1 FROM m o WHERE o.transaction_id <> m.transaction_id "
    f"AND o.sender_msisdn = m.receiver_msisdn AND o.receiver_msisdn = m.sender_msisdn AND o.amount = m.amount "
    f"AND abs(o.us - m.us) <= {MIRROR_TOLERANCE_S * 1_000_000}) UNION ALL "
    f"SELECT v.*, 'VELOCITY' FROM v WHERE EXISTS (SELECT 1 FROM w WHERE w.n >= {VELOCITY_THRESHOLD} "
    f"AND w.sender_msisdn = v.sender_msisdn AND v.us BETWEEN w.us AND w.us + {VELOCITY_WINDOW_S * 1_000_000})) "
    f"SELECT transaction_id, anomaly, sender_msisdn, amount, initiated_at FROM a")
