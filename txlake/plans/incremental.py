"""Incremental silver transactions: merge each bronze landing instead of recomputing everything.

The state holds one kept row per transaction id with its limit and reasons.  A
landing upserts by id: the stored rows of the ids it touches and its own rows
are deduplicated together with the batch ordering and flagged again.  The result
is added as a new part, with a list of the ids whose earlier rows it replaces, so
a landing writes its own ids only, however many dates they fall on.  Parts lie in
buckets of ids, so finding the touched rows shuffles the landing, not the state.

A part counts from the moment it is entered in the log, which is written last: a
merge that was stopped leaves the state as it was and is mended by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.functions.casts import to_timestamp_utc
from txlake.model import REASONS_COLUMN
from txlake.operators import rules
from txlake.plans import sql_text
from txlake.plans.silver import (SilverInputs, build_silver_agents, build_silver_operators, flag_deduplicated, latest_transactions,
                                 typed_transactions)
from txlake.session import materialize, read_if_exists, scratch_dir
from txlake.sources import catalog

KEY_COL, TARGET_COL, PART_COL = "state_key", "state_target", "state_part"
TARGETS = ("silver", "quarantine")


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the transaction id as a key that is never NULL, as NULL ids form one group."""
    return rows.withColumn(KEY_COL, F.coalesce(F.concat(F.lit("="), "transaction_id"), F.lit("")))


class IncrementalSilver:
    """Silver and quarantined transactions in the parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/applied"
        self._read = {}

    def _applied(self) -> list:
        """The log: one row per part, with its landing, number, folder and buckets."""
        found = read_if_exists(self.spark, self.log, "landing_id string, part bigint, path string, buckets int")
        return [] if found is None else found.orderBy("part").collect()

    def _part(self, row, target: str) -> DataFrame | None:
        """The rows of one part and target; None if it has none.  A part never changes, so it is looked up once."""
        folder = f"{row['path']}/rows/{TARGET_COL}={target}"
        if folder not in self._read:
            exists = read_if_exists(self.spark, folder) is not None
            self._read[folder] = catalog.read_buckets(self.spark, folder, KEY_COL, row["buckets"]) if exists else None
        return self._read[folder]

    def _stored(self, parts: list, *targets: str, keys: DataFrame | None = None) -> DataFrame | None:
        """The rows in force, with their key; only those of ``keys`` if given."""
        found = [(row["part"], self._part(row, target)) for row in parts for target in targets]
        found = [df.withColumn(PART_COL, F.lit(part)) for part, df in found if df is not None]
        if not found:
            return None
        rows = found[0]
        for df in found[1:]:
            rows = rows.unionByName(df)
        if keys is not None:
            rows = rows.join(keys.hint("shuffle_hash"), KEY_COL, "left_semi")
        replaced = self.spark.read.schema(f"{KEY_COL} string, replaced_by bigint").parquet(*(f"{row['path']}/replaced" for row in parts))
        newest = replaced.groupBy(KEY_COL).agg(F.max("replaced_by").alias("replaced_by"))
        rows = rows.join(newest.hint("shuffle_hash"), KEY_COL, "left")
        return rows.where(F.col("replaced_by").isNull() | (F.col(PART_COL) >= F.col("replaced_by"))).drop("replaced_by", PART_COL)

    def _target(self, *targets: str) -> DataFrame | None:
        parts = self._applied()
        rows = self._stored(parts, *targets)
        if rows is None and parts:  # nothing was ever stored for this target
            rows = self._stored(parts, *TARGETS)
            rows = None if rows is None else rows.limit(0)
        return None if rows is None else rows.drop(KEY_COL)

    def current(self) -> DataFrame | None:
        """Every kept transaction with its limit and reasons."""
        return self._target(*TARGETS)

    def silver(self) -> DataFrame | None:
        """The accepted transactions as they stand, without limit and reasons."""
        rows = self._target("silver")
        return None if rows is None else rows.drop("transaction_limit_daily", REASONS_COLUMN)

    def quarantine(self) -> DataFrame | None:
        """The rejected transactions as they stand, with limit and reasons."""
        return self._target("quarantine")

    def _add(self, landing_id: str | None, parts: list, rows: DataFrame, replaced: DataFrame | None) -> None:
        """Store ``rows`` as a new part that replaces the earlier rows of the keys in ``replaced``."""
        part, path = len(parts) + 1, f"{self.root}/parts/{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        catalog.write_buckets(rows.withColumn(TARGET_COL, rules.target_of()), f"{path}/rows", KEY_COL, buckets, TARGET_COL)
        keys = self.spark.createDataFrame([], f"{KEY_COL} string") if replaced is None else replaced.select(KEY_COL)
        keys.withColumn("replaced_by", F.lit(part).cast("bigint")).write.parquet(f"{path}/replaced")
        entry = self.spark.createDataFrame([(landing_id, part, path, buckets)], "landing_id string, part bigint, path string, buckets int")
        entry.coalesce(1).write.mode("append").parquet(self.log)

    def apply(self, landing_id: str, rows: DataFrame, agents: DataFrame, operators: DataFrame) -> DataFrame:
        """Merge one landing's bronze rows; a landing already applied changes nothing."""
        parts = self._applied()
        if landing_id in [row["landing_id"] for row in parts]:
            return self.current()
        typed = _keyed(typed_transactions(rows))
        touched = self._stored(parts, *TARGETS, keys=_keyed(rows).select(KEY_COL).distinct())
        if touched is not None:  # written, as both the new part and its list of replaced ids need it
            touched = materialize(touched, f"{self.root}/_touched-{uuid.uuid4().hex[:8]}")
        versions = typed if touched is None else typed.unionByName(touched.select(*typed.columns))
        self._add(landing_id, parts, flag_deduplicated(latest_transactions(versions, KEY_COL), agents, operators), touched)
        return self.current()

    def judge_again(self, agents: DataFrame, operators: DataFrame) -> DataFrame:
        """Flag every kept transaction with new reference data and move those whose verdict changed.

        Returns the transactions whose reasons differ, with the reasons before
        and after.  Only transactions whose limit or reasons changed are written.
        """
        parts = self._applied()
        old = self._stored(parts, *TARGETS).withColumnsRenamed({REASONS_COLUMN: "reasons_before", "transaction_limit_daily": "_limit_before"})
        reasons_differ = F.col("reasons_before") != F.col(REASONS_COLUMN)
        differs = reasons_differ | ~F.col("_limit_before").eqNullSafe(F.col("transaction_limit_daily"))
        judged = materialize(flag_deduplicated(old, agents, operators).where(differs), f"{self.root}/_judged-{uuid.uuid4().hex[:8]}")
        if not judged.isEmpty():
            self._add(None, parts, judged.drop("reasons_before", "_limit_before"), judged)
        change = (F.when(F.size(REASONS_COLUMN) == 0, F.lit("RELEASED")).when(F.size("reasons_before") == 0, F.lit("QUARANTINED"))
                  .otherwise(F.lit("CHANGED")))
        return judged.where(reasons_differ).select("transaction_id", change.alias("change"), "reasons_before",
                                                   F.col(REASONS_COLUMN).alias("reasons_after"))


def landings(bronze_tx: DataFrame) -> list[str]:
    """Landing times of bronze transactions in order (one value per landed file; a few rows)."""
    rows = (bronze_tx.select("_ingested_at").distinct()
            .withColumn("_t", to_timestamp_utc("_ingested_at")).orderBy("_t", "_ingested_at").collect())
    return [r["_ingested_at"] for r in rows]


def silver_transactions_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged transactions after merging every bronze landing in landing order."""
    lake = SilverInputs(spark, tables_dir)
    bronze_tx = lake.bronze("transactions")
    work = scratch_dir(spark, "silver_incremental")
    agents = lake.agents()
    agents.write.mode("overwrite").parquet(f"{work}/_agents")
    lake.operators().write.mode("overwrite").parquet(f"{work}/_operators")
    agents, operators = spark.read.parquet(f"{work}/_agents"), spark.read.parquet(f"{work}/_operators")
    store = IncrementalSilver(spark, f"{work}/state")
    for landing_id in landings(bronze_tx):
        store.apply(landing_id, bronze_tx.where(F.col("_ingested_at") == landing_id), agents, operators)
    return store.current()


def first_landing(bronze: DataFrame) -> DataFrame:
    return bronze.join(bronze.agg(F.min("ingestion_date").alias("ingestion_date")), "ingestion_date", "left_semi")


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose verdict changes when agents and operators are updated from their first landing to all.

    They move between silver and quarantine; the result lists each with its reasons before and after.
    """
    lake = SilverInputs(spark, tables_dir)
    work = scratch_dir(spark, "quarantine_release")
    store = IncrementalSilver(spark, f"{work}/state")
    store.apply("all", lake.bronze("transactions"), build_silver_agents(first_landing(lake.bronze("agents"))),
                build_silver_operators(first_landing(lake.bronze("operators"))))
    return store.judge_again(lake.agents(), lake.operators())


# ---------------------------------------------------------------- reference statement (DuckDB)

def _judged_sql(reference_rows: str) -> str:
    tables = ("bronze_agents", "bronze_operators")
    views = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {reference_rows.format(t=t)})" for t in tables)
    return f"WITH {views} SELECT transaction_id, _rejection_reasons AS r FROM ({sql_text.flagged_transactions()})"


QUARANTINE_RELEASE_SQL = (
    f"SELECT transaction_id, CASE WHEN len(a.r) = 0 THEN 'RELEASED' WHEN len(b.r) = 0 THEN 'QUARANTINED' ELSE 'CHANGED' END "
    f"AS change, b.r AS reasons_before, a.r AS reasons_after "
    f"FROM ({_judged_sql('ingestion_date = (SELECT min(ingestion_date) FROM main.{t})')}) b "
    f"JOIN ({_judged_sql('true')}) a USING (transaction_id) WHERE a.r <> b.r")
