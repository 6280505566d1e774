"""Silver to gold: customer history, four dimensions, the transaction fact and its assertions.

Surrogate keys are renumbered on every build, so the dimensions and the fact
are always rebuilt and published together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake import model
from txlake.functions.casts import to_timestamp_utc
from txlake.operators import calendar, checks, history, keys, lookups, rules
from txlake.plans import sql_text
from txlake.plans.silver import AS_OF, SilverInputs, flag_kept_customers, flag_transactions, latest_raw_customers, split_transactions
from txlake.session import checkpoint_root, materialize, publish, published, scratch_dir
from txlake.sources import catalog

CALENDAR_START = dt.date(2025, 12, 25)
CALENDAR_END = dt.date(2026, 4, 5)
FACT_COLUMNS = (
    "transaction_date", "customer_key", "agent_key", "operator_key", "transaction_id", "transaction_type", "channel",
    "amount", "fees", "currency", "transaction_status", "initiated_at", "completed_at",
)
GRAIN = ("transaction_date", "customer_key", "agent_key", "operator_key", "transaction_id")


def _utc(micros: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(micros / 1_000_000, tz=dt.timezone.utc)


# ---------------------------------------------------------------- customer history

class HistoryStore:
    """Versioned customer history on plain Parquet.

    Every applied run writes a complete new version folder; a one-row pointer
    naming the version and the applied run times is replaced only after the
    version is fully written, so readers never see a partial history.  Versions
    lie in buckets of customers, so a run shuffles its extract, not the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.pointer = f"{self.root}/_current"
        self._known = None

    def _state(self):
        """(published version path, its buckets, applied run times), read once and then kept up to date."""
        if self._known is None:
            state = published(self.spark, self.pointer)
            row = state.first() if state is not None else None
            self._known = (row["path"], row["buckets"], [_utc(us) for us in row["applied_us"]]) if row else (None, 0, [])
        return self._known

    def current(self) -> DataFrame | None:
        path, buckets, _ = self._state()
        return None if path is None else catalog.read_buckets(self.spark, path, "customer_id", buckets)

    def apply(self, source: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Apply one extract; a replay of an applied run is a no-op, an older run is refused."""
        path, _, applied = self._state()
        if run_ts in applied:
            return self.current()
        if applied and run_ts < max(applied):
            raise ValueError(f"run_ts {run_ts.isoformat()} is earlier than the history ({max(applied).isoformat()})")
        repeated = source.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").head(1)
        if repeated:
            raise ValueError(f"customer_id {repeated[0]['customer_id']} occurs more than once in the source of this run")
        cols = model.CUSTOMER_COLUMNS
        if path is None:
            new = history.initial(source, "customer_id", cols, run_ts)
        else:
            new = history.merge(self.current(), source, "customer_id", cols,
                                model.TRACKED_CUSTOMER_COLUMNS, run_ts)
        version = f"{self.root}/v{len(applied) + 1:05d}-{int(run_ts.timestamp() * 1_000_000)}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        catalog.write_buckets(new if path else new.repartition(buckets, "customer_id"), version, "customer_id", buckets)
        applied_us = [int(t.timestamp() * 1_000_000) for t in (*applied, run_ts)]
        publish(self.spark.createDataFrame([(version, buckets, applied_us)], "path string, buckets int, applied_us array<bigint>").coalesce(1), self.pointer)
        self._known = (version, buckets, [*applied, run_ts])
        return self.current()


def customer_landings(bronze_customers: DataFrame) -> list[tuple[str, dt.datetime]]:
    """(ingestion_date, landing time) of each customer extract, in landing order (a few rows)."""
    rows = (bronze_customers.groupBy("ingestion_date")
            .agg(F.unix_micros(F.max(to_timestamp_utc("_ingested_at"))).alias("us"))
            .orderBy("ingestion_date").collect())
    return [(r["ingestion_date"], _utc(r["us"])) for r in rows]


def build_history(lake: SilverInputs, root: str, runs: int | None = None) -> DataFrame:
    """Replay the customer extracts in landing order into the history under ``root``.

    Each run's source is the accepted customers of all extracts landed so far.
    The deduplicated rows are carried from run to run (latest of the previous
    winners and the new extract), so a run reads one extract, not all of them.
    """
    bronze = lake.bronze("customers")
    store = HistoryStore(lake.spark, root)
    kept = None
    for k, (date, run_ts) in enumerate(customer_landings(bronze)[:runs], start=1):
        landing = bronze.where(F.col("ingestion_date") == date)
        candidates = landing if kept is None else kept.unionByName(landing)
        kept = materialize(latest_raw_customers(candidates), f"{root}/_kept/run-{k:05d}")
        source = rules.split(flag_kept_customers(kept, lake.as_of))[0]
        store.apply(source, run_ts)
    return store.current()


# ---------------------------------------------------------------- dimensions and fact

def build_dim_customer(hist: DataFrame) -> DataFrame:
    keyed = keys.surrogate_keys(hist, [F.col("customer_id").asc_nulls_last(), F.col("valid_from").asc()], "customer_key")
    return keyed.select("customer_key", *model.CUSTOMER_COLUMNS, "valid_from", "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))


def build_dim_agent(silver_agents: DataFrame) -> DataFrame:
    keyed = keys.surrogate_keys(silver_agents, [F.col("agent_id").asc_nulls_last()], "agent_key")
    return keyed.select("agent_key", *model.AGENT_COLUMNS)


def build_dim_operator(silver_operators: DataFrame) -> DataFrame:
    keyed = keys.surrogate_keys(silver_operators, [F.col("operator_code").asc_nulls_last()], "operator_key")
    return keyed.select("operator_key", *model.OPERATOR_COLUMNS)


def customer_versions(silver_tx: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each silver transaction with the key of the customer version valid when it was initiated."""
    return lookups.point_in_time(silver_tx, dim_customer, "sender_msisdn", "msisdn", "initiated_at",
                                 columns=["customer_key"])


def star_keys(silver_tx: DataFrame, dim_customer: DataFrame, dim_agent: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Each silver transaction with its three surrogate keys.

    Agent and operator keys go to the transactions, as most transactions have no
    agent and would meet in one task if they were shuffled by it.
    """
    t = customer_versions(silver_tx, dim_customer)
    t = lookups.attach(t, F.broadcast(dim_agent), "agent_id", ["agent_key"])
    return lookups.attach(t, F.broadcast(dim_operator), "operator_code", ["operator_key"])


def build_fact(silver_tx: DataFrame, dim_customer: DataFrame, dim_agent: DataFrame, dim_operator: DataFrame) -> DataFrame:
    t = star_keys(silver_tx, dim_customer, dim_agent, dim_operator)
    return t.withColumn("transaction_date", F.to_date("initiated_at")).select(*FACT_COLUMNS)


class GoldModel:
    """The star schema of one lake under ``root``; each part is built and written on first use.

    Later steps read the written parts, so no part is computed twice and a job
    that needs one dimension builds nothing else.
    """

    def __init__(self, lake: SilverInputs, root: str | None = None, silver: dict[str, DataFrame] | None = None):
        """``silver`` holds outputs of the silver jobs, where they are written already."""
        self.lake, self.spark, self.silver = lake, lake.spark, silver or {}
        self.root = root or scratch_dir(lake.spark, "gold")

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.root}/{name}")

    @cached_property
    def silver_agents(self) -> DataFrame:
        return self.silver.get("silver_agents") or self._write(self.lake.agents(), "_silver/agents")

    @cached_property
    def silver_operators(self) -> DataFrame:
        return self.silver.get("silver_operators") or self._write(self.lake.operators(), "_silver/operators")

    @cached_property
    def silver_tx(self) -> DataFrame:
        if "silver_transactions" in self.silver:
            return self.silver["silver_transactions"]
        flagged = flag_transactions(self.lake.bronze("transactions"), self.silver_agents, self.silver_operators)
        return self._write(split_transactions(flagged)[0], "_silver/transactions")

    @cached_property
    def history(self) -> DataFrame:
        return self._write(build_history(self.lake, f"{self.root}/_history"), "customers_snapshot")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._write(build_dim_customer(self.history), "dim_customer")

    @cached_property
    def dim_agent(self) -> DataFrame:
        return self._write(build_dim_agent(self.silver_agents), "dim_agent")

    @cached_property
    def dim_operator(self) -> DataFrame:
        return self._write(build_dim_operator(self.silver_operators), "dim_operator")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._write(calendar.calendar(self.spark, CALENDAR_START, CALENDAR_END), "dim_date")

    @cached_property
    def fact(self) -> DataFrame:
        rows = build_fact(self.silver_tx, self.dim_customer, self.dim_agent, self.dim_operator)
        return write_fact(rows, f"{self.root}/fact_transaction")

    def tables(self) -> dict[str, DataFrame]:
        return {"customers_snapshot": self.history, "dim_customer": self.dim_customer, "dim_agent": self.dim_agent,
                "dim_operator": self.dim_operator, "dim_date": self.dim_date, "fact_transaction": self.fact}


def by_date_ranges(fact: DataFrame) -> DataFrame:
    """Range-partition the fact on (date, id) so each task writes a few date folders, not every date."""
    return fact.repartitionByRange(F.col("transaction_date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first())


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by transaction date and return it read back in fact column order."""
    by_date_ranges(fact).write.mode("overwrite").partitionBy("transaction_date").parquet(path)
    return read_fact(fact.sparkSession, path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    return back.withColumn("transaction_date", F.col("transaction_date").cast("date")).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- assertions

KEY_COLUMNS = {
    "dim_customer": ("customer_key",), "dim_agent": ("agent_key", "agent_id"),
    "dim_operator": ("operator_key", "operator_code"), "dim_date": ("full_date",),
}
PARENTS = {
    "transaction_date": ("dim_date", "full_date"), "customer_key": ("dim_customer", "customer_key"),
    "agent_key": ("dim_agent", "agent_key"), "operator_key": ("dim_operator", "operator_key"),
}
ASSERTIONS = (
    *(f"{kind}_{table}_{column}" for table, columns in KEY_COLUMNS.items() for column in columns for kind in ("unique", "not_null")),
    "unique_fact_transaction_transaction_id", "not_null_fact_transaction_transaction_id",
    "not_null_fact_transaction_transaction_date",
    *(f"relationships_fact_transaction_{column}" for column in PARENTS),
    "composite_key_fact_transaction",
)


def assertion_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Every value that violates one of the 20 star-schema assertions.

    ``row_count`` is the number of table rows with that value, ``failures`` what
    the assertion counts: repeated values or key combinations once each, NULLs
    and rows without a parent row by row.  The fact's ids are
    counted from the counts of its key combinations, and its four foreign keys
    are checked together in a pass that shuffles no row whose keys exist.
    """
    is_null = F.col("value").isNull()
    parts = []
    for table, columns in KEY_COLUMNS.items():
        name = F.concat(F.when(is_null, F.lit("not_null_")).otherwise(F.lit("unique_")), F.lit(f"{table}_"), F.col("column"))
        parts.append(checks.value_counts(t[table], columns).where(is_null | (F.col("n") > 1)).select(
            name.alias("assertion"), F.col("value").alias("violating_value"), F.col("n").alias("row_count"),
            F.when(is_null, F.col("n")).otherwise(F.lit(1)).alias("failures")))

    fact = t["fact_transaction"]
    repeated = F.col("n") > 1
    ids = fact.groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("n")).groupBy("transaction_id").agg(
        F.sum("n").alias("n"), F.count_if(repeated).alias("combinations"), F.sum(F.when(repeated, F.col("n"))).alias("repeats"))
    no_id = F.col("transaction_id").isNull()
    found = F.array(
        F.when(no_id, F.struct(F.lit("not_null_fact_transaction_transaction_id").alias("assertion"),
                               F.col("n").alias("row_count"), F.col("n").alias("failures")))
        .when(repeated, F.struct(F.lit("unique_fact_transaction_transaction_id").alias("assertion"),
                                 F.col("n").alias("row_count"), F.lit(1).cast("bigint").alias("failures"))),
        F.when(F.col("combinations") > 0, F.struct(F.lit("composite_key_fact_transaction").alias("assertion"),
                                                   F.col("repeats").alias("row_count"), F.col("combinations").alias("failures"))))
    parts.append(ids.select("transaction_id", F.explode(F.array_compact(found)).alias("v")).select(
        "v.assertion", F.col("transaction_id").alias("violating_value"), "v.row_count", "v.failures"))

    undated = fact.where(F.col("transaction_date").isNull()).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
    parts.append(undated.select(F.lit("not_null_fact_transaction_transaction_date").alias("assertion"),
                                F.lit(None).cast("string").alias("violating_value"), F.col("n").alias("row_count"), F.col("n").alias("failures")))
    orphans = checks.unknown_keys(fact, {column: (t[table], field) for column, (table, field) in PARENTS.items()})
    parts.append(orphans.select(F.concat(F.lit("relationships_fact_transaction_"), F.col("column")).alias("assertion"),
                                F.col("value").alias("violating_value"), F.col("n").alias("row_count"), F.col("n").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def assertion_results(t: dict[str, DataFrame]) -> DataFrame:
    """The 20 star-schema assertions, one summary row each."""
    spark = t["fact_transaction"].sparkSession
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, ASSERTIONS))).alias("assertion"))
    found = assertion_violations(t).groupBy("assertion").agg(F.sum("failures").alias("failures"))
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return names.join(found, "assertion", "left").select(
        "assertion", failures.alias("failures"), (failures > 0).alias("should_warn"), (failures > 0).alias("should_error"))


# ---------------------------------------------------------------- jobs

def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer versions after replaying every customer extract in landing order."""
    g = SilverInputs(spark, tables_dir)
    return build_history(g, f"{scratch_dir(spark, 'customer_history')}/history")


def scd2_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First snapshot of customer history from the first customer extract."""
    g = SilverInputs(spark, tables_dir)
    return build_history(g, f"{scratch_dir(spark, 'scd2_initial')}/history", runs=1)


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after the first snapshot and one merge of the second extract."""
    g = SilverInputs(spark, tables_dir)
    return build_history(g, f"{scratch_dir(spark, 'scd2_merge')}/history", runs=2)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GoldModel(SilverInputs(spark, tables_dir)).dim_customer


def dim_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dim_agent(SilverInputs(spark, tables_dir).agents())


def dim_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_dim_operator(SilverInputs(spark, tables_dir).operators())


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension over the fixed span; a transaction outside it fails the date assertion."""
    return calendar.calendar(spark, CALENDAR_START, CALENDAR_END)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless keys over silver transactions in transaction id order."""
    silver = SilverInputs(spark, tables_dir).silver_transactions()
    return keys.surrogate_keys(silver.select("transaction_id"), [F.col("transaction_id").asc_nulls_last()], "row_key")


def point_in_time_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = GoldModel(SilverInputs(spark, tables_dir))
    return customer_versions(g.silver_tx, g.dim_customer).select("transaction_id", "sender_msisdn", "initiated_at",
                                                                   "customer_key")


def star_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = GoldModel(SilverInputs(spark, tables_dir))
    return star_keys(g.silver_tx, g.dim_customer, g.dim_agent, g.dim_operator).select(
        "transaction_id", "customer_key", "agent_key", "operator_key")


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact, write it partitioned by transaction date, return it read back."""
    return GoldModel(SilverInputs(spark, tables_dir)).fact


def customer_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that found a customer version, and those on a version later than the customer's first."""
    g = GoldModel(SilverInputs(spark, tables_dir))
    firsts = g.dim_customer.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    later = (g.dim_customer.join(firsts, g.dim_customer["customer_id"].eqNullSafe(firsts["customer_id"]))
             .select("customer_key", (F.col("valid_from") > F.col("_first")).alias("_later")))
    f = lookups.attach(g.fact, later, "customer_key", ["_later"])
    r = f.agg(F.count(F.lit(1)).cast("bigint").alias("facts"),
              F.count_if(F.col("customer_key").isNotNull()).cast("bigint").alias("matched"),
              F.count_if(F.col("_later")).cast("bigint").alias("on_later_version"))
    return r.withColumn("match_pct", F.bround(F.try_divide(F.col("matched") * 100.0, F.col("facts").cast("double")), 2))


def star(spark: SparkSession, tables_dir: str, out: str | None) -> dict[str, DataFrame]:
    """The tables to test: those published under ``out`` if it is named, otherwise a new build."""
    return published_star(spark, tables_dir, out) if out else GoldModel(SilverInputs(spark, tables_dir)).tables()


def assertion_suite(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return assertion_results(star(spark, tables_dir, out))


def assert_unique(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return checks.unique_violations(star(spark, tables_dir, out)["fact_transaction"], "transaction_id")


def assert_not_null(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    fact = star(spark, tables_dir, out)["fact_transaction"]
    return checks.not_null_violations(fact, "transaction_date").select("transaction_id", "initiated_at")


def assert_relationship(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    t = star(spark, tables_dir, out)
    v = checks.relationship_violations(t["fact_transaction"], "customer_key", t["dim_customer"], "customer_key",
                                       where="customer_key is not null")
    return v.select("transaction_id", "customer_key")


def assert_composite_key(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return checks.composite_key_violations(star(spark, tables_dir, out)["fact_transaction"], GRAIN)


def assertion_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    t = star(spark, tables_dir, out)
    fact = t["fact_transaction"]
    return reduce(DataFrame.unionByName, [
        checks.summary("unique_fact_transaction_transaction_id", checks.unique_violations(fact, "transaction_id")),
        checks.summary("not_null_fact_transaction_transaction_date", checks.not_null_violations(fact, "transaction_date")),
        checks.summary("relationships_fact_transaction_customer_key",
                       checks.relationship_violations(fact, "customer_key", t["dim_customer"], "customer_key")),
        checks.summary("composite_key_fact_transaction", checks.composite_key_violations(fact, GRAIN)),
    ])


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the star schema of one lake is published unless the caller names a folder."""
    lake_id = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/txlake/published-gold/{lake_id}"


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The six tables of the last complete build under ``root``, as they stand; None before the first build."""
    state = published(spark, f"{root.rstrip('/')}/_published")
    if state is None:
        return None
    build = state.first()["path"]
    names = ("customers_snapshot", *KEY_COLUMNS)
    return {name: spark.read.parquet(f"{build}/{name}") for name in names} | {
        "fact_transaction": read_fact(spark, f"{build}/fact_transaction")}


def publish_gold(model: GoldModel, root: str) -> dict[str, DataFrame]:
    """Build all six tables of ``model``, run the 20 assertions over them and publish the build under ``root``."""
    tables = model.tables()
    materialize(assertion_results(tables), f"{model.root}/_assertions")
    publish(model.spark.createDataFrame([(model.root,)], "path string").coalesce(1), f"{root}/_published")
    return tables


def new_build(root: str) -> str:
    return f"{root}/build-{uuid.uuid4().hex[:12]}"


def gold_build(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build, test and publish the star schema; report row counts.

    Each build is a new folder under ``out`` (by default one folder per lake)
    with its assertion results in ``_assertions``.  ``out/_published`` names the
    latest build and moves on only after all tables and assertions are written,
    so readers keep the previous build until then and a failed one never replaces it.
    """
    root = (out or warehouse_root(spark, tables_dir)).rstrip("/")
    tables = publish_gold(GoldModel(SilverInputs(spark, tables_dir), new_build(root)), root)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])


def published_star(spark: SparkSession, tables_dir: str, out: str | None = None) -> dict[str, DataFrame]:
    """The published star schema of a lake; the first call builds it."""
    root = out or warehouse_root(spark, tables_dir)
    if published_tables(spark, root) is None:
        gold_build(spark, tables_dir, root)
    return published_tables(spark, root)


def published_gold_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Values that violate the star-schema assertions in the tables as published, without a rebuild.

    One row per assertion and value (NULL for a missing value) with the number of rows that hold it.
    """
    return assertion_violations(published_star(spark, tables_dir, out)).select("assertion", "violating_value", "row_count")


def monthly_activity(t: dict[str, DataFrame]) -> DataFrame:
    """Transactions, amounts and customers per month, operator, KYC level, currency and status.

    The KYC level is that of the customer version the fact points to, so a later
    change never alters earlier months.  A transaction with several fact rows
    counts once in every group that its rows fall into.
    """
    groups = ["year", "month", "operator_code", "kyc_level", "currency", "transaction_status"]
    f = lookups.attach(t["fact_transaction"], t["dim_operator"], "operator_key", ["operator_code"])
    f = lookups.attach(f, t["dim_customer"], "customer_key", ["customer_id", "kyc_level"])
    f = f.withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")})
    sums = (f.groupBy(*groups, "transaction_id").agg(F.max("amount").alias("amount")).groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_total"), F.lit(0).alias("customers")))
    people = (f.where(F.col("customer_id").isNotNull()).select(*groups, "customer_id").distinct().groupBy(*groups)
              .agg(F.lit(0).alias("transactions"), F.lit(None).cast("double").alias("amount_total"),
                   F.count(F.lit(1)).alias("customers")))
    return sums.unionByName(people).groupBy(*groups).agg(
        F.sum("transactions").cast("bigint").alias("transactions"), F.sum("amount_total").alias("amount_total"),
        F.sum("customers").cast("bigint").alias("customers"))


def activity_by_kyc_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly activity per operator and the KYC level that customers had at the time."""
    g = GoldModel(SilverInputs(spark, tables_dir))
    return monthly_activity({"fact_transaction": g.fact, "dim_operator": g.dim_operator, "dim_customer": g.dim_customer})


# ---------------------------------------------------------------- reference statements (DuckDB)
# Independent SQL statements of what the jobs above return, used to test them.

DIM_AGENT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY agent_id ASC NULLS LAST) AS BIGINT) AS agent_key, "
    f"{', '.join(model.AGENT_COLUMNS)} FROM ({sql_text.silver_agents()})")
DIM_OPERATOR_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY operator_code ASC NULLS LAST) AS BIGINT) AS operator_key, "
    f"{', '.join(model.OPERATOR_COLUMNS)} FROM ({sql_text.silver_operators()})")
SURROGATE_KEYS_SQL = (
    f"SELECT transaction_id, CAST(row_number() OVER (ORDER BY transaction_id ASC NULLS LAST) AS BIGINT) AS row_key "
    f"FROM ({sql_text.flagged_transactions()}) WHERE len(_rejection_reasons) = 0")

CUSTOMER_HISTORY_SQL = sql_text.history_versions()
SCD2_INITIAL_SQL = sql_text.history_versions("1")
SCD2_MERGE_SQL = sql_text.history_versions("2")
DIM_CUSTOMER_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, valid_from) AS BIGINT) AS customer_key, "
    f"{', '.join(model.CUSTOMER_COLUMNS)}, valid_from, valid_to, valid_to IS NULL AS is_current FROM ({CUSTOMER_HISTORY_SQL})")
_SILVER_TX = f"SELECT * FROM ({sql_text.flagged_transactions()}) WHERE len(_rejection_reasons) = 0"
_PIT_ROWS = (
    f"SELECT t.*, c.customer_key FROM ({_SILVER_TX}) t LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON c.msisdn = t.sender_msisdn "
    f"AND c.valid_from <= t.initiated_at AND (c.valid_to IS NULL OR t.initiated_at < c.valid_to)")
POINT_IN_TIME_JOIN_SQL = f"SELECT transaction_id, sender_msisdn, initiated_at, customer_key FROM ({_PIT_ROWS})"
_STAR_ROWS = (
    f"SELECT p.*, a.agent_key, o.operator_key FROM ({_PIT_ROWS}) p "
    f"LEFT JOIN ({DIM_AGENT_SQL}) a ON a.agent_id = p.agent_id LEFT JOIN ({DIM_OPERATOR_SQL}) o ON o.operator_code = p.operator_code")
STAR_KEY_LOOKUP_SQL = f"SELECT transaction_id, customer_key, agent_key, operator_key FROM ({_STAR_ROWS})"
FACT_TRANSACTION_SQL = (
    f"SELECT CAST(initiated_at AS DATE) AS transaction_date, customer_key, agent_key, operator_key, transaction_id, "
    f"transaction_type, channel, amount, fees, currency, transaction_status, initiated_at, completed_at "
    f"FROM ({_STAR_ROWS})")
CUSTOMER_MATCH_RATE_SQL = (
    f"WITH f AS ({FACT_TRANSACTION_SQL}), d AS (SELECT customer_key, valid_from > min(valid_from) OVER "
    f"(PARTITION BY customer_id) AS later FROM ({DIM_CUSTOMER_SQL})) "
    f"SELECT CAST(count(*) AS BIGINT) AS facts, CAST(count(f.customer_key) AS BIGINT) AS matched, "
    f"CAST(count(*) FILTER (WHERE d.later) AS BIGINT) AS on_later_version, "
    f"{sql_text.pct('count(f.customer_key)', 'count(*)')} AS match_pct FROM f LEFT JOIN d ON f.customer_key = d.customer_key")
_GRAIN = ", ".join(GRAIN)
ASSERT_UNIQUE_SQL = (
    f"SELECT transaction_id AS dup_value, CAST(count(*) AS BIGINT) AS n FROM ({FACT_TRANSACTION_SQL}) "
    f"WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1")
ASSERT_NOT_NULL_SQL = f"SELECT transaction_id, initiated_at FROM ({FACT_TRANSACTION_SQL}) WHERE transaction_date IS NULL"
ASSERT_RELATIONSHIP_SQL = (
    f"SELECT transaction_id, customer_key FROM ({FACT_TRANSACTION_SQL}) f WHERE customer_key IS NOT NULL "
    f"AND customer_key NOT IN (SELECT customer_key FROM ({DIM_CUSTOMER_SQL}) WHERE customer_key IS NOT NULL)")
ASSERT_COMPOSITE_KEY_SQL = (
    f"SELECT {_GRAIN}, CAST(count(*) AS BIGINT) AS n FROM ({FACT_TRANSACTION_SQL}) GROUP BY ALL HAVING count(*) > 1")


def _summary_sql(name: str, violations: str) -> str:
    return (f"SELECT {sql_text.q(name)} AS assertion, CAST(count(*) AS BIGINT) AS failures, count(*) > 0 AS should_warn, "
            f"count(*) > 0 AS should_error FROM ({violations})")


ASSERTION_SUMMARY_SQL = " UNION ALL ".join([
    _summary_sql("unique_fact_transaction_transaction_id", ASSERT_UNIQUE_SQL),
    _summary_sql("not_null_fact_transaction_transaction_date", ASSERT_NOT_NULL_SQL),
    _summary_sql("relationships_fact_transaction_customer_key", ASSERT_RELATIONSHIP_SQL),
    _summary_sql("composite_key_fact_transaction", ASSERT_COMPOSITE_KEY_SQL),
])
DIM_DATE_SQL = (
    f"SELECT CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, "
    f"CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day, "
    f"CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) IN (6, 7) AS is_weekend "
    f"FROM (SELECT unnest(generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 DAY)) AS d)")
_TABLES = {"dim_customer": DIM_CUSTOMER_SQL, "dim_agent": DIM_AGENT_SQL, "dim_operator": DIM_OPERATOR_SQL,
           "dim_date": DIM_DATE_SQL, "fact_transaction": FACT_TRANSACTION_SQL}


def _suite_sql() -> str:
    parts = []
    for table, column in (("dim_customer", "customer_key"), ("dim_agent", "agent_key"), ("dim_agent", "agent_id"),
                          ("dim_operator", "operator_key"), ("dim_operator", "operator_code"),
                          ("dim_date", "full_date"), ("fact_transaction", "transaction_id")):
        src = _TABLES[table]
        parts.append(_summary_sql(f"unique_{table}_{column}", f"SELECT {column} FROM ({src}) WHERE {column} IS NOT NULL "
                                                              f"GROUP BY {column} HAVING count(*) > 1"))
        parts.append(_summary_sql(f"not_null_{table}_{column}", f"SELECT 1 FROM ({src}) WHERE {column} IS NULL"))
    parts.append(_summary_sql("not_null_fact_transaction_transaction_date", ASSERT_NOT_NULL_SQL))
    for column, parent, field in (("transaction_date", "dim_date", "full_date"), ("customer_key", "dim_customer", "customer_key"),
                                  ("agent_key", "dim_agent", "agent_key"), ("operator_key", "dim_operator", "operator_key")):
        parts.append(_summary_sql(
            f"relationships_fact_transaction_{column}",
            f"SELECT 1 FROM ({FACT_TRANSACTION_SQL}) f WHERE {column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM ({_TABLES[parent]}) p WHERE p.{field} = f.{column})"))
    parts.append(_summary_sql("composite_key_fact_transaction", ASSERT_COMPOSITE_KEY_SQL))
    return " UNION ALL ".join(parts)


ASSERTION_SUITE_SQL = _suite_sql()
GOLD_BUILD_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(name)} AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({src})"
    for name, src in (("customers_snapshot", CUSTOMER_HISTORY_SQL), *_TABLES.items()))
_ACTIVITY_GROUPS = "year, month, operator_code, kyc_level, currency, transaction_status"
ACTIVITY_BY_KYC_LEVEL_SQL = (
    f"WITH f AS (SELECT year(f.transaction_date) AS year, month(f.transaction_date) AS month, o.operator_code, c.kyc_level, "
    f"f.currency, f.transaction_status, f.transaction_id, f.amount, c.customer_id FROM ({FACT_TRANSACTION_SQL}) f "
    f"LEFT JOIN ({DIM_OPERATOR_SQL}) o USING (operator_key) LEFT JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_key)), "
    f"t AS (SELECT {_ACTIVITY_GROUPS}, transaction_id, max(amount) AS amount, list(customer_id) AS ids FROM f GROUP BY ALL) "
    f"SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, operator_code, kyc_level, currency, "
    f"transaction_status, CAST(count(*) AS BIGINT) AS transactions, sum(amount) AS amount_total, "
    f"CAST(len(list_distinct(flatten(list(ids)))) AS BIGINT) AS customers FROM t GROUP BY {_ACTIVITY_GROUPS}")
