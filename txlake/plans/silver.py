"""Bronze to silver: typing, normalisation, deduplication, rule flags and the quarantine.

Rows are deduplicated before they are validated, so a bad newest version hides
an older good one; the dropped versions are available from ``superseded_rows``.
Agents and operators are built before transactions, which need them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake import model
from txlake.functions.casts import to_date_lenient, to_date_strict, to_double, to_timestamp_utc
from txlake.functions.phones import is_valid_msisdn, normalize_msisdn
from txlake.functions.text import join_reasons
from txlake.model import REASONS_COLUMN
from txlake.operators import dedup, lookups, rules
from txlake.plans import sql_text
from txlake.session import ensure_utc, materialize, scratch_dir
from txlake.sources.bronze import read_bronze, scan_landings_if_any

AS_OF = dt.date(2026, 4, 1)
LINEAGE_TAIL = ("_source_file", "_batch_id", "ingestion_date")


def _latest(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Newest row per key: order column, then landing time, then every other column."""
    others = [c for c in df.columns if c not in (key, order_col, "_ingested_at")]
    ordering = dedup.latest_ordering([order_col, to_timestamp_utc("_ingested_at"), "_ingested_at"], others)
    return dedup.keep_latest(df, key, ordering)


# ---------------------------------------------------------------- typing

def typed_transactions(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({
        "amount": to_double("amount"),
        "initiated_at": to_timestamp_utc("initiated_at"),
        "completed_at": to_timestamp_utc("completed_at"),
        "sender_msisdn": normalize_msisdn("sender_msisdn"),
        "receiver_msisdn": normalize_msisdn("receiver_msisdn"),
    })


def typed_customers(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({
        "registration_date": to_date_strict("registration_date"),
        "account_balance": to_double("account_balance"),
        "msisdn": normalize_msisdn("msisdn"),
    })


def typed_agents(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({
        "latitude": to_double("latitude"),
        "longitude": to_double("longitude"),
        "onboarding_date": to_date_strict("onboarding_date"),
    })


def typed_operators(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({
        "transaction_limit_daily": to_double("transaction_limit_daily"),
        "transaction_limit_monthly": to_double("transaction_limit_monthly"),
        "service_start_date": to_date_strict("service_start_date"),
    })


def build_silver_fx_rates(bronze: DataFrame) -> DataFrame:
    """Every rate row, typed; rates have no key and are not deduplicated."""
    return bronze.withColumns({"exchange_rate": to_double("exchange_rate"), "rate_date": to_date_strict("rate_date")})


# ---------------------------------------------------------------- reference tables

def build_silver_operators(bronze: DataFrame) -> DataFrame:
    """Latest landed row per operator code, typed."""
    t = typed_operators(bronze)
    others = [c for c in t.columns if c not in ("operator_code", "_ingested_at")]
    ordering = dedup.latest_ordering([to_timestamp_utc("_ingested_at"), "_ingested_at"], others)
    return dedup.keep_latest(t, "operator_code", ordering)


def build_silver_agents(bronze: DataFrame) -> DataFrame:
    """Latest row per agent by onboarding date; missing coordinates are allowed."""
    return _latest(typed_agents(bronze), "agent_id", "onboarding_date")


# ---------------------------------------------------------------- transactions

def latest_transactions(typed: DataFrame, key: str) -> DataFrame:
    return _latest(typed, key, "initiated_at")


def dedup_transactions(typed: DataFrame) -> DataFrame:
    return latest_transactions(typed, "transaction_id")


def transaction_rules() -> list:
    """The four transaction rules, in reporting order."""
    amount, limit = F.col("amount"), F.col("transaction_limit_daily")
    return [
        (model.NEGATIVE_AMOUNT, amount < 0),
        (model.OVER_DAILY_LIMIT, amount > limit),
        (model.ORPHAN_AGENT, F.col("agent_id").isNotNull() & F.col("_agent_exists").isNull()),
        (model.INVALID_SENDER, ~is_valid_msisdn("sender_msisdn")),
    ]


def flag_transactions(bronze_tx: DataFrame, silver_agents: DataFrame, silver_operators: DataFrame) -> DataFrame:
    """Deduplicated transactions with the operator's daily limit and ordered rejection reasons."""
    return flag_deduplicated(dedup_transactions(typed_transactions(bronze_tx)), silver_agents, silver_operators)


def flag_deduplicated(t: DataFrame, silver_agents: DataFrame, silver_operators: DataFrame) -> DataFrame:
    """Attach the daily limit and the agent check to typed, deduplicated rows, then flag them.

    The reference keys go to the transactions: most transactions have no agent,
    so shuffling them by agent would gather them in one task.
    """
    t = lookups.attach(t, F.broadcast(silver_operators), "operator_code", ["transaction_limit_daily"])
    t = lookups.existence_flag(t, F.broadcast(silver_agents), "agent_id", "_agent_exists")
    return rules.flag(t, transaction_rules()).drop("_agent_exists")


def split_transactions(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver drops the limit and the reasons; the quarantine keeps both."""
    return rules.split(flagged, silver_drop=("transaction_limit_daily",))


# ---------------------------------------------------------------- customers

def birth_date_rules(as_of: dt.date) -> list:
    bd = to_date_lenient("birth_date")
    return [
        (model.INVALID_BIRTH_DATE, F.col("birth_date").isNull() | bd.isNull()),
        (model.BIRTH_DATE_TOO_OLD, F.year(bd) < 1920),
        (model.BIRTH_DATE_FUTURE, bd > F.lit(as_of)),
    ]


def latest_raw_customers(bronze_customers: DataFrame) -> DataFrame:
    """Raw customer rows that win deduplication, compared on their typed values (same winner as ``flag_customers``).

    The latest row of a union equals the latest of (latest of one part) and the
    other part, so winners can be carried from one extract to the next.
    """
    typed = {"registration_date": to_date_strict("registration_date"), "account_balance": to_double("account_balance"),
             "msisdn": normalize_msisdn("msisdn")}
    others = [typed.get(c, F.col(c)) for c in bronze_customers.columns
              if c not in ("customer_id", "registration_date", "_ingested_at")]
    ordering = dedup.latest_ordering([typed["registration_date"], to_timestamp_utc("_ingested_at"), "_ingested_at"], others)
    return dedup.keep_latest(bronze_customers, "customer_id", ordering)


def flag_kept_customers(kept_raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Type deduplicated raw customers and flag their birth dates."""
    return rules.flag(typed_customers(kept_raw), birth_date_rules(as_of))


def flag_customers(bronze_customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Deduplicated customers (latest registration date, then latest extract) with reasons."""
    c = _latest(typed_customers(bronze_customers), "customer_id", "registration_date")
    return rules.flag(c, birth_date_rules(as_of))


# ---------------------------------------------------------------- the lake's silver inputs

class SilverInputs:
    """Bronze tables of one lake and the silver builds derived from them.

    ``landings`` names a folder with landings of later deliveries, one folder per
    dataset; their rows are added to the tables, matched by column name.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, landings: str | None = None):
        ensure_utc(spark)
        self.spark, self.tables_dir, self.as_of, self.landings = spark, tables_dir, as_of, landings

    def bronze(self, dataset: str) -> DataFrame:
        rows = read_bronze(self.spark, self.tables_dir, dataset)
        later = scan_landings_if_any(self.spark, f"{self.landings}/{dataset}") if self.landings else None
        return rows if later is None else rows.unionByName(later, allowMissingColumns=True)

    def agents(self) -> DataFrame:
        return build_silver_agents(self.bronze("agents"))

    def operators(self) -> DataFrame:
        return build_silver_operators(self.bronze("operators"))

    def fx_rates(self) -> DataFrame:
        return build_silver_fx_rates(self.bronze("fx_rates"))

    def flagged_transactions(self) -> DataFrame:
        return flag_transactions(self.bronze("transactions"), self.agents(), self.operators())

    def flagged_customers(self, bronze_customers: DataFrame | None = None) -> DataFrame:
        src = self.bronze("customers") if bronze_customers is None else bronze_customers
        return flag_customers(src, self.as_of)

    def silver_transactions(self) -> DataFrame:
        return split_transactions(self.flagged_transactions())[0]

    def silver_customers(self) -> DataFrame:
        return rules.split(self.flagged_customers())[0]


# ---------------------------------------------------------------- jobs

def write_outputs(flagged: DataFrame, out: str, name: str, silver_drop=()) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``silver_<name>`` and ``quarantine_<name>`` under ``out`` from one computation and read both back."""
    flagged = flagged.persist()
    try:
        silver, quarantine = rules.split(flagged, silver_drop)
        return materialize(silver, f"{out}/silver_{name}"), materialize(quarantine, f"{out}/quarantine_{name}")
    finally:
        flagged.unpersist()


def write_transactions(flagged: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    return write_outputs(flagged, out, "transactions", silver_drop=("transaction_limit_daily",))


def _with_no_reasons(silver: DataFrame) -> DataFrame:
    return silver.withColumn(REASONS_COLUMN, F.array().cast("array<string>"))


def silver_transactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace the silver and quarantine outputs of transactions; return all their rows with limit and reasons."""
    lake = SilverInputs(spark, tables_dir)
    silver, quarantine = write_transactions(lake.flagged_transactions(), out or scratch_dir(spark, "silver_transactions"))
    accepted = lookups.attach(silver, lake.operators(), "operator_code", ["transaction_limit_daily"])
    return quarantine.unionByName(_with_no_reasons(accepted))


def transaction_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason codes of every deduplicated transaction, as an array and as joined text."""
    f = SilverInputs(spark, tables_dir).flagged_transactions()
    return f.select("transaction_id", F.col(REASONS_COLUMN).alias("reasons"),
                    join_reasons(REASONS_COLUMN).alias("reasons_text"))


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which output each flagged transaction goes to."""
    f = SilverInputs(spark, tables_dir).flagged_transactions()
    return f.select("transaction_id", rules.target_of().alias("target"))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    b = read_bronze(spark, tables_dir, "transactions")
    return b.select("transaction_id", "amount", to_double("amount").alias("amount_value"),
                    to_timestamp_utc("initiated_at").alias("initiated_ts"),
                    to_timestamp_utc("completed_at").alias("completed_ts"))


def phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_bronze(spark, tables_dir, "transactions")
    return b.select("transaction_id", "sender_msisdn", normalize_msisdn("sender_msisdn").alias("sender_normalized"),
                    "receiver_msisdn", normalize_msisdn("receiver_msisdn").alias("receiver_normalized"))


def phone_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_bronze(spark, tables_dir, "transactions")
    norm = normalize_msisdn("sender_msisdn")
    return b.select("transaction_id", norm.alias("sender_normalized"), is_valid_msisdn(norm).alias("sender_valid"))


def limit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw transaction with its operator's daily limit (exact code match)."""
    lake = SilverInputs(spark, tables_dir)
    t = lookups.attach(lake.bronze("transactions"), lake.operators(), "operator_code", ["transaction_limit_daily"])
    return t.select("transaction_id", "operator_code", "transaction_limit_daily")


def existence_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw transaction with whether its agent is known in any agent landing."""
    lake = SilverInputs(spark, tables_dir)
    t = lookups.existence_flag(lake.bronze("transactions"), lake.bronze("agents"), "agent_id", "agent_exists")
    return t.select("transaction_id", "agent_id", "agent_exists")


def dedup_keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest raw row per transaction id, by initiation time read as an instant."""
    ensure_utc(spark)
    b = read_bronze(spark, tables_dir, "transactions")
    others = [c for c in b.columns if c not in ("transaction_id", "initiated_at", "_ingested_at")]
    ordering = dedup.latest_ordering(
        [to_timestamp_utc("initiated_at"), to_timestamp_utc("_ingested_at"), "_ingested_at"], [*others, "initiated_at"])
    return dedup.keep_latest(b, "transaction_id", ordering)


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows dropped by deduplication, each with the landing time of its group's kept row."""
    b = read_bronze(spark, tables_dir, "transactions")
    kept = dedup_keep_latest(spark, tables_dir)
    return dedup.superseded(b, kept, "transaction_id", carry={"_ingested_at": "kept_ingested_at"})


def silver_customers(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Replace the silver and quarantine outputs of customers; return all their rows with reasons."""
    lake = SilverInputs(spark, tables_dir, as_of)
    silver, quarantine = write_outputs(lake.flagged_customers(), out or scratch_dir(spark, "silver_customers"), "customers")
    return quarantine.unionByName(_with_no_reasons(silver))


def customer_rules(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    f = SilverInputs(spark, tables_dir, as_of).flagged_customers()
    return f.select("customer_id", "birth_date", F.col(REASONS_COLUMN).alias("reasons"),
                    join_reasons(REASONS_COLUMN).alias("reasons_text"))


def silver_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SilverInputs(spark, tables_dir).agents()


def silver_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SilverInputs(spark, tables_dir).operators()


def silver_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SilverInputs(spark, tables_dir).fx_rates()


def fx_rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates published more than once for a day and currency pair with different values.

    One row per (rate_date, base_currency, quote_currency) whose typed, non-NULL
    rates disagree: the number of publications, the distinct rates, the lowest
    and highest rate and the sources seen.
    """
    rates = SilverInputs(spark, tables_dir).fx_rates()
    g = rates.groupBy("rate_date", "base_currency", "quote_currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("publications"),
        F.count_distinct("exchange_rate").cast("bigint").alias("distinct_rates"),
        F.min("exchange_rate").alias("min_rate"), F.max("exchange_rate").alias("max_rate"),
        F.array_join(F.array_sort(F.collect_set("rate_source")), ",").alias("sources"))
    return g.where(F.col("distinct_rates") > 1)


def _reason_counts(flagged: DataFrame, dataset: str, codes) -> DataFrame:
    """Rows per reason code plus 'ACCEPTED', every code present, in one aggregation."""
    aggs = [F.count_if(F.size(REASONS_COLUMN) == 0).alias("ACCEPTED")]
    aggs += [F.count_if(F.array_contains(REASONS_COLUMN, code)).alias(code) for code in codes]
    names = ["ACCEPTED", *codes]
    wide = flagged.agg(*aggs)
    return wide.select(F.lit(dataset).alias("dataset"),
                       F.explode(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).cast("bigint").alias("n"))
                                           for n in names])).alias("r")).select("dataset", "r.reason", "r.n")


def rejection_reason_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accepted rows and rows per rejection reason, for transactions and customers."""
    lake = SilverInputs(spark, tables_dir, as_of)
    tx = _reason_counts(lake.flagged_transactions(), "transactions", model.TRANSACTION_REASONS)
    cu = _reason_counts(lake.flagged_customers(), "customers", model.CUSTOMER_REASONS)
    return tx.unionByName(cu)


def _balance(bronze: DataFrame, flagged: DataFrame, dataset: str, key: str) -> DataFrame:
    inp = bronze.agg(F.count(F.lit(1)).alias("input_rows"),
                     (F.count_distinct(key) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_keys"))
    out = flagged.agg(F.count_if(F.size(REASONS_COLUMN) == 0).alias("accepted"),
                      F.count_if(F.size(REASONS_COLUMN) > 0).alias("quarantined"))
    both = inp.withColumn("dataset", F.lit(dataset)).unionByName(
        out.withColumn("dataset", F.lit(dataset)), allowMissingColumns=True)
    r = both.groupBy("dataset").agg(*[F.max(c).cast("bigint").alias(c) for c in
                                      ("input_rows", "distinct_keys", "accepted", "quarantined")])
    r = r.select("dataset", "input_rows", "accepted", "quarantined",
                 (F.col("input_rows") - F.coalesce(F.col("distinct_keys"), F.lit(0))).cast("bigint").alias("superseded"))
    return r.withColumn("balanced", F.col("input_rows") == F.col("accepted") + F.col("quarantined") + F.col("superseded"))


def layer_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every bronze row is accepted, quarantined or superseded, per dataset."""
    lake = SilverInputs(spark, tables_dir, as_of)
    tx = _balance(lake.bronze("transactions"), lake.flagged_transactions(), "transactions", "transaction_id")
    cu = _balance(lake.bronze("customers"), lake.flagged_customers(), "customers", "customer_id")
    return tx.unionByName(cu)


def layer_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accepted and quarantined rows of each dataset after cleaning."""
    lake = SilverInputs(spark, tables_dir, as_of)
    parts = []
    for dataset, flagged in (("transactions", lake.flagged_transactions()), ("customers", lake.flagged_customers())):
        parts.append(flagged.agg(F.count_if(F.size(REASONS_COLUMN) == 0).cast("bigint").alias("accepted"),
                                 F.count_if(F.size(REASONS_COLUMN) > 0).cast("bigint").alias("quarantined"))
                     .select(F.lit(dataset).alias("dataset"), "accepted", "quarantined"))
    for dataset, df in (("agents", lake.agents()), ("operators", lake.operators()), ("fx_rates", lake.fx_rates())):
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("accepted"))
                     .select(F.lit(dataset).alias("dataset"), "accepted", F.lit(0).cast("bigint").alias("quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_quarantine_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Replace both transaction outputs from one computation and return what was written."""
    silver, quarantine = write_transactions(SilverInputs(spark, tables_dir).flagged_transactions(),
                                            out or scratch_dir(spark, "silver_quarantine_sink"))
    s = silver.select("transaction_id", F.lit("silver").alias("output"), F.lit("").alias("reasons_text"))
    q = quarantine.select("transaction_id", F.lit("quarantine").alias("output"),
                          join_reasons(REASONS_COLUMN).alias("reasons_text"))
    return s.unionByName(q)


def write_silver(lake: SilverInputs, out: str) -> dict[str, DataFrame]:
    """Build and replace the seven silver and quarantine outputs under ``out``.

    Agents and operators are written first and transactions read them back, so
    each output is computed exactly once per run.
    """
    agents = materialize(lake.agents(), f"{out}/silver_agents")
    operators = materialize(lake.operators(), f"{out}/silver_operators")
    fx_rates = materialize(lake.fx_rates(), f"{out}/silver_fx_rates")
    customers, bad_customers = write_outputs(lake.flagged_customers(), out, "customers")
    transactions, bad_transactions = write_transactions(
        flag_transactions(lake.bronze("transactions"), agents, operators), out)
    return {"silver_agents": agents, "silver_operators": operators, "silver_fx_rates": fx_rates,
            "silver_customers": customers, "quarantine_customers": bad_customers,
            "silver_transactions": transactions, "quarantine_transactions": bad_transactions}


def silver_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Whole bronze-to-silver run; one row per written output with its row count."""
    written = write_silver(SilverInputs(spark, tables_dir, as_of), out or scratch_dir(spark, "silver_refresh"))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, df in written.items()])


def staging_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transactions with only the 18 business columns, in source order."""
    return SilverInputs(spark, tables_dir).silver_transactions().select(*model.TRANSACTION_COLUMNS)


def staging_views(lake: SilverInputs) -> dict[str, DataFrame]:
    """Business-column projections of the four silver tables that staging exposes."""
    return {
        "stg_transactions": lake.silver_transactions().select(*model.TRANSACTION_COLUMNS),
        "stg_customers": lake.silver_customers().select(*model.CUSTOMER_COLUMNS),
        "stg_agents": lake.agents().select(*model.AGENT_COLUMNS),
        "stg_operators": lake.operators().select(*model.OPERATOR_COLUMNS),
    }


# ---------------------------------------------------------------- reference statements (DuckDB)
# Independent SQL statements of what the jobs above return, used to test them.

_FLAGGED = sql_text.flagged_transactions()
_FLAGGED_CUSTOMERS = sql_text.flagged_customers()

LENIENT_CAST_SQL = (
    f"SELECT transaction_id, amount, {sql_text.num('amount')} AS amount_value, "
    f"{sql_text.ts('initiated_at')} AS initiated_ts, {sql_text.ts('completed_at')} AS completed_ts FROM bronze_transactions")
PHONE_NORMALIZE_SQL = (
    f"SELECT transaction_id, sender_msisdn, {sql_text.phone('sender_msisdn')} AS sender_normalized, "
    f"receiver_msisdn, {sql_text.phone('receiver_msisdn')} AS receiver_normalized FROM bronze_transactions")
PHONE_VALIDATE_SQL = (
    f"SELECT transaction_id, n AS sender_normalized, {sql_text.valid_phone('n')} AS sender_valid "
    f"FROM (SELECT transaction_id, {sql_text.phone('sender_msisdn')} AS n FROM bronze_transactions)")
LIMIT_LOOKUP_SQL = (
    f"SELECT t.transaction_id, t.operator_code, o.transaction_limit_daily FROM bronze_transactions t "
    f"LEFT JOIN ({sql_text.silver_operators()}) o ON t.operator_code = o.operator_code")
EXISTENCE_FLAG_SQL = (
    "SELECT t.transaction_id, t.agent_id, CASE WHEN a.agent_id IS NOT NULL THEN TRUE END AS agent_exists "
    "FROM bronze_transactions t LEFT JOIN (SELECT DISTINCT agent_id FROM bronze_agents WHERE agent_id IS NOT NULL) a "
    "ON t.agent_id = a.agent_id")
_RAW_RANKED = sql_text.latest("bronze_transactions", "transaction_id", sql_text.ts("initiated_at"), "initiated_at",
                              model.TRANSACTION_COLUMNS)
DEDUP_KEEP_LATEST_SQL = f"SELECT * EXCLUDE (rn) FROM ({_RAW_RANKED}) WHERE rn = 1"
SUPERSEDED_ROWS_SQL = (
    f"WITH r AS ({_RAW_RANKED}) SELECT d.* EXCLUDE (rn), k._ingested_at AS kept_ingested_at FROM r d "
    f"JOIN r k ON d.transaction_id IS NOT DISTINCT FROM k.transaction_id AND k.rn = 1 WHERE d.rn > 1")
TRANSACTION_RULES_SQL = (
    f"SELECT transaction_id, _rejection_reasons AS reasons, array_to_string(_rejection_reasons, ',') AS reasons_text "
    f"FROM ({_FLAGGED})")
QUARANTINE_SPLIT_SQL = (
    f"SELECT transaction_id, CASE WHEN len(_rejection_reasons) = 0 THEN 'silver' ELSE 'quarantine' END AS target "
    f"FROM ({_FLAGGED})")
SILVER_TRANSACTIONS_SQL = f"SELECT * FROM ({_FLAGGED})"
CUSTOMER_RULES_SQL = (
    f"SELECT customer_id, birth_date, _rejection_reasons AS reasons, array_to_string(_rejection_reasons, ',') AS reasons_text "
    f"FROM ({_FLAGGED_CUSTOMERS})")
SILVER_CUSTOMERS_SQL = f"SELECT * FROM ({_FLAGGED_CUSTOMERS})"
SILVER_AGENTS_SQL = sql_text.silver_agents()
SILVER_OPERATORS_SQL = sql_text.silver_operators()
SILVER_FX_RATES_SQL = (
    f"SELECT * REPLACE ({sql_text.num('exchange_rate')} AS exchange_rate, {sql_text.date('rate_date')} AS rate_date) "
    f"FROM bronze_fx_rates")


def _reason_rows(dataset: str, flagged_sql: str, codes) -> str:
    values = ", ".join(f"({i}, {sql_text.q(c)})" for i, c in enumerate(("ACCEPTED", *codes)))
    return (f"SELECT {sql_text.q(dataset)} AS dataset, r.reason, CAST((SELECT count(*) FROM ({flagged_sql}) f WHERE "
            f"CASE WHEN r.reason = 'ACCEPTED' THEN len(f._rejection_reasons) = 0 "
            f"ELSE list_contains(f._rejection_reasons, r.reason) END) AS BIGINT) AS n FROM (VALUES {values}) r(i, reason)")


REJECTION_REASON_COUNTS_SQL = (
    _reason_rows("transactions", _FLAGGED, model.TRANSACTION_REASONS) + " UNION ALL "
    + _reason_rows("customers", _FLAGGED_CUSTOMERS, model.CUSTOMER_REASONS))


def _balance_sql(dataset: str, table: str, key: str, flagged_sql: str) -> str:
    return (f"SELECT {sql_text.q(dataset)} AS dataset, i.input_rows, f.accepted, f.quarantined, "
            f"i.input_rows - i.keys AS superseded, i.input_rows = f.accepted + f.quarantined + (i.input_rows - i.keys) AS balanced "
            f"FROM (SELECT CAST(count(*) AS BIGINT) AS input_rows, CAST(count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS keys FROM {table}) i, "
            f"(SELECT CAST(count(*) FILTER (WHERE len(_rejection_reasons) = 0) AS BIGINT) AS accepted, "
            f"CAST(count(*) FILTER (WHERE len(_rejection_reasons) > 0) AS BIGINT) AS quarantined FROM ({flagged_sql})) f")


LAYER_RECONCILIATION_SQL = (
    _balance_sql("transactions", "bronze_transactions", "transaction_id", _FLAGGED) + " UNION ALL "
    + _balance_sql("customers", "bronze_customers", "customer_id", _FLAGGED_CUSTOMERS))
LAYER_COUNTS_SQL = " UNION ALL ".join([
    *(f"SELECT {sql_text.q(d)} AS dataset, CAST(count(*) FILTER (WHERE len(_rejection_reasons) = 0) AS BIGINT) AS accepted, "
      f"CAST(count(*) FILTER (WHERE len(_rejection_reasons) > 0) AS BIGINT) AS quarantined FROM ({s})"
      for d, s in (("transactions", _FLAGGED), ("customers", _FLAGGED_CUSTOMERS))),
    *(f"SELECT {sql_text.q(d)} AS dataset, CAST(count(*) AS BIGINT) AS accepted, CAST(0 AS BIGINT) AS quarantined FROM ({s})"
      for d, s in (("agents", SILVER_AGENTS_SQL), ("operators", SILVER_OPERATORS_SQL), ("fx_rates", SILVER_FX_RATES_SQL))),
])
STAGING_PROJECTION_SQL = (
    f"SELECT {', '.join(model.TRANSACTION_COLUMNS)} FROM ({_FLAGGED}) WHERE len(_rejection_reasons) = 0")
STAGING_CONFORM_SQL = (
    f"SELECT * EXCLUDE (transaction_limit_daily, _rejection_reasons) FROM ({_FLAGGED}) WHERE len(_rejection_reasons) = 0")
FX_RATE_CONFLICTS_SQL = (
    f"SELECT rate_date, base_currency, quote_currency, CAST(count(*) AS BIGINT) AS publications, "
    f"CAST(count(DISTINCT exchange_rate) AS BIGINT) AS distinct_rates, min(exchange_rate) AS min_rate, "
    f"max(exchange_rate) AS max_rate, array_to_string(list_sort(list_distinct(list(rate_source) FILTER "
    f"(WHERE rate_source IS NOT NULL))), ',') AS sources FROM ({SILVER_FX_RATES_SQL}) "
    f"GROUP BY rate_date, base_currency, quote_currency HAVING count(DISTINCT exchange_rate) > 1")
SILVER_QUARANTINE_SINK_SQL = (
    f"SELECT transaction_id, CASE WHEN len(_rejection_reasons) = 0 THEN 'silver' ELSE 'quarantine' END AS output, "
    f"array_to_string(_rejection_reasons, ',') AS reasons_text FROM ({_FLAGGED})")
SILVER_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(name)} AS output, CAST(count(*) AS BIGINT) AS row_count FROM ({src}){cond}"
    for name, src, cond in (
        ("silver_transactions", _FLAGGED, " WHERE len(_rejection_reasons) = 0"),
        ("quarantine_transactions", _FLAGGED, " WHERE len(_rejection_reasons) > 0"),
        ("silver_customers", _FLAGGED_CUSTOMERS, " WHERE len(_rejection_reasons) = 0"),
        ("quarantine_customers", _FLAGGED_CUSTOMERS, " WHERE len(_rejection_reasons) > 0"),
        ("silver_agents", SILVER_AGENTS_SQL, ""),
        ("silver_operators", SILVER_OPERATORS_SQL, ""),
        ("silver_fx_rates", SILVER_FX_RATES_SQL, ""),
    ))
