"""Profiling of the raw (bronze) data: the figures a data owner checks before trusting a feed.

All figures describe rows as delivered, before normalisation and
deduplication; repeated rows count every time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake import model
from txlake.functions.casts import to_date_lenient, to_double
from txlake.functions.phones import classify_msisdn
from txlake.functions.text import pct
from txlake.operators import lookups, profile
from txlake.plans import fraud, sql_text
from txlake.plans.silver import AS_OF, build_silver_operators
from txlake.session import ensure_utc, materialize, scratch_dir
from txlake.sources.bronze import read_bronze


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RawData:
    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark, self.tables_dir = spark, tables_dir

    def __call__(self, dataset: str) -> DataFrame:
        return read_bronze(self.spark, self.tables_dir, dataset)


# ---------------------------------------------------------------- overview and NULLs

def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, source columns and text-typed source columns per bronze dataset."""
    raw = RawData(spark, tables_dir)
    parts = []
    for dataset in model.DATASETS:
        df = raw(dataset)
        source = [f for f in df.schema.fields if f.name not in model.LINEAGE_COLUMNS]
        text = sum(1 for f in source if f.dataType.typeName() == "string")
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(dataset).alias("dataset"), "row_count", F.lit(len(source)).cast("int").alias("column_count"),
            F.lit(text).cast("int").alias("text_columns")))
    return _union(parts)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent NULL per source column of transactions, customers and agents, largest first."""
    raw = RawData(spark, tables_dir)
    parts = [profile.null_profile(raw(d), d, model.SOURCE_COLUMNS[d]) for d in ("transactions", "customers", "agents")]
    return (_union(parts).where(F.col("null_pct") > 0)
            .orderBy(F.col("null_pct").desc(), F.col("dataset"), F.col("column_name")))


# ---------------------------------------------------------------- duplicates

def duplicate_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawData(spark, tables_dir)
    return _union([profile.key_surplus(raw(d), d, model.KEYS[d]) for d in ("transactions", "customers", "agents")])


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawData(spark, tables_dir)
    return profile.duplicate_conflicts(raw("transactions"), "transaction_id", model.TRANSACTION_COLUMNS)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction rows whose id occurs more than once, with the number of rows sharing it."""
    return profile.repeated_key_rows(RawData(spark, tables_dir)("transactions"), "transaction_id")


def duplicate_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` repeated-id rows in id order, for a quick look."""
    rows = duplicate_rows(spark, tables_dir)
    order = [F.col("transaction_id").asc_nulls_last(), F.col("_ingested_at").asc()]
    order += [F.col(c).asc_nulls_first() for c in model.TRANSACTION_COLUMNS if c != "transaction_id"]
    return rows.orderBy(*order).limit(k)


# ---------------------------------------------------------------- phones

def phone_values(raw: RawData) -> DataFrame:
    """Every raw phone value with the column it came from."""
    tx = raw("transactions")
    parts = [tx.select(F.lit(c).alias("source_column"), F.col(c).alias("raw_value")) for c in ("sender_msisdn", "receiver_msisdn")]
    parts.append(raw("customers").select(F.lit("msisdn").alias("source_column"), F.col("msisdn").alias("raw_value")))
    return _union(parts)


def phone_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = phone_values(RawData(spark, tables_dir))
    return v.withColumn("msisdn_class", classify_msisdn("raw_value"))


def phone_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts per phone column, with the share of non-NULL values that are not valid E.164."""
    counts = phone_classify(spark, tables_dir).groupBy("source_column", "msisdn_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("source_column")
    bad = F.sum(F.when(~F.col("msisdn_class").isin("NULL", "E164_VALID"), F.col("n")).otherwise(0)).over(w)
    non_null = F.sum(F.when(F.col("msisdn_class") != "NULL", F.col("n")).otherwise(0)).over(w)
    return counts.withColumn("anomaly_pct", pct(bad, F.when(non_null > 0, non_null)))


def ranked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone profile ordered by count, largest first, with a gapless position.

    The profile has one row per (column, class), so the single ordered window is small.
    """
    p = phone_format_profile(spark, tables_dir)
    w = Window.orderBy(F.col("n").desc(), F.col("source_column"), F.col("msisdn_class"))
    return p.select(F.row_number().over(w).cast("int").alias("position"), "source_column", "msisdn_class", "n")


# ---------------------------------------------------------------- amounts, agents, customers

def _malformed(*columns: str) -> tuple[Column, Column]:
    """Values of the phone columns that are neither NULL nor valid, and all that are not NULL."""
    classes = [classify_msisdn(c) for c in columns]
    return (reduce(Column.__add__, [F.count_if(~c.isin("NULL", "E164_VALID")) for c in classes]),
            reduce(Column.__add__, [F.count_if(c != "NULL") for c in classes]))


def transaction_figures(raw: RawData) -> DataFrame:
    """One row with all plain counts over raw transactions, from one scan."""
    t = lookups.attach(raw("transactions"), build_silver_operators(raw("operators")), "operator_code", ["transaction_limit_daily"])
    t = lookups.existence_flag(t, raw("agents"), "agent_id", "_exists")
    amount, malformed = to_double("amount"), _malformed("sender_msisdn", "receiver_msisdn")
    counts = {"row_count": F.count(F.lit(1)), "negative": F.count_if(amount < 0), "over_limit": F.count_if(amount > F.col("transaction_limit_daily")),
              "with_agent": F.count("agent_id"), "orphans": F.count_if(F.col("agent_id").isNotNull() & F.col("_exists").isNull()),
              "malformed_phones": malformed[0], "phones": malformed[1]}
    return t.agg(*(count.cast("bigint").alias(name) for name, count in counts.items())).withColumn("total", F.col("negative") + F.col("over_limit"))


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a negative amount or above the operator's daily limit."""
    return amount_shares(transaction_figures(RawData(spark, tables_dir)))


def amount_shares(figures: DataFrame) -> DataFrame:
    return figures.select(
        "row_count", "negative", "over_limit", "total", pct("negative", "row_count").alias("negative_pct"),
        pct("over_limit", "row_count").alias("over_limit_pct"), pct("total", "row_count").alias("total_pct"))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transactions whose agent id matches no agent in any agent landing."""
    raw = RawData(spark, tables_dir)
    return lookups.orphans(raw("transactions"), raw("agents"), "agent_id").select(
        "transaction_id", "agent_id", "transaction_type")


def orphan_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose agent is unknown, among those that have one."""
    return orphan_share(transaction_figures(RawData(spark, tables_dir)))


def orphan_share(figures: DataFrame) -> DataFrame:
    return figures.select("with_agent", "orphans", pct("orphans", "with_agent").alias("orphan_pct"))


def violation_samples(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` orphan-agent transactions in key order."""
    return orphan_rows(spark, tables_dir).orderBy(
        F.col("transaction_id").asc_nulls_last(), F.col("agent_id").asc_nulls_last(),
        F.col("transaction_type").asc_nulls_last()).limit(n)


def _birth_flags(customers: DataFrame, as_of: dt.date) -> DataFrame:
    bd = to_date_lenient("birth_date")
    return customers.withColumns({
        "_unparseable": F.col("birth_date").isNotNull() & bd.isNull(),
        "_too_old": F.coalesce(F.year(bd) < 1920, F.lit(False)),
        "_future": F.coalesce(bd > F.lit(as_of), F.lit(False)),
    })


def customer_figures(raw: RawData, as_of: dt.date = AS_OF) -> DataFrame:
    """One row with all plain counts over raw customers, from one scan."""
    malformed = _malformed("msisdn")
    counts = {"row_count": F.count(F.lit(1)), "unparseable": F.count_if("_unparseable"), "too_old": F.count_if("_too_old"),
              "future": F.count_if("_future"), "malformed_phones": malformed[0], "phones": malformed[1]}
    found = _birth_flags(raw("customers"), as_of).agg(*(count.cast("bigint").alias(name) for name, count in counts.items()))
    return found.withColumn("total", F.col("unparseable") + F.col("too_old") + F.col("future"))


def birth_date_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Raw customers with an unparseable, too old or future birth date."""
    return birth_date_shares(customer_figures(RawData(spark, tables_dir), as_of))


def birth_date_shares(figures: DataFrame) -> DataFrame:
    return figures.select("row_count", "unparseable", "too_old", "future", "total", pct("total", "row_count").alias("total_pct"))


def suspect_birth_union(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Raw customers with an unparseable or pre-1920 birth date (future dates left out)."""
    f = _birth_flags(RawData(spark, tables_dir)("customers"), as_of)
    return f.where(F.col("_unparseable") | F.col("_too_old")).select("customer_id", "birth_date")


def missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = RawData(spark, tables_dir)("agents")
    return a.where(to_double("latitude").isNull() | to_double("longitude").isNull()).select(
        "agent_id", "agent_name", "city", "latitude", "longitude")


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact non-NULL counts and approximate distinct counts for every bronze transaction column."""
    return profile.column_profile(RawData(spark, tables_dir)("transactions"))


# ---------------------------------------------------------------- scorecard and report

# Anomaly rates the data's specification announces: (anomaly, unit, expected figure).
EXPECTED_ANOMALIES = (
    ("duplicate_transaction_id", "pct", 5.0),
    ("amount_out_of_bounds", "pct", 3.0),
    ("malformed_msisdn", "pct", 2.5),
    ("orphan_agent_id", "pct", 1.0),
    ("mirror_pairs", "count", 150.0),
    ("velocity_suspects", "count", 1.0),
    ("bad_birth_dates", "pct", 0.5),
    ("duplicate_customer_id", "count", 50.0),
    ("duplicate_agent_id", "count", 5.0),
    ("missing_coordinates", "count", None),
)


def anomaly_shares(raw: RawData, of_transactions: DataFrame, of_customers: DataFrame) -> DataFrame:
    """``anomaly``, ``part`` and ``whole``: rows that show each anomaly and the rows that could (NULL where only the number counts).

    ``of_transactions`` and ``of_customers`` are the figures of those tables.  An
    anomaly measured in several tables has a row for each.
    """

    def shares(figures: DataFrame, **columns: tuple[str, str | None]) -> DataFrame:
        """Rows from a one-row table: the columns that hold each anomaly's part and whole."""
        found = [F.struct(F.lit(name).alias("anomaly"), F.col(part).cast("bigint").alias("part"),
                          (F.col(whole) if whole else F.lit(None)).cast("bigint").alias("whole")) for name, (part, whole) in columns.items()]
        return figures.select(F.inline(F.array(*found)))

    def number(rows: DataFrame, name: str) -> DataFrame:
        return shares(rows.agg(F.count(F.lit(1)).alias("n")), **{name: ("n", None)})

    transactions = raw("transactions")
    return _union([
        shares(of_transactions, amount_out_of_bounds=("total", "row_count"), orphan_agent_id=("orphans", "with_agent"),
               malformed_msisdn=("malformed_phones", "phones")),
        shares(of_customers, bad_birth_dates=("total", "row_count"), malformed_msisdn=("malformed_phones", "phones")),
        *(shares(profile.key_surplus(raw(d), d, model.KEYS[d]), **{f"duplicate_{model.KEYS[d]}": ("surplus", "row_count")})
          for d in ("transactions", "customers", "agents")),
        number(fraud.build_mirror_transfers(transactions), "mirror_pairs"),
        number(fraud.build_velocity_suspects(transactions), "velocity_suspects"),
        number(missing_coordinates(raw.spark, raw.tables_dir), "missing_coordinates")])


def anomaly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed anomaly figures against the expected ones, with the gap."""
    raw = RawData(spark, tables_dir)
    return scorecard(anomaly_shares(raw, transaction_figures(raw), customer_figures(raw)))


def scorecard(shares: DataFrame) -> DataFrame:
    found = shares.groupBy("anomaly").agg(F.sum("part").alias("part"), F.sum("whole").alias("whole"))
    known = F.array(*(F.struct(F.lit(name).alias("anomaly"), F.lit(unit).alias("unit"), F.lit(expected).cast("double").alias("expected"))
                      for name, unit, expected in EXPECTED_ANOMALIES))
    observed = F.when(F.col("unit") == "pct", pct("part", "whole")).otherwise(F.col("part").cast("double"))
    return (shares.sparkSession.range(1).select(F.inline(known)).join(found, "anomaly").withColumn("observed", observed)
            .select("anomaly", "unit", "expected", "observed", (F.col("observed") - F.col("expected")).alias("gap")))


def raw_profiling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profiling figure in one long table: (section, item, metric, value)."""
    raw, work = RawData(spark, tables_dir), scratch_dir(spark, "raw_profiling_report")
    transactions = materialize(transaction_figures(raw), f"{work}/transactions")
    customers = materialize(customer_figures(raw), f"{work}/customers")

    def long(df: DataFrame, section: str, item_cols, metrics) -> DataFrame:
        item = F.concat_ws("/", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit("")
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(F.array(*structs)).alias("_m")) \
                 .select("section", "item", "_m.metric", "_m.value")

    parts = [
        long(table_overview(spark, tables_dir), "overview", ["dataset"], ["row_count", "column_count"]),
        long(null_profile(spark, tables_dir), "nulls", ["dataset", "column_name"], ["null_pct"]),
        long(duplicate_key_stats(spark, tables_dir), "duplicates", ["dataset"], ["row_count", "surplus", "surplus_pct"]),
        long(duplicate_conflicts(spark, tables_dir), "conflicts", [], ["exact_rows", "conflicting_rows", "conflicting_keys"]),
        long(phone_format_profile(spark, tables_dir), "phones", ["source_column", "msisdn_class"], ["n", "anomaly_pct"]),
        long(amount_shares(transactions), "amounts", [], ["negative", "over_limit", "total_pct"]),
        long(orphan_share(transactions), "orphans", [], ["with_agent", "orphans", "orphan_pct"]),
        long(fraud.mirror_pair_count(spark, tables_dir), "mirrors", [], ["pairs", "distinct_id_pairs"]),
        long(fraud.velocity_suspects(spark, tables_dir), "velocity", ["sender_msisdn"], ["peak"]),
        long(birth_date_shares(customers), "birth_dates", [], ["unparseable", "too_old", "future", "total_pct"]),
        long(missing_coordinates(spark, tables_dir).agg(F.count(F.lit(1)).alias("agents")), "coordinates", [], ["agents"]),
        long(scorecard(anomaly_shares(raw, transactions, customers)), "scorecard", ["anomaly"], ["expected", "observed", "gap"]),
    ]
    return _union(parts)


# ---------------------------------------------------------------- reference statements (DuckDB)
# Independent SQL statements of what the jobs above return, used to test them.

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(d)} AS dataset, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(model.SOURCE_COLUMNS[d])} AS INTEGER) AS column_count, "
    f"CAST({len(model.SOURCE_COLUMNS[d])} AS INTEGER) AS text_columns FROM bronze_{d}" for d in model.DATASETS)
NULL_PROFILE_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT {sql_text.q(d)} AS dataset, {sql_text.q(c)} AS column_name, "
        f"{sql_text.pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)')} AS null_pct FROM bronze_{d}"
        for d in ("transactions", "customers", "agents") for c in model.SOURCE_COLUMNS[d])
    + ") WHERE null_pct > 0 ORDER BY null_pct DESC, dataset, column_name")
DUPLICATE_KEY_STATS_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(d)} AS dataset, row_count, distinct_keys, row_count - distinct_keys AS surplus, "
    f"{sql_text.pct('row_count - distinct_keys', 'row_count')} AS surplus_pct FROM ("
    f"SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) "
    f"AS BIGINT) AS distinct_keys FROM bronze_{d})"
    for d, k in (("transactions", "transaction_id"), ("customers", "customer_id"), ("agents", "agent_id")))
_TX_COLS = ", ".join(model.TRANSACTION_COLUMNS)
DUPLICATE_CONFLICTS_SQL = (
    f"WITH c AS (SELECT {_TX_COLS}, count(*) AS copies FROM bronze_transactions GROUP BY ALL), "
    f"k AS (SELECT transaction_id, count(*) AS contents, sum(copies) AS rows FROM c GROUP BY transaction_id) "
    f"SELECT CAST(coalesce(sum(CASE WHEN c.copies >= 2 THEN c.copies ELSE 0 END), 0) AS BIGINT) AS exact_rows, "
    f"CAST(coalesce(sum(CASE WHEN c.copies = 1 AND k.rows > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS conflicting_rows, "
    f"CAST((SELECT count(*) FROM k WHERE contents >= 2) AS BIGINT) AS conflicting_keys "
    f"FROM c JOIN k ON c.transaction_id IS NOT DISTINCT FROM k.transaction_id")
DUPLICATE_ROWS_SQL = (
    "SELECT b.*, CAST(k.n AS BIGINT) AS n FROM bronze_transactions b JOIN (SELECT transaction_id, count(*) AS n "
    "FROM bronze_transactions GROUP BY transaction_id HAVING count(*) >= 2) k "
    "ON b.transaction_id IS NOT DISTINCT FROM k.transaction_id")
DUPLICATE_TOP_K_SQL = (
    f"SELECT * FROM ({DUPLICATE_ROWS_SQL}) ORDER BY transaction_id ASC NULLS LAST, _ingested_at ASC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in model.TRANSACTION_COLUMNS if c != "transaction_id") + " LIMIT 10")
PHONE_CLASSIFY_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(c)} AS source_column, {c} AS raw_value, {sql_text.classify(c)} AS msisdn_class FROM {t}"
    for c, t in (("sender_msisdn", "bronze_transactions"), ("receiver_msisdn", "bronze_transactions"),
                 ("msisdn", "bronze_customers")))
_BAD = "coalesce(sum(n) FILTER (WHERE msisdn_class NOT IN ('NULL', 'E164_VALID')) OVER (PARTITION BY source_column), 0)"
_NON_NULL = "coalesce(sum(n) FILTER (WHERE msisdn_class <> 'NULL') OVER (PARTITION BY source_column), 0)"
PHONE_FORMAT_PROFILE_SQL = (
    f"WITH c AS (SELECT source_column, msisdn_class, CAST(count(*) AS BIGINT) AS n FROM ({PHONE_CLASSIFY_SQL}) GROUP BY ALL) "
    f"SELECT c.*, {sql_text.pct(_BAD, _NON_NULL)} AS anomaly_pct FROM c")
RANKED_REPORT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n DESC, source_column, msisdn_class) AS INTEGER) AS position, "
    f"source_column, msisdn_class, n FROM ({PHONE_FORMAT_PROFILE_SQL})")
AMOUNT_ANOMALIES_SQL = (
    f"WITH t AS (SELECT {sql_text.num('b.amount')} AS amount, o.transaction_limit_daily AS lim FROM bronze_transactions b "
    f"LEFT JOIN ({sql_text.silver_operators()}) o ON b.operator_code = o.operator_code), "
    f"c AS (SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative, "
    f"CAST(count(*) FILTER (WHERE amount > lim) AS BIGINT) AS over_limit FROM t) "
    f"SELECT row_count, negative, over_limit, negative + over_limit AS total, {sql_text.pct('negative', 'row_count')} AS negative_pct, "
    f"{sql_text.pct('over_limit', 'row_count')} AS over_limit_pct, {sql_text.pct('negative + over_limit', 'row_count')} AS total_pct FROM c")
ORPHAN_ROWS_SQL = (
    "SELECT transaction_id, agent_id, transaction_type FROM bronze_transactions t WHERE agent_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM bronze_agents a WHERE a.agent_id = t.agent_id)")
ORPHAN_RATE_SQL = (
    f"SELECT with_agent, orphans, {sql_text.pct('orphans', 'with_agent')} AS orphan_pct FROM ("
    f"SELECT CAST(count(*) FILTER (WHERE agent_id IS NOT NULL) AS BIGINT) AS with_agent, "
    f"CAST((SELECT count(*) FROM ({ORPHAN_ROWS_SQL})) AS BIGINT) AS orphans FROM bronze_transactions)")
VIOLATION_SAMPLES_SQL = (
    f"SELECT * FROM ({ORPHAN_ROWS_SQL}) ORDER BY transaction_id ASC NULLS LAST, agent_id ASC NULLS LAST, "
    f"transaction_type ASC NULLS LAST LIMIT 10")
_BD = sql_text.birth_date("birth_date")
_BIRTH_FLAGS = (
    f"SELECT customer_id, birth_date, birth_date IS NOT NULL AND {_BD} IS NULL AS unparseable, "
    f"coalesce(year({_BD}) < 1920, FALSE) AS too_old, coalesce({_BD} > DATE '2026-04-01', FALSE) AS future "
    f"FROM bronze_customers")
BIRTH_DATE_AUDIT_SQL = (
    f"SELECT row_count, unparseable, too_old, future, unparseable + too_old + future AS total, "
    f"{sql_text.pct('unparseable + too_old + future', 'row_count')} AS total_pct FROM ("
    f"SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE unparseable) AS BIGINT) AS unparseable, "
    f"CAST(count(*) FILTER (WHERE too_old) AS BIGINT) AS too_old, CAST(count(*) FILTER (WHERE future) AS BIGINT) AS future "
    f"FROM ({_BIRTH_FLAGS}))")
SUSPECT_BIRTH_UNION_SQL = f"SELECT customer_id, birth_date FROM ({_BIRTH_FLAGS}) WHERE unparseable OR too_old"
MISSING_COORDINATES_SQL = (
    f"SELECT agent_id, agent_name, city, latitude, longitude FROM bronze_agents "
    f"WHERE {sql_text.num('latitude')} IS NULL OR {sql_text.num('longitude')} IS NULL")
_DUP = DUPLICATE_KEY_STATS_SQL
_MALFORMED = "count(*) FILTER (WHERE msisdn_class NOT IN ('NULL', 'E164_VALID'))"
_PHONES = "count(*) FILTER (WHERE msisdn_class <> 'NULL')"
_SCORE_PARTS = (
    ("duplicate_transaction_id", f"SELECT surplus_pct FROM ({_DUP}) WHERE dataset = 'transactions'"),
    ("amount_out_of_bounds", f"SELECT total_pct FROM ({AMOUNT_ANOMALIES_SQL})"),
    ("malformed_msisdn", f"SELECT {sql_text.pct(_MALFORMED, _PHONES)} FROM ({PHONE_CLASSIFY_SQL})"),
    ("orphan_agent_id", f"SELECT orphan_pct FROM ({ORPHAN_RATE_SQL})"),
    ("mirror_pairs", f"SELECT pairs FROM ({fraud.MIRROR_PAIR_COUNT_SQL})"),
    ("velocity_suspects", f"SELECT count(*) FROM ({fraud.VELOCITY_SUSPECTS_SQL})"),
    ("bad_birth_dates", f"SELECT total_pct FROM ({BIRTH_DATE_AUDIT_SQL})"),
    ("duplicate_customer_id", f"SELECT surplus FROM ({_DUP}) WHERE dataset = 'customers'"),
    ("duplicate_agent_id", f"SELECT surplus FROM ({_DUP}) WHERE dataset = 'agents'"),
    ("missing_coordinates", f"SELECT count(*) FROM ({MISSING_COORDINATES_SQL})"),
)
_EXPECTED = {name: (unit, expected) for name, unit, expected in EXPECTED_ANOMALIES}
ANOMALY_SCORECARD_SQL = " UNION ALL ".join(
    f"SELECT {sql_text.q(name)} AS anomaly, {sql_text.q(_EXPECTED[name][0])} AS unit, "
    f"CAST({'NULL' if _EXPECTED[name][1] is None else _EXPECTED[name][1]} AS DOUBLE) AS expected, "
    f"CAST(({sub}) AS DOUBLE) AS observed, "
    f"CAST(({sub}) AS DOUBLE) - CAST({'NULL' if _EXPECTED[name][1] is None else _EXPECTED[name][1]} AS DOUBLE) AS gap"
    for name, sub in _SCORE_PARTS)
