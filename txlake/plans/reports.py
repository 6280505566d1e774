"""Reports on accepted transactions for finance, operations and compliance.

Each report first sums transactions per day (or minute) and small key, which
Spark does before the shuffle, so that a wallet or agent with a large share of
all rows sends a few sums and no later step sees its single transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlake import model
from txlake.functions import money
from txlake.functions.casts import to_double, to_timestamp_utc
from txlake.functions.text import strip_ws
from txlake.model import REASONS_COLUMN
from txlake.operators import dedup
from txlake.plans import sql_text
from txlake.plans.silver import SilverInputs, flag_deduplicated, typed_transactions
from txlake.session import materialize, scratch_dir

REPORTING_CURRENCY = "XOF"


def currency_code(col) -> Column:
    """Currency in upper case without outer white space."""
    return F.upper(strip_ws(col))


# ---------------------------------------------------------------- revenue

def rate_periods(fx_rates: DataFrame, currency: str) -> DataFrame:
    """The rate from each currency to ``currency`` with the days it is in force, ``from_date`` up to before ``to_date``.

    Of several rates for a day the latest landed one counts, then the greatest;
    rates of 0 or less and rows without a date are left out.
    """
    usable = fx_rates.where((F.col("exchange_rate") > 0) & F.col("rate_date").isNotNull()
                            & (currency_code("quote_currency") == currency)).withColumn("from_currency", currency_code("base_currency"))
    published = F.struct(to_timestamp_utc("_ingested_at"), "_ingested_at", "exchange_rate")
    daily = usable.groupBy("from_currency", F.col("rate_date").alias("from_date")).agg(F.max_by("exchange_rate", published).alias("rate"))
    next_date = F.lead("from_date").over(Window.partitionBy("from_currency").orderBy("from_date"))
    return daily.withColumn("to_date", next_date)


def revenue_by_month(silver: DataFrame, fx_rates: DataFrame, currency: str = REPORTING_CURRENCY) -> DataFrame:
    """Transactions, volume and fees per month and operator in ``currency``; what has no rate is counted, not summed.

    All transactions of a day and currency share one rate, so daily sums are
    converted instead of transactions.
    """
    currency = currency.strip().upper()
    daily = (silver.where(F.col("transaction_status") == "SUCCESS")
             .groupBy("operator_code", currency_code("currency").alias("currency"), F.to_date("initiated_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), money.total("amount").alias("amount"), money.total(to_double("fees")).alias("fees")))
    rates = rate_periods(fx_rates, currency)
    in_force = ((F.col("currency") == F.col("from_currency")) & (F.col("from_date") <= F.col("day"))
                & (F.col("to_date").isNull() | (F.col("day") < F.col("to_date"))))
    rate = F.when(F.col("currency") == currency, F.lit(1.0)).otherwise(F.col("rate"))
    return (daily.join(rates, in_force, "left").withColumn("rate", rate)
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "operator_code")
            .agg(F.sum("n").alias("transactions"), F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("unconverted"),
                 F.coalesce(F.sum(F.col("amount") * F.col("rate")), F.lit(0.0)).alias("volume"),
                 F.coalesce(F.sum(F.col("fees") * F.col("rate")), F.lit(0.0)).alias("fee_income")))


def monthly_revenue(spark: SparkSession, tables_dir: str, currency: str = REPORTING_CURRENCY) -> DataFrame:
    """Monthly volume and fee income per operator at the exchange rates in force on each day."""
    lake = SilverInputs(spark, tables_dir)
    return revenue_by_month(lake.silver_transactions(), lake.fx_rates(), currency)


# ---------------------------------------------------------------- agents' cash

def cash_positions(silver: DataFrame) -> DataFrame:
    """Cash taken in and paid out per agent, currency and day, and the position since the agent's first day.

    Transactions without a time have a row of their own with a NULL date and
    position, and enter no other position.
    """
    cash = silver.where((F.col("transaction_status") == "SUCCESS") & F.col("transaction_type").isin("DEPOSIT", "WITHDRAWAL")
                        & F.col("agent_id").isNotNull())
    taken, paid = (F.when(F.col("transaction_type") == kind, F.col("amount")) for kind in ("DEPOSIT", "WITHDRAWAL"))
    daily = (cash.groupBy("agent_id", currency_code("currency").alias("currency"), F.to_date("initiated_at").alias("activity_date"))
             .agg(money.total(taken).alias("cash_in"), money.total(paid).alias("cash_out")))
    # NULL dates come first in their own partition, so they never enter a running sum.
    days = Window.partitionBy("agent_id", "currency", F.col("activity_date").isNull()).orderBy("activity_date")
    change = F.col("cash_in") - F.col("cash_out")
    position = money.together(F.sum(money.exact(change)).over(days), F.sum(money.beyond(change)).over(days))
    return (daily.withColumn("position", F.when(F.col("activity_date").isNotNull(), F.round(position, 2)))
            .withColumns({c: F.round(c, 2) for c in ("cash_in", "cash_out")}))


def agent_cash_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where agents run out of cash or pile it up, day by day."""
    return cash_positions(SilverInputs(spark, tables_dir).silver_transactions())


# ---------------------------------------------------------------- limits over a day or month

def breaches(moves: DataFrame, operators: DataFrame) -> DataFrame:
    """Days and months in which a sender's ``moves`` exceed the operator's limit, and the moment when they do.

    ``moves`` holds amounts of 0 or more, summed per ``sender_msisdn``,
    ``operator_code`` and ``initiated_at`` in ``units`` (decimal) and ``rest``
    (double, for huge amounts).  Running totals go over minutes, at most 44,640
    for a month however busy the sender is; only the minute that crosses the
    limit is then looked at transaction by transaction.
    """
    key, period = ["sender_msisdn", "operator_code"], ["period", "period_start", "limit_amount"]

    def exceeds(units: Column, rest: Column) -> Column:
        limit = F.col("limit_amount")
        precise = F.when(rest == 0, units > money.exact(limit))
        return F.coalesce(precise, units.cast("double") + rest > limit)

    minutes = (moves.groupBy(*key, F.date_trunc("minute", "initiated_at").alias("minute"))
               .agg(F.sum("units").alias("units"), F.sum("rest").alias("rest")))
    limits = operators.where("operator_code is not null").select("operator_code", F.explode(F.array(
        *(F.struct(F.lit(name).alias("period"), F.col(limit).alias("limit_amount"))
          for name, limit in (("DAY", "transaction_limit_daily"), ("MONTH", "transaction_limit_monthly"))))).alias("l")).select("operator_code", "l.*")
    start = F.when(F.col("period") == "DAY", F.to_date("minute")).otherwise(F.trunc("minute", "month"))
    spent = minutes.join(limits.where("limit_amount is not null"), "operator_code").withColumn("period_start", start)
    so_far = Window.partitionBy(*key, *period).orderBy("minute")
    running = spent.select(*key, *period, "minute", F.col("units").alias("own_units"), F.col("rest").alias("own_rest"),
                           F.sum("units").over(so_far).alias("units"), F.sum("rest").over(so_far).alias("rest"))
    before = F.struct("minute", (F.col("units") - F.col("own_units")).alias("units"), (F.col("rest") - F.col("own_rest")).alias("rest"))
    crossed = (running.where(exceeds(F.col("units"), F.col("rest"))).groupBy(*key, *period)
               .agg(F.min_by(before, "minute").alias("before"), F.max_by(F.struct("units", "rest"), "minute").alias("all"))
               .withColumn("minute", F.col("before.minute")))
    within = Window.partitionBy(*key, *period).orderBy("initiated_at")
    close = (moves.withColumn("minute", F.date_trunc("minute", "initiated_at")).join(crossed, [*key, "minute"])
             .withColumns({"units": F.col("before.units") + F.sum("units").over(within), "rest": F.col("before.rest") + F.sum("rest").over(within)}))
    return (close.where(exceeds(F.col("units"), F.col("rest"))).groupBy(*key, *period)
            .agg(F.first(money.together(F.col("all.units"), F.col("all.rest"))).alias("total"), F.min("initiated_at").alias("breached_at")))


def limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders whose transactions together exceed a daily or monthly limit that each of them may keep."""
    lake = SilverInputs(spark, tables_dir)
    only_limit = F.array_except(REASONS_COLUMN, F.array(F.lit(model.OVER_DAILY_LIMIT)))
    counted = lake.flagged_transactions().where(
        (F.size(only_limit) == 0) & (F.col("transaction_status") == "SUCCESS") & F.col("sender_msisdn").isNotNull()
        & F.col("amount").isNotNull() & F.col("initiated_at").isNotNull())
    moves = (counted.groupBy("sender_msisdn", "operator_code", "initiated_at")
             .agg(F.coalesce(F.sum(money.exact("amount")), F.lit(0)).cast("decimal(35,9)").alias("units"),
                  F.coalesce(F.sum(money.beyond("amount")), F.lit(0.0)).alias("rest")))
    return breaches(materialize(moves, f"{scratch_dir(spark, 'limit_breaches')}/moves"), lake.operators())


# ---------------------------------------------------------------- restated figures

def restatements(bronze_tx: DataFrame, agents: DataFrame, operators: DataFrame) -> DataFrame:
    """What each landing added to, took from and amended in the accepted transactions of each day.

    A landing can only change transactions it delivers.  So each landing's best
    row per transaction is kept, and the row in force after a landing is the best
    one up to it: the whole sequence comes from one pass, not one build a landing.
    """
    typed = typed_transactions(bronze_tx)
    others = [c for c in typed.columns if c not in ("transaction_id", "initiated_at", "_ingested_at")]
    ordering = dedup.latest_ordering(["initiated_at", to_timestamp_utc("_ingested_at"), "_ingested_at"], others)
    best = dedup.keep_latest(typed.withColumn("_txl_landed", F.struct("transaction_id", "ingestion_date")), "_txl_landed", ordering)
    # Place 1 is the best row over all landings.
    best = best.drop("_txl_landed").withColumn("place", F.row_number().over(Window.partitionBy("transaction_id").orderBy(*ordering)))
    row = F.struct((F.size(REASONS_COLUMN) == 0).alias("accepted"), F.to_date("initiated_at").alias("day"), "amount")
    judged = flag_deduplicated(best, agents, operators).select("transaction_id", "ingestion_date", "place", row.alias("row"))
    landed = Window.partitionBy("transaction_id").orderBy("ingestion_date")
    state = judged.withColumn("now", F.min_by("row", "place").over(landed)).withColumn("was", F.lag("now").over(landed))

    here, there = F.col("now.accepted"), F.coalesce("was.accepted", F.lit(False))
    same_day = here & there & F.col("now.day").eqNullSafe(F.col("was.day"))
    effects = F.array(
        F.when(here, F.struct(F.col("now.day").alias("day"), (~same_day).cast("int").alias("added"), F.lit(0).alias("removed"),
                              (same_day & ~F.col("now.amount").eqNullSafe(F.col("was.amount"))).cast("int").alias("amended"),
                              F.col("now.amount").alias("plus"), F.when(same_day, F.col("was.amount")).alias("minus"))),
        F.when(there & ~same_day, F.struct(F.col("was.day").alias("day"), F.lit(0).alias("added"), F.lit(1).alias("removed"),
                                           F.lit(0).alias("amended"), F.lit(None).cast("double").alias("plus"), F.col("was.amount").alias("minus"))))
    counts = ["added", "removed", "amended"]
    changed = (state.select("ingestion_date", F.explode(F.array_compact(effects)).alias("e")).select("ingestion_date", "e.*")
               .where("added + removed + amended > 0").groupBy("ingestion_date", F.col("day").alias("transaction_date"))
               .agg(*(F.sum(c).alias(c) for c in counts),
                    (F.coalesce(F.sum(money.exact("plus")), F.lit(0)) - F.coalesce(F.sum(money.exact("minus")), F.lit(0))).alias("units"),
                    (F.coalesce(F.sum(money.beyond("plus")), F.lit(0.0)) - F.coalesce(F.sum(money.beyond("minus")), F.lit(0.0))).alias("rest")))
    so_far = Window.partitionBy("transaction_date").orderBy("ingestion_date")
    return changed.select("ingestion_date", "transaction_date", *counts, F.sum(F.col("added") - F.col("removed")).over(so_far).alias("transactions"),
                          money.together(F.sum("units").over(so_far), F.sum("rest").over(so_far)).alias("amount_total"))


def restated_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and corrected transactions changed daily figures that were already reported."""
    lake = SilverInputs(spark, tables_dir)
    return restatements(lake.bronze("transactions"), lake.agents(), lake.operators())


# ---------------------------------------------------------------- reference statements (DuckDB)
# Independent SQL statements of what the jobs above return, used to test them.

_SILVER = f"(SELECT * FROM ({sql_text.flagged_transactions()}) WHERE len(_rejection_reasons) = 0)"


def _code(x: str) -> str:
    return f"upper({sql_text.strip(x)})"


MONTHLY_REVENUE_SQL = (
    f"WITH r AS (SELECT {_code('base_currency')} AS cur, {sql_text.date('rate_date')} AS day, {sql_text.num('exchange_rate')} AS rate, "
    f"{sql_text.ts('_ingested_at')} AS landed FROM bronze_fx_rates WHERE {_code('quote_currency')} = 'XOF'), "
    f"t AS (SELECT *, row_number() OVER () AS n, {_code('currency')} AS cur, CAST(initiated_at AS DATE) AS day FROM {_SILVER} "
    f"WHERE transaction_status = 'SUCCESS'), "
    f"c AS (SELECT t.n, arg_max(r.rate, (r.day, r.landed, r.rate)) AS rate FROM t JOIN r ON t.cur = r.cur AND r.day <= t.day AND r.rate > 0 GROUP BY t.n), "
    f"x AS (SELECT t.*, CASE WHEN t.cur = 'XOF' THEN 1.0 ELSE c.rate END AS rate FROM t LEFT JOIN c USING (n)) "
    f"SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, operator_code, count(*) AS transactions, "
    f"count(*) FILTER (WHERE rate IS NULL) AS unconverted, coalesce(sum(amount * rate), 0) AS volume, "
    f"coalesce(sum({sql_text.num('fees')} * rate), 0) AS fee_income FROM x GROUP BY ALL")
AGENT_CASH_POSITION_SQL = (
    f"WITH t AS (SELECT agent_id, {_code('currency')} AS currency, CAST(initiated_at AS DATE) AS activity_date, transaction_type AS kind, "
    f"CAST(amount AS DECIMAL(30,6)) AS amount FROM {_SILVER} WHERE transaction_status = 'SUCCESS' "
    f"AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL') AND agent_id IS NOT NULL), "
    f"d AS (SELECT agent_id, currency, activity_date, coalesce(sum(amount) FILTER (WHERE kind = 'DEPOSIT'), 0) AS i, "
    f"coalesce(sum(amount) FILTER (WHERE kind = 'WITHDRAWAL'), 0) AS o FROM t GROUP BY ALL) "
    f"SELECT agent_id, currency, activity_date, CAST(round(i, 2) AS DOUBLE) AS cash_in, CAST(round(o, 2) AS DOUBLE) AS cash_out, "
    f"CASE WHEN activity_date IS NOT NULL THEN CAST(round((SELECT sum(e.i - e.o) FROM d e WHERE e.agent_id = d.agent_id "
    f"AND e.currency IS NOT DISTINCT FROM d.currency AND e.activity_date <= d.activity_date), 2) AS DOUBLE) END AS position FROM d")
LIMIT_BREACHES_SQL = (
    f"WITH t AS (SELECT * REPLACE (CAST(amount AS DECIMAL(30,6)) AS amount) FROM ({sql_text.flagged_transactions()}) "
    f"WHERE array_to_string(_rejection_reasons, ',') IN ('', '{model.OVER_DAILY_LIMIT}') AND transaction_status = 'SUCCESS' "
    f"AND sender_msisdn IS NOT NULL AND amount IS NOT NULL AND initiated_at IS NOT NULL), "
    f"o AS ({sql_text.silver_operators()}), p AS ("
    + " UNION ALL ".join(
        f"SELECT sender_msisdn, t.operator_code, '{name}' AS period, CAST(date_trunc('{name}', initiated_at) AS DATE) AS period_start, "
        f"o.{limit} AS limit_amount, amount, initiated_at FROM t JOIN o ON t.operator_code = o.operator_code WHERE o.{limit} IS NOT NULL"
        for name, limit in (("DAY", "transaction_limit_daily"), ("MONTH", "transaction_limit_monthly")))
    + "), r AS (SELECT *, sum(amount) OVER (PARTITION BY sender_msisdn, operator_code, period, period_start ORDER BY initiated_at) AS so_far FROM p) "
    "SELECT sender_msisdn, operator_code, period, period_start, limit_amount, CAST(sum(amount) AS DOUBLE) AS total, "
    "min(initiated_at) FILTER (WHERE so_far > limit_amount) AS breached_at FROM r GROUP BY ALL HAVING sum(amount) > limit_amount")
_AFTER_EACH = (
    "SELECT k, transaction_id, CAST(initiated_at AS DATE) AS day, amount FROM ("
    + sql_text.flagged(f"SELECT * EXCLUDE (rn) FROM ({{}}) WHERE rn = 1".format(sql_text.latest(
        f"(SELECT l.k, t.* FROM l JOIN ({sql_text.typed_transactions()}) t ON t.ingestion_date <= l.ingestion_date)",
        "transaction_id", "initiated_at", "initiated_at", model.TRANSACTION_COLUMNS, partition_key="k, transaction_id")))
    + ") WHERE len(_rejection_reasons) = 0")
RESTATED_TOTALS_SQL = (
    f"WITH l AS (SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS k FROM (SELECT DISTINCT ingestion_date FROM bronze_transactions)), "
    f"s AS MATERIALIZED ({_AFTER_EACH}), "
    f"a AS (SELECT n.k, n.day, count(*) FILTER (WHERE w.k IS NULL) AS added, count(*) FILTER (WHERE w.amount IS DISTINCT FROM n.amount AND w.k IS NOT NULL) AS amended, "
    f"count(*) AS transactions, coalesce(sum(n.amount), 0) AS amount_total FROM s n LEFT JOIN s w ON w.k = n.k - 1 "
    f"AND w.transaction_id IS NOT DISTINCT FROM n.transaction_id AND w.day IS NOT DISTINCT FROM n.day GROUP BY ALL), "
    f"r AS (SELECT w.k + 1 AS k, w.day, count(*) AS removed FROM s w LEFT JOIN s n ON n.k = w.k + 1 "
    f"AND w.transaction_id IS NOT DISTINCT FROM n.transaction_id AND w.day IS NOT DISTINCT FROM n.day WHERE n.k IS NULL GROUP BY ALL) "
    f"SELECT l.ingestion_date, coalesce(a.day, r.day) AS transaction_date, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed, "
    f"coalesce(amended, 0) AS amended, coalesce(transactions, 0) AS transactions, coalesce(amount_total, 0) AS amount_total "
    f"FROM a FULL JOIN r ON a.k = r.k AND a.day IS NOT DISTINCT FROM r.day JOIN l ON l.k = coalesce(a.k, r.k) "
    f"WHERE coalesce(added, 0) + coalesce(removed, 0) + coalesce(amended, 0) > 0")
