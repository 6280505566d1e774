"""Reports on small rows with results worked out by hand, and money trails against a plain search."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import bronze_tx, rows_of
from txlake.functions import money
from txlake.operators import trails
from txlake.plans import reports, silver

DAY = dt.date


def accepted(spark, rows):
    base = {"transaction_status": "SUCCESS", "operator_code": "OP1", "currency": "XOF", "sender_msisdn": "+221770000001"}
    return silver.typed_transactions(bronze_tx(spark, [base | {"transaction_id": str(i)} | r for i, r in enumerate(rows)]))


def rates(spark, rows):
    return spark.createDataFrame(rows, "rate_date date, base_currency string, quote_currency string, exchange_rate double, _ingested_at string")


def test_revenue_uses_the_latest_rate_not_after_the_day(spark):
    landed, later = "2026-01-01T00:00:00+00:00", "2026-01-09T00:00:00+00:00"
    fx = rates(spark, [(DAY(2026, 1, 2), "GNF", "XOF", 0.5, landed), (DAY(2026, 1, 5), " gnf", "xof ", 9.0, landed),
                       (DAY(2026, 1, 5), "GNF", "XOF", 2.0, later), (DAY(2026, 1, 6), "GNF", "XOF", 0.0, later),
                       (DAY(2026, 1, 1), "XOF", "GNF", 7.0, later), (None, "GNF", "XOF", 8.0, later)])
    rows = accepted(spark, [
        {"amount": "100", "fees": "1", "initiated_at": "2026-01-01 10:00:00"},
        {"amount": "100", "fees": "1", "currency": "GNF", "initiated_at": "2026-01-01 10:00:00"},  # no rate yet
        {"amount": "100", "fees": "n.d.", "currency": "gnf ", "initiated_at": "2026-01-04 23:59:59"},  # 0.5
        {"amount": "100", "fees": "3", "currency": "GNF", "initiated_at": "2026-01-06 00:00:00"},  # 2.0
        {"amount": "100", "fees": "1", "currency": None, "initiated_at": "2026-01-06 00:00:00"},
        {"amount": "100", "transaction_status": "FAILED", "initiated_at": "2026-01-06 00:00:00"},
        {"amount": "40", "fees": None, "initiated_at": None}])
    assert rows_of(reports.revenue_by_month(rows, fx)) == [(2026, 1, "OP1", 5, 2, 350.0, 7.0), (None, None, "OP1", 1, 0, 40.0, 0.0)]


def test_cash_position_runs_over_dated_days_only(spark):
    def move(kind, amount, at, **more):
        return {"agent_id": "A", "transaction_type": kind, "amount": amount, "initiated_at": at} | more
    rows = accepted(spark, [
        move("DEPOSIT", "0.1", "2026-01-01 10:00:00"), move("DEPOSIT", "0.2", "2026-01-01 11:00:00", currency=" xof"),
        move("WITHDRAWAL", "5", "2026-01-03 11:00:00"), move("DEPOSIT", "7", None), move("PAYMENT", "9", "2026-01-03 11:00:00"),
        move("DEPOSIT", None, "2026-01-04 11:00:00"), move("DEPOSIT", "1", "2026-01-04 11:00:00", agent_id=None)])
    assert rows_of(reports.cash_positions(rows)) == [
        ("A", "XOF", DAY(2026, 1, 1), 0.3, 0.0, 0.3), ("A", "XOF", DAY(2026, 1, 3), 0.0, 5.0, -4.7),
        ("A", "XOF", DAY(2026, 1, 4), 0.0, 0.0, -4.7), ("A", "XOF", None, 7.0, 0.0, None)]


def breaches(spark, moves, daily, monthly):
    operators = spark.createDataFrame([("OP1", daily, monthly)], "operator_code string, transaction_limit_daily double, transaction_limit_monthly double")
    rows = spark.createDataFrame([("+1", "OP1", at, amount) for at, amount in moves], "sender_msisdn string, operator_code string, initiated_at timestamp, amount double")
    summed = rows.groupBy("sender_msisdn", "operator_code", "initiated_at").agg(
        F.sum(F.coalesce(money.exact("amount"), F.lit(0))).alias("units"), F.sum(F.coalesce(money.beyond("amount"), F.lit(0.0))).alias("rest"))
    return rows_of(reports.breaches(summed, operators), ["period", "period_start", "total", "breached_at"])


def test_a_limit_is_breached_at_the_moment_the_sum_exceeds_it(spark):
    at = dt.datetime(2026, 1, 31, 12, 0, 1)
    moves = [(at, 0.1), (at + dt.timedelta(seconds=5), 0.2), (at + dt.timedelta(days=1), 0.3)]
    assert breaches(spark, moves, 0.3, 0.3) == []  # 0.1 + 0.2 is exactly the limit, and February starts anew
    moves += [(at + dt.timedelta(seconds=9), 0.01), (at + dt.timedelta(seconds=20), 1.0)]
    assert breaches(spark, moves, 0.3, 1.0) == [("DAY", DAY(2026, 1, 31), 1.31, at + dt.timedelta(seconds=9)),
                                                ("MONTH", DAY(2026, 1, 1), 1.31, at + dt.timedelta(seconds=20))]


def test_amounts_beyond_exact_decimals_still_count(spark):
    at = dt.datetime(2026, 1, 31, 12)
    assert breaches(spark, [(at, 1.0), (at + dt.timedelta(hours=1), 1e300)], 5.0, None) == [
        ("DAY", DAY(2026, 1, 31), 1e300, at + dt.timedelta(hours=1))]


def test_restated_days_show_late_moved_amended_and_rejected_transactions(spark):
    def row(i, landed, amount, at):
        return {"transaction_id": i, "ingestion_date": landed, "_ingested_at": f"{landed}T00:00:00+00:00", "amount": amount, "initiated_at": at,
                "sender_msisdn": "+221770000001"}
    first, second, third = "2026-01-08", "2026-01-15", "2026-01-22"
    day = "2026-01-0{} 10:00:00".format
    rows = [row("same", first, "1", day(1)), row("same", second, "1", day(1)),
            row("amended", first, "2", day(1)), row("amended", second, "5", day(1)),
            row("moved", first, "3", day(1)), row("moved", second, "3", day(2)),
            row("rejected", first, "4", day(1)), row("rejected", third, "-4", day(1)),
            row("older", second, "8", day(2)), row("older", third, "9", day(1))]
    agents = spark.createDataFrame([], "agent_id string")
    operators = spark.createDataFrame([], "operator_code string, transaction_limit_daily double")
    assert rows_of(reports.restatements(bronze_tx(spark, rows), agents, operators)) == [
        (first, DAY(2026, 1, 1), 4, 0, 0, 4, 10.0),
        (second, DAY(2026, 1, 1), 0, 1, 1, 3, 10.0), (second, DAY(2026, 1, 2), 2, 0, 0, 2, 11.0),
        (third, DAY(2026, 1, 1), 0, 1, 0, 2, 6.0)]


def search(starts, transfers):
    """Earliest arrival and fewest hops, by trying every transfer again until nothing changes."""
    level = dict(starts)
    hops, best, n = dict.fromkeys(starts, 0), dict(starts), 0
    while level:
        n, reached = n + 1, {}
        for sender, receiver, at in transfers:
            if sender in level and at >= level[sender]:
                reached[receiver] = min(at, reached.get(receiver, at))
        level = {p: at for p, at in reached.items() if p not in best or at < best[p]}
        for phone, at in level.items():
            hops.setdefault(phone, n)
            best[phone] = at
    return sorted((p, hops[p], best[p]) for p in best)


def test_money_trails_match_a_plain_search(spark, tmp_path):
    rng, t0 = random.Random(5), dt.datetime(2026, 1, 1)
    transfers = [(f"p{rng.randrange(40)}", f"p{rng.randrange(40)}", t0 + dt.timedelta(minutes=rng.randrange(60))) for _ in range(90)]
    transfers += [("p1", "loop", t0 + dt.timedelta(minutes=30)), ("loop", "p1", t0 + dt.timedelta(minutes=30))]
    starts = {"p1": t0 + dt.timedelta(minutes=5), "p2": t0 + dt.timedelta(minutes=50), "alone": t0}
    got = trails.follow(spark.createDataFrame(list(starts.items()), "msisdn string, reached_at timestamp"),
                        spark.createDataFrame(transfers, "sender string, receiver string, at timestamp"), str(tmp_path))
    assert rows_of(got, ["msisdn", "hops", "reached_at"]) == search(starts, transfers)


def test_no_suspects_leave_no_trail(spark, tmp_path):
    none = spark.createDataFrame([], "msisdn string, reached_at timestamp")
    assert trails.follow(none, spark.createDataFrame([], "sender string, receiver string, at timestamp"), str(tmp_path)).count() == 0
