import datetime as dt
import random

from tests.helpers import plan_text
from txlake.operators import fraud
from txlake.plans import fraud as fraud_plans

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def transfers(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, sender_msisdn string, receiver_msisdn string, "
                                       "amount double, initiated_at timestamp")


def test_mirror_tolerance_is_inclusive_at_sixty_seconds(spark):
    rows = [("A1", "a", "b", 10.0, T0), ("A2", "b", "a", 10.0, T0 + dt.timedelta(seconds=60)),
            ("B1", "c", "d", 10.0, T0), ("B2", "d", "c", 10.0, T0 + dt.timedelta(seconds=60, microseconds=1)),
            ("C1", "e", "f", 10.0, T0), ("C2", "f", "e", 10.5, T0),
            ("D1", "g", "h", 10.0, T0), ("D2", "h", "g", 10.0, T0 - dt.timedelta(seconds=30)),
            ("E1", None, "i", 10.0, T0), ("E2", "i", None, 10.0, T0),
            ("F1", "j", "k", 5.0, T0), ("F1", "k", "j", 5.0, T0)]
    got = sorted((r["transaction_id_a"], r["transaction_id_b"], r["delta_seconds"])
                 for r in fraud.mirror_pairs(transfers(spark, rows)).collect())
    assert got == [("A1", "A2", 60.0), ("D1", "D2", 30.0)]


def test_repeated_raw_rows_give_repeated_pairs(spark):
    rows = [("A1", "a", "b", 10.0, T0), ("A1", "a", "b", 10.0, T0), ("A2", "b", "a", 10.0, T0)]
    assert fraud.mirror_pairs(transfers(spark, rows)).count() == 2


def brute_window(events, window_us):
    out = []
    for i, (k, t) in enumerate(events):
        out.append((i, sum(1 for k2, t2 in events if k2 == k and t <= t2 <= t + window_us)))
    return sorted(out)


def test_window_counts_match_brute_force_across_bucket_sizes(spark):
    rnd = random.Random(7)
    events = []
    for _ in range(400):
        k = rnd.choice(["s1", "s2", "s3"])
        # Many events near bucket edges and exactly ten minutes apart.
        t = rnd.choice([0, 600, 1200, 3600, 21600 - 300, 21600, 21600 + 600]) * 1_000_000 + rnd.choice([0, 0, 1, -1, rnd.randrange(5_000_000_000)])
        events.append((k, t))
    epoch = dt.datetime(2026, 1, 1)
    rows = [(i, k, epoch + dt.timedelta(microseconds=t)) for i, (k, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "i int, sender string, ts timestamp")
    expected = brute_window(events, 600_000_000)
    for bucket_s in (601, 3600, 21600):
        got = sorted((r["i"], r["window_count"]) for r in
                     fraud.window_counts(df, "sender", "ts", 600, bucket_s).select("i", "window_count").collect())
        assert got == expected


def test_peaks_are_zero_for_a_lone_event(spark):
    df = spark.createDataFrame([("a", T0), ("b", T0), ("b", T0)], "sender string, ts timestamp")
    p = {r["sender"]: r["peak"] for r in fraud.peaks(fraud.window_counts(df, "sender", "ts"), "sender").collect()}
    assert p == {"a": 0, "b": 2}


def test_window_counts_ignore_null_senders_and_times(spark):
    df = spark.createDataFrame([(None, T0), ("a", None), ("a", T0)], "sender string, ts timestamp")
    assert fraud.window_counts(df, "sender", "ts").count() == 1


def test_velocity_plan_has_no_single_partition_window(spark, sample_dir):
    from txlake.plans import fraud as fraud_plans
    plan = plan_text(fraud_plans.velocity_window(spark, sample_dir))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_register_lists_members_of_a_burst_across_buckets_and_mirrors_once(spark):
    start = dt.datetime(2026, 1, 5, 5, 55, tzinfo=dt.timezone.utc)  # the burst crosses the 06:00 bucket edge
    burst = [(f"B{i:02d}", "DEPOSIT", "+221770000001", None, 5.0, start + dt.timedelta(seconds=25 * i), []) for i in range(25)]
    rows = [*burst, ("B99", "DEPOSIT", "+221770000001", None, 5.0, start + dt.timedelta(seconds=601), ["MONTANT"]),
            ("M1", "TRANSFER", "+221770000002", "+221770000003", 9.0, start, []),
            ("M2", "TRANSFER", "+221770000003", "+221770000002", 9.0, start + dt.timedelta(seconds=60), []),
            ("M3", "TRANSFER", "+221770000003", "+221770000002", 9.0, start + dt.timedelta(seconds=61), []),
            (None, "TRANSFER", "+221770000003", "+221770000002", 9.0, start, [])]
    flagged = spark.createDataFrame(rows, "transaction_id string, transaction_type string, sender_msisdn string, "
                                          "receiver_msisdn string, amount double, initiated_at timestamp, _rejection_reasons array<string>")
    found = sorted((r["transaction_id"], r["anomaly"]) for r in fraud_plans.suspicious_transactions(flagged).collect())
    # B99 lies outside the window from the first row, but the window from the second holds 25 rows with it.
    assert found == sorted([*((r[0], "VELOCITY") for r in burst), ("B99", "VELOCITY"), ("B99", "MONTANT"),
                            ("M1", "MIRROR_TRANSFER"), ("M2", "MIRROR_TRANSFER")])
