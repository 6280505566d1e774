import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from txlake.model import CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS
from txlake.operators import history, keys, lookups
from txlake.plans.gold import HistoryStore


def test_surrogate_keys_are_gapless_in_global_order(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(10_000_000), 3000)
    df = spark.createDataFrame([(f"K{i:08d}",) for i in ids] + [(None,)], "k string").repartition(7)
    out = keys.surrogate_keys(df, [F.col("k").asc_nulls_last()], "key", num_partitions=5)
    got = [(r["k"], r["key"]) for r in out.orderBy("key").collect()]
    expected = [(k, i + 1) for i, k in enumerate(sorted(f"K{i:08d}" for i in ids))] + [(None, 3001)]
    assert got == expected


def customers(spark, rows):
    schema = ", ".join(f"{c} {'double' if c == 'account_balance' else 'date' if c == 'registration_date' else 'string'}"
                       for c in CUSTOMER_COLUMNS)
    full = []
    for r in rows:
        d = {c: None for c in CUSTOMER_COLUMNS}
        d.update(r)
        full.append(tuple(d[c] for c in CUSTOMER_COLUMNS))
    return spark.createDataFrame(full, schema)


R1 = dt.datetime(2025, 12, 25, tzinfo=dt.timezone.utc)
R2 = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def test_merge_opens_versions_only_for_tracked_changes(spark):
    base = [{"customer_id": "C1", "kyc_level": "KYC_1", "customer_status": "ACTIVE", "account_balance": 10.0, "region": "R"},
            {"customer_id": "C2", "kyc_level": "KYC_1", "customer_status": "ACTIVE", "account_balance": 10.0, "region": "R", "last_name": "X"},
            {"customer_id": "C3", "kyc_level": "KYC_1", "customer_status": "ACTIVE", "account_balance": None, "region": "R"},
            {"customer_id": "C4", "kyc_level": "KYC_1", "customer_status": "ACTIVE", "account_balance": 1.0, "region": "R"}]
    h1 = history.initial(customers(spark, base), "customer_id", CUSTOMER_COLUMNS, R1)
    second = [dict(base[0], customer_status="SUSPENDED"), dict(base[1], last_name="Y"),
              dict(base[2], account_balance=5.0),
              {"customer_id": "C5", "kyc_level": "KYC_2", "customer_status": "ACTIVE", "account_balance": 3.0, "region": "R"}]
    h2 = history.merge(h1, customers(spark, second), "customer_id", CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS, R2)
    rows = sorted((r["customer_id"], r["valid_from"], r["valid_to"]) for r in h2.collect())
    r1, r2 = R1.replace(tzinfo=None), R2.replace(tzinfo=None)
    assert rows == [("C1", r1, r2), ("C1", r2, None), ("C2", r1, None), ("C3", r1, r2), ("C3", r2, None),
                    ("C4", r1, None), ("C5", r2, None)]
    ids = [r["scd_id"] for r in h2.collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 32 for i in ids)
    again = history.merge(h2, customers(spark, second), "customer_id", CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS,
                          R2 + dt.timedelta(days=1))
    assert again.count() == h2.count()


def test_store_replays_applied_runs_and_refuses_older_ones(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    src = customers(spark, [{"customer_id": "C1", "kyc_level": "KYC_1"}])
    store.apply(src, R1)
    changed = customers(spark, [{"customer_id": "C1", "kyc_level": "KYC_2"}])
    store.apply(changed, R2)
    assert store.current().count() == 2
    store.apply(changed, R2)
    assert store.current().count() == 2
    with pytest.raises(ValueError):
        store.apply(src, R1 + dt.timedelta(days=1))


def test_versions_never_overlap_on_sample(spark, sample_dir):
    from txlake.plans import gold
    h = gold.customer_history(spark, sample_dir)
    a, b = h.alias("a"), h.alias("b")
    overlap = a.join(b, (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                     & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlap.count() == 0
    assert h.where(F.col("valid_to").isNull()).groupBy("customer_id").count().where("count > 1").count() == 0


def test_store_refuses_a_source_that_repeats_a_customer(spark, tmp_path):
    with pytest.raises(ValueError, match="C1"):
        HistoryStore(spark, str(tmp_path / "history")).apply(customers(spark, [{"customer_id": "C1"}] * 2), R1)


def test_version_is_found_at_its_first_instant_and_not_at_its_end(spark):
    versions = spark.createDataFrame([("P", 1, 0, 10), ("P", 2, 10, None), ("Q", 3, 0, None), ("Q", 4, 0, None)],
                                     "msisdn string, customer_key int, valid_from int, valid_to int")
    tx = spark.createDataFrame([("before", "P", -1), ("start", "P", 0), ("last", "P", 9), ("change", "P", 10), ("shared", "Q", 5),
                                ("nobody", None, 5), ("no time", "P", None)], "id string, sender string, at int")
    got = lookups.point_in_time(tx, versions, "sender", "msisdn", "at", columns=["customer_key"]).collect()
    assert sorted(((r["id"], r["customer_key"]) for r in got), key=str) == sorted(
        [("before", None), ("start", 1), ("last", 1), ("change", 2), ("shared", 3), ("shared", 4), ("nobody", None),
         ("no time", None)], key=str)
