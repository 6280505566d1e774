"""Bronze schemas, key checks, buckets, table switches, hot keys, parallel loads and the whole run."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from txlake.operators import checks, history, lookups
from txlake.plans import profiling, warehouse
from txlake.plans.gold import HistoryStore, published_tables
from txlake.plans.landing import BATCH_ID
from txlake.session import scratch_dir
from txlake.sources import bronze, catalog

T1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_merges_the_columns_of_all_landings(spark):
    root = scratch_dir(spark, "test-merged")
    for batch, columns, row in (("001", "id string, old string", ("1", "a")), ("002", "id string, `new.one` string", ("2", "b"))):
        rows = spark.createDataFrame([row], columns).withColumns({"ingestion_date": F.lit("2026-01-01"), "_batch_id": F.lit(batch)})
        bronze.write_landing(rows, f"{root}/parcels")
    found = bronze.scan_landings(spark, f"{root}/parcels")
    assert set(found.dtypes) == {(c, "string") for c in ("id", "old", "new.one", "ingestion_date", "_batch_id")}
    assert sorted(tuple(r) for r in found.select("id", "old", "`new.one`", "_batch_id").collect()) == [("1", "a", None, "001"), ("2", None, "b", "002")]
    assert bronze.scan_landings_if_any(spark, f"{root}/nothing") is None


@pytest.mark.parametrize("gaps", [(), (5, 40_000), range(0, 70_000, 2)])
def test_relationship_check_equals_an_anti_join(spark, gaps):
    parent = spark.range(1, 70_001).withColumnRenamed("id", "key").where(~F.col("key").isin(list(gaps)[:2000]))
    child = spark.range(0, 140_000, 7).select((F.col("id") % 70_000 + 1).alias("key"), "id").union(
        spark.createDataFrame([(None, -1), (90_000, -2), (-3, -3)], "key long, id long"))
    got = checks.relationship_violations(child, "key", parent, "key")
    expected = child.where("key is not null").join(parent, "key", "left_anti")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    values = {(r["value"], r["n"]) for r in checks.unknown_keys(child, {"key": (parent, "key")}).collect()}
    assert values == {(str(r["key"]), r["count"]) for r in expected.groupBy("key").count().collect()}


def test_rows_with_gapless_keys_pass_without_a_shuffle(spark):
    parent, child = spark.range(1, 70_001), spark.range(1, 70_001)
    runs = checks.key_runs(parent, "id")
    left = child.join(runs, checks.in_runs(child["id"], runs), "left_anti")
    assert runs.count() == 3 and left.count() == 0
    assert "BroadcastHashJoin" in plan_of(left) and "hashpartitioning" not in plan_of(left)


def test_plain_counts_of_transactions_come_from_one_scan(spark, sample_dir):
    plan = plan_of(profiling.transaction_figures(profiling.RawData(spark, sample_dir)))
    assert plan.count("bronze_transactions.parquet") == 1


def test_merge_leaves_the_stored_history_where_it_is(spark, tmp_path):
    from txlake.model import CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS
    kinds = ", ".join(f"{c} {'double' if c == 'account_balance' else 'string'}" for c in CUSTOMER_COLUMNS)
    blank = [None] * (len(CUSTOMER_COLUMNS) - 1)
    source = spark.createDataFrame([(name, *blank) for name in ("C1", "C2", None)], kinds)
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.apply(source, T1)
    stored = store.current()
    assert "Exchange" not in plan_of(stored.groupBy("customer_id").count())
    changed = source.withColumn("region", F.when(F.col("customer_id").isNull() | (F.col("customer_id") == "C1"), "R"))
    known = history.merge(stored.where("customer_id is not null"), changed.where("customer_id is not null"), "customer_id",
                          CUSTOMER_COLUMNS, TRACKED_CUSTOMER_COLUMNS, T1 + dt.timedelta(days=1))
    # Only the extract is dealt by customer; the second part is for a NULL id.
    assert plan_of(known).split("isnull(customer_id")[0].count("Exchange hashpartitioning(_key") == 1
    store.apply(changed, T1 + dt.timedelta(days=1))
    again = HistoryStore(spark, str(tmp_path / "history")).current()
    assert sorted(((r["customer_id"], r["region"], r["valid_to"] is None) for r in again.collect()), key=str) == sorted(
        [("C1", None, False), ("C1", "R", True), ("C2", None, True), (None, None, False), (None, "R", True)], key=str)


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    catalog.ensure_database(spark, "switch_test", str(tmp_path / "switch"))
    catalog.replace_table(spark.range(3), "switch_test", "numbers")
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="broken"):
        catalog.replace_table(broken, "switch_test", "numbers")
    assert spark.table("switch_test.numbers").count() == 3
    catalog.replace_table(spark.range(7), "switch_test", "numbers")
    assert spark.table("switch_test.numbers").count() == 7
    catalog.replace_table(spark.range(2).select(F.lit("x").alias("name")), "switch_test", "numbers")
    assert spark.table("switch_test.numbers").columns == ["name"]
    spark.sql("DROP DATABASE switch_test CASCADE")


def test_rows_of_a_hot_phone_are_shared_by_several_tasks(spark):
    tx = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id"))).alias("phone"), F.col("id").alias("at"))
    versions = spark.createDataFrame([("hot", 1, 0, 1000), ("hot", 2, 1000, None), ("p1", 3, 0, None)], "msisdn string, k int, valid_from long, valid_to long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = lookups.point_in_time(tx, versions, "phone", "msisdn", "at", columns=["k"])
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r["task"] for r in rows if r["phone"] == "hot"}) > 1
    expected = {n: (1 if n < 1000 else 2) if n % 2 == 0 else 3 if n == 1 else None for n in range(4000)}
    assert len(rows) == 4000 and {r["id"]: r["k"] for r in rows} == expected


def test_refresh_runs_every_layer_and_can_be_repeated(spark, sample_dir):
    root = scratch_dir(spark, "test-warehouse")
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in warehouse.warehouse_refresh(spark, sample_dir, root).collect()}
    files = spark.read.parquet(f"{root}/reports/files")
    landed = {r["dataset_name"]: r["n"] for r in files.groupBy("dataset_name").agg(F.sum("rows_read").alias("n")).collect()}
    for name in ("transactions", "customers", "agents", "operators", "fx_rates"):
        earlier = spark.read.parquet(f"{sample_dir}/bronze_{name}.parquet").count()
        assert counts["bronze", name] == earlier + landed.get(name, 0)
        assert counts["staging", name] == counts["silver", f"silver_{name}"]
    assert counts["gold", "fact_transaction"] >= counts["silver", "silver_transactions"]
    fact = published_tables(spark, f"{root}/gold")["fact_transaction"]
    assert fact.count() == counts["gold", "fact_transaction"]
    batch = bronze.scan_landings(spark, f"{root}/bronze/transactions")
    assert [r[0] for r in batch.select("_batch_id").distinct().collect()] == [BATCH_ID]
    again = warehouse.warehouse_refresh(spark, sample_dir, root).collect()
    assert {(r["layer"], r["table_name"]): r["row_count"] for r in again} == counts
