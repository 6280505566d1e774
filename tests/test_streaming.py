import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bronze_tx
from txlake.plans import fraud as fraud_plans
from txlake.session import scratch_dir
from txlake.streaming import landing_stream, mirror_alerts, velocity_alerts

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def burst_rows():
    rows = []
    for i in range(30):
        rows.append({"transaction_id": f"B{i:03d}", "transaction_type": "TRANSFER", "sender_msisdn": "+221600000009",
                     "receiver_msisdn": f"+2217700000{i:02d}", "amount": "10",
                     "initiated_at": (T0 + dt.timedelta(seconds=19 * i)).strftime("%Y-%m-%d %H:%M:%S"),
                     "_ingested_at": "2026-01-08T02:00:00+00:00" if i % 3 else "2026-01-29T02:00:00+00:00"})
    for i in range(6):
        a, b = f"+22177100000{i}", f"+22177200000{i}"
        t = T0 + dt.timedelta(hours=i)
        rows.append({"transaction_id": f"M{i}A", "transaction_type": "TRANSFER", "sender_msisdn": a, "receiver_msisdn": b,
                     "amount": "500.00", "initiated_at": t.strftime("%Y-%m-%d %H:%M:%S"),
                     "_ingested_at": "2026-01-08T02:00:00+00:00"})
        rows.append({"transaction_id": f"M{i}B", "transaction_type": "TRANSFER", "sender_msisdn": b, "receiver_msisdn": a,
                     "amount": "500", "initiated_at": (t + dt.timedelta(seconds=55 + i)).strftime("%Y-%m-%d %H:%M:%S"),
                     "_ingested_at": "2026-01-15T02:00:00+00:00" if i % 2 else "2026-01-08T02:00:00+00:00"})
    return rows


def stage(spark, df, inbox, column):
    for v in sorted(r[0] for r in df.select(column).distinct().collect()):
        df.where(F.col(column) == v).coalesce(1).write.mode("append").parquet(inbox)


def test_velocity_and_mirror_streams_equal_batch_results_across_a_restart(spark):
    tx = bronze_tx(spark, burst_rows())
    work = scratch_dir(spark, "test-streams")
    first, second = tx.where(F.col("_ingested_at") < "2026-01-10"), tx.where(F.col("_ingested_at") >= "2026-01-10")
    for part in (first, second):
        stage(spark, part, f"{work}/inbox", "_ingested_at")
        stream = spark.readStream.schema(tx.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/inbox")
        velocity_alerts.alert_continuously(spark, stream, f"{work}/v_store", f"{work}/v_alerts", f"{work}/v_ckpt",
                                           threshold=25)
        stream = spark.readStream.schema(tx.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/inbox")
        mirror_alerts.alert_continuously(spark, stream, f"{work}/m_store", f"{work}/m_alerts", f"{work}/m_ckpt")
    alerts = velocity_alerts.current_alerts(spark, f"{work}/v_alerts").collect()
    batch = fraud_plans.build_velocity_suspects(tx).collect()
    assert [(r["sender_msisdn"], r["peak"]) for r in alerts] == [(r["sender_msisdn"], r["peak"]) for r in batch]
    assert alerts[0]["first_alert_at"] == T0
    pairs = sorted((r["transaction_id_a"], r["transaction_id_b"]) for r in mirror_alerts.current_pairs(spark, f"{work}/m_alerts").collect())
    expected = sorted((r["transaction_id_a"], r["transaction_id_b"]) for r in fraud_plans.build_mirror_transfers(tx).collect())
    assert pairs == expected and len(pairs) == 6


def test_landing_stream_skips_redelivered_files(spark):
    header = b"operator_code,operator_name,country_code,license_number,transaction_limit_daily,transaction_limit_monthly,service_start_date"
    rows = [(1, "operators_20260401.csv", "operators", T0, header + b"\nOP1,a,SN,L,1,2,2012-01-01\n"),
            (2, "operators_20260402.csv", "operators", T0 + dt.timedelta(hours=1), None),
            (3, "agents_20260402.csv", "agents", T0 + dt.timedelta(hours=2), b"")]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, dataset_name string, delivered_at timestamp, payload binary")
    work = scratch_dir(spark, "test-landing-stream")
    for ids in ([1, 2], [3, 1]):
        for i in ids:
            files.where(F.col("file_id") == i).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/inbox")
        landing_stream.land_continuously(spark, stream, f"{work}/bronze", f"{work}/status", f"{work}/ckpt")
    status = {r["file_id"]: (r["status"], r["reason"], r["rows_read"]) for r in landing_stream.landed_status(spark, f"{work}/status").collect()}
    assert status == {1: ("SUCCESS", None, 1), 2: ("FAILED", "missing", 0), 3: ("FAILED", "empty", 0)}
    landed = spark.read.parquet(f"{work}/bronze/operators")
    assert landed.count() == 1
    r = landed.first()
    assert r["_batch_id"] == "b-1" and r["_ingested_at"] == "2026-01-01T12:00:00+00:00"


def test_a_batch_of_many_tasks_stores_few_files(spark):
    days = [{"transaction_id": f"D{i:03d}", "transaction_type": "TRANSFER", "sender_msisdn": f"+2217700000{i % 10:02d}",
             "receiver_msisdn": "+221770000099", "amount": "10", "_ingested_at": "2026-01-08T02:00:00+00:00",
             "initiated_at": (T0 + dt.timedelta(days=i % 6, seconds=i)).strftime("%Y-%m-%d %H:%M:%S")} for i in range(120)]
    tx, work = bronze_tx(spark, days).repartition(10), scratch_dir(spark, "test-stream-files")
    velocity_alerts.velocity_batch(spark, f"{work}/velocity", f"{work}/v_alerts")(tx, 0)
    mirror_alerts.mirror_batch(spark, f"{work}/mirror", f"{work}/m_alerts")(tx, 0)
    for store in ("velocity", "mirror"):
        stored = spark.read.parquet(f"{work}/{store}")
        assert stored.count() == 120 and len(stored.inputFiles()) <= 12
