import datetime as dt
from threading import Barrier

from pyspark.sql import functions as F

from txlake.plans.landing import Delivery, manifest
from txlake.session import scratch_dir
from txlake.sources import bronze, landing

SCHEMA = "file_id bigint, file_name string, dataset_name string, delivered_at timestamp, payload binary"
T0 = dt.datetime(2026, 4, 2, 1, 0, 0)
OPS_HEADER = b"operator_code,operator_name,country_code,license_number,transaction_limit_daily,transaction_limit_monthly,service_start_date"


def files(spark, payloads):
    rows = [(i, f"operators_2026040{i}_{i}.csv", "operators", T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons(spark):
    good = OPS_HEADER + b'\r\nOP1,"Name, with comma",SN,L1,100.00,NA,2012-04-01\r\n'
    df = files(spark, [
        good, None, b"", b"  \n ", OPS_HEADER + b"\nOP1,Caf\xe9,SN,L,1,2,2012-01-01\n",
        OPS_HEADER + b"\nOP1,a,b,c,d,e,f,EXTRA\n", OPS_HEADER + b"\n", OPS_HEADER + b"\nOP1,short\n",
        b"\xef\xbb\xbf" + OPS_HEADER + b"\nOP2,x,y,z,1,2,2012-01-01",
    ])
    got = {r["file_id"]: (r["status"], r["reason"], r["data_records"]) for r in landing.validate(df).collect()}
    assert got == {0: ("SUCCESS", None, 1), 1: ("FAILED", "missing", 0), 2: ("FAILED", "empty", 0),
                   3: ("FAILED", "empty", 0), 4: ("FAILED", "not_utf8", 0), 5: ("FAILED", "malformed", 0),
                   6: ("FAILED", "header_only", 0), 7: ("SUCCESS", None, 1), 8: ("SUCCESS", None, 1)}


def test_csv_values_are_kept_verbatim(spark):
    # Invented CSV content for the test: quoting, a quoted line break, NA tokens and padding.
    body = (OPS_HEADER + b'\nOP1,"say ""hi""",SN," padded ",1000.50,n/a,\n'
            b'OP2,"two\r\nlines",NULL,NA,-0,None,2012-04-01\n\nOP3,x\n')
    recs = landing.file_records(files(spark, [body]))
    rows = landing.records_as_columns(recs, ["operator_code", "operator_name", "country_code", "license_number",
                                             "transaction_limit_daily", "transaction_limit_monthly", "service_start_date"])
    got = {r["operator_code"]: r for r in rows.collect()}
    assert got["OP1"]["operator_name"] == 'say "hi"' and got["OP1"]["license_number"] == " padded "
    assert got["OP1"]["transaction_limit_daily"] == "1000.50"
    assert got["OP1"]["transaction_limit_monthly"] is None and got["OP1"]["service_start_date"] is None
    assert got["OP2"]["operator_name"] == "two\r\nlines" and got["OP2"]["country_code"] is None
    assert got["OP2"]["license_number"] is None and got["OP2"]["transaction_limit_monthly"] is None
    assert got["OP3"]["operator_name"] == "x" and got["OP3"]["country_code"] is None
    assert len(got) == 3


def test_landing_replay_is_idempotent_and_new_batch_adds(spark):
    body = OPS_HEADER + b"\nOP1,a,SN,L,1,2,2012-01-01\nOP2,b,SN,L,1,2,2012-01-01\n"
    deliveries = files(spark, [body, None])
    work = scratch_dir(spark, "test-landing")
    run_ts = dt.datetime(2026, 4, 2, 6, tzinfo=dt.timezone.utc)
    d = Delivery(spark, deliveries, f"{work}/w1")
    status = d.land(f"{work}/bronze", run_ts, "b-1")
    assert {r["status"] for r in status.collect()} == {"SUCCESS", "FAILED"}
    d.land(f"{work}/bronze", run_ts, "b-1")
    back = bronze.scan_landings(spark, f"{work}/bronze/operators")
    assert back.count() == 2
    row = back.first()
    assert row["_ingested_at"] == "2026-04-02T06:00:00+00:00" and row["ingestion_date"] == "2026-04-02"
    assert row["_batch_id"] == "b-1" and row["_source_file"] == "operators_20260400_0.csv"
    Delivery(spark, deliveries, f"{work}/w2").land(f"{work}/bronze", run_ts, "002")
    back = bronze.scan_landings(spark, f"{work}/bronze/operators")
    assert back.count() == 4
    assert sorted(r["_batch_id"] for r in back.select("_batch_id").distinct().collect()) == ["002", "b-1"]
    m = manifest(status).first()
    assert (m["files"], m["failed"], m["rows_read"], m["all_ok"]) == (2, 1, 2, False)


def test_delivery_table_jobs_on_sample(spark, sample_dir):
    from txlake.plans import landing as jobs
    status = jobs.source_validation(spark, sample_dir)
    assert status.count() == spark.read.parquet(f"{sample_dir}/landing_files.parquet").count()
    ok = status.where(F.col("status") == "SUCCESS").where(F.col("dataset_name") == "transactions")
    expected = ok.agg(F.sum("data_records")).first()[0] or 0
    assert jobs.csv_raw_scan(spark, sample_dir).count() == expected
    assert jobs.lineage_stamp(spark, sample_dir).select("_ingested_at").distinct().count() <= 1


def test_bronze_scan_reads_every_landing_as_text(spark, sample_dir):
    from txlake.plans import landing as jobs
    scanned = jobs.bronze_scan(spark, sample_dir)
    stored = spark.read.parquet(f"{sample_dir}/bronze_transactions.parquet")
    assert scanned.count() == stored.count()
    assert all(f.dataType.simpleString() == "string" for f in scanned.schema.fields)
    assert scanned.select("ingestion_date").distinct().count() == stored.select("ingestion_date").distinct().count()
    assert sorted(r for r in jobs.partitioned_landing(spark, sample_dir).collect()) == sorted(
        stored.groupBy("ingestion_date", "_batch_id").count().collect())


def test_empty_first_fields_and_inner_quotes_keep_every_field(spark):
    # Invented CSV content for the test.
    body = b'a,b,c\n,1,2\n1,x"y,q\n"p,q"r,"",z\n,,\n"a,""",2,3\n'
    rows = landing.file_records(files(spark, [body])).where("pos > 0").orderBy("pos").collect()
    assert [r["fields"] for r in rows] == [["", "1", "2"], ["1", 'x"y', "q"], ["p,qr", "", "z"], ["", "", ""], ['a,"', "2", "3"]]


def test_unclosed_quotes_and_long_records_fail_the_file(spark):
    # Deliberately broken CSV content for the test.
    got = landing.validate(files(spark, [b'a,b\n1,"open\n2,3\n', b"a,b\n,1,2\n", b'a,b\n"a,""",2\n'])).orderBy("file_id").collect()
    assert [r["reason"] for r in got] == ["malformed", "malformed", None]


def test_unknown_datasets_and_extra_columns_are_landed(spark):
    rows = [(1, "fees_20260401.csv", "fees", T0, b"Code,Rate\nX,1\n"),
            (2, "operators_20260401.csv", "operators", T0, OPS_HEADER + b",note\nOP1,a,SN,L,1,2,2012-01-01,hello\n")]
    work = scratch_dir(spark, "test-columns")
    Delivery(spark, spark.createDataFrame(rows, SCHEMA), f"{work}/w").land(f"{work}/bronze", dt.datetime(2026, 4, 2), "b-1")
    fees = spark.read.parquet(f"{work}/bronze/fees").first()
    assert (fees["Code"], fees["Rate"]) == ("X", "1")
    assert spark.read.parquet(f"{work}/bronze/operators").first()["note"] == "hello"


def deliver(spark, payloads):
    rows = [(i, f"{name}_{i}.csv", name, T0, body) for i, (name, body) in enumerate(payloads)]
    return Delivery(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir(spark, "test-columns"))


def test_every_delivered_column_lands_whatever_its_name(spark):
    # Invented CSV content for the test: repeated, empty, dotted and differently cased names.
    d = deliver(spark, [("shops", b"id,a.b,id,,ID,pos\n1,2,3,4,5,6\n7,NA\n"), ("shops", b"a.b,id\nx,8\n"), ("shops", b"id\n1,2\n")])
    root = scratch_dir(spark, "test-columns-bronze")
    status = d.land(root, T0, "b1")
    assert [r["status"] for r in status.orderBy("file_id").collect()] == ["SUCCESS", "SUCCESS", "FAILED"]
    fill = {r["column_name"]: (r["files"], r["records"], r["filled_values"]) for r in landing.column_fill(d.records, status).collect()}
    assert fill == {"id": (2, 3, 3), "a.b": (2, 3, 2), "id.1": (1, 2, 1), "Unnamed: 3": (1, 2, 1), "ID": (1, 2, 1), "pos": (1, 2, 1)}
    landed = [r for r in map(tuple, spark.read.parquet(f"{root}/shops").collect()) if "6" in r]
    assert len(landed) == 1 and {"1", "2", "3", "4", "5", "6"} <= set(landed[0])


def test_dataset_that_cannot_be_written_fails_alone(spark, monkeypatch):
    d = deliver(spark, [("shops", b"id\n1\n"), ("towns", b"id\n2\n3\n")])
    write = bronze.write_landing

    def refuse_shops(rows, root):
        if root.endswith("shops"):
            raise OSError("disk full")
        write(rows, root)

    monkeypatch.setattr(bronze, "write_landing", refuse_shops)
    got = {r["dataset_name"]: (r["status"], r["reason"], r["rows_read"])
           for r in d.land(scratch_dir(spark, "test-refused"), T0, "b1").collect()}
    assert got == {"shops": ("FAILED", "write_error: OSError: disk full", 0), "towns": ("SUCCESS", None, 2)}


def test_datasets_are_written_at_the_same_time(spark):
    rows = [(i, f"{name}_20260401.csv", name, T0, b"code\n1\n") for i, name in enumerate(("left", "right"))]
    delivery, both = Delivery(spark, spark.createDataFrame(rows, SCHEMA), scratch_dir(spark, "delivery")), Barrier(2)

    def write(dataset):
        both.wait(timeout=60)  # passes only when the other dataset is being written too
        return dataset

    assert sorted(delivery.each_dataset(write)) == ["left", "right"]
