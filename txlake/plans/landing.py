"""Landing jobs: validate delivered CSV files and land them as all-text bronze with lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.functions.casts import NUMBER_RE, STRICT_DATE_RE, TIMESTAMP_RE
from txlake.model import SOURCE_COLUMNS, TRANSACTION_COLUMNS
from txlake.session import ensure_utc, materialize, read_table, scratch_dir
from txlake.sources import bronze, landing
from txlake.sources.bronze import read_bronze

BATCH_ID = "b-20260402"
RUN_TS = dt.datetime(2026, 4, 2, 6, 0, 0, tzinfo=dt.timezone.utc)
DATASETS_AT_ONCE = 8  # written at the same time


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of announced deliveries (one row per file, bytes in ``payload``)."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, "landing_files")


def loadable(files: DataFrame) -> DataFrame:
    return files.where(F.col("payload").isNotNull() & (F.length("payload") > 0)
                       & F.is_valid_utf8(F.col("payload").cast("string")))


class Delivery:
    """One batch of delivered files, parsed once and shared by validation and landing."""

    def __init__(self, spark: SparkSession, files: DataFrame, work: str):
        self.spark, self.files = spark, files
        self.records = materialize(landing.file_records(loadable(files)), f"{work}/_records")
        self.status = materialize(landing.validate(files, self.records), f"{work}/_status")

    def bronze_rows(self, dataset: str, run_ts, batch_id, ingested_col=None) -> DataFrame:
        return landing.bronze_rows(self.records, self.status, dataset, run_ts, batch_id, ingested_col)

    def each_dataset(self, write: Callable[[str], object]) -> list:
        """Call ``write`` for every dataset with a successful file, several at the same time, and return the results."""
        present = [r["dataset_name"] for r in
                   self.status.where(F.col("status") == "SUCCESS").select("dataset_name").distinct().collect()]
        with ThreadPoolExecutor(DATASETS_AT_ONCE) as pool:
            return list(pool.map(inheritable_thread_target(self.spark)(write), present))

    def land(self, bronze_root: str, run_ts, batch_id) -> DataFrame:
        """Write every successful file's records under ``bronze_root/<dataset>``; return per-file statuses.

        A failed file writes nothing and never stops the others.  When a dataset
        cannot be written, its files are reported as failed and the rest still land.
        """
        def write(dataset: str) -> tuple[str, str] | None:
            try:
                bronze.write_landing(self.bronze_rows(dataset, run_ts, batch_id), f"{bronze_root}/{dataset}")
            except Exception as exc:  # reported per file; the remaining datasets still land
                return dataset, f"write_error: {type(exc).__name__}: {exc}"

        errors = [error for error in self.each_dataset(write) if error]
        status = self.status
        if errors:
            failed = self.spark.createDataFrame(errors, "dataset_name string, _error string")
            lost = F.col("_error").isNotNull() & (F.col("status") == "SUCCESS")
            status = status.join(failed, "dataset_name", "left").withColumns({
                "reason": F.when(lost, F.col("_error")).otherwise(F.col("reason")),
                "data_records": F.when(lost, F.lit(0)).otherwise(F.col("data_records")).cast("bigint"),
                "status": F.when(lost, F.lit("FAILED")).otherwise(F.col("status"))})
        return status.select("file_id", "dataset_name", "file_name", "status", "reason",
                             F.col("data_records").alias("rows_read"))


def source_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable or failed, with the reason, for each delivered file, before anything is written."""
    return landing.validate(deliveries(spark, tables_dir))


def _successful_records(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    d = Delivery(spark, deliveries(spark, tables_dir), scratch_dir(spark, "csv_scan"))
    ok = d.status.where((F.col("status") == "SUCCESS") & (F.col("dataset_name") == dataset)).select(
        F.col("file_id").alias("_ok"))
    recs = d.records.join(ok, d.records["file_id"] == ok["_ok"], "left_semi")
    return landing.records_as_columns(recs, SOURCE_COLUMNS[dataset])


def csv_raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered transaction records as text, values verbatim, NA tokens as NULL."""
    rows = _successful_records(spark, tables_dir, "transactions")
    return rows.select(F.col("file_name").alias("source_file"), *TRANSACTION_COLUMNS)


def lineage_stamp(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS,
                  batch_id: str = BATCH_ID) -> DataFrame:
    """Delivered transaction records with landing time, source file and batch id."""
    rows = _successful_records(spark, tables_dir, "transactions")
    return landing.stamp_lineage(rows, run_ts, batch_id).select(*TRANSACTION_COLUMNS, "_ingested_at", "_source_file",
                                                                 "_batch_id")


# Whole numbers too long for a bigint stay text, as a double would lose digits.
# Phone numbers keep their text (leading '+' or zeros) whatever their content looks like.
TEXT_ONLY = ("sender_msisdn", "receiver_msisdn", "msisdn")
INFERRED_TYPES = (("bigint", r"^[+-]?[0-9]{1,18}$"), ("double", rf"(?![+-]?[0-9]{{16,}}\z){NUMBER_RE}"), ("timestamp", TIMESTAMP_RE),
                  ("date", STRICT_DATE_RE))


def infer_types(df: DataFrame, columns) -> dict[str, str]:
    """The narrowest of bigint, double, timestamp, date that every non-NULL value of a column fits.

    One aggregation pass; only one row of flags reaches the driver.
    """
    aggs = [F.count(F.col(c)).alias(f"_{i}_n") for i, c in enumerate(columns)]
    for i, c in enumerate(columns):
        for j, (_, pattern) in enumerate(INFERRED_TYPES):
            aggs.append(F.bool_and(F.col(c).isNull() | F.trim(F.col(c)).rlike(pattern)).alias(f"_{i}_{j}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        out[c] = "string"
        if c in TEXT_ONLY or not row[f"_{i}_n"]:
            continue
        for j, (name, _) in enumerate(INFERRED_TYPES):
            if row[f"_{i}_{j}"]:
                out[c] = name
                break
    return out


def csv_inferred_scan(spark: SparkSession, tables_dir: str, dataset: str = "transactions") -> DataFrame:
    """Delivered records of ``dataset`` with column types inferred from their content, for profiling."""
    rows = _successful_records(spark, tables_dir, dataset)
    cols = SOURCE_COLUMNS[dataset]
    types = infer_types(rows, cols)
    return rows.select(F.col("file_name").alias("source_file"),
                       *[F.trim(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()])


def bronze_ingest_batch(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS,
                        batch_id: str = BATCH_ID, bronze_root: str | None = None) -> DataFrame:
    """Validate every delivered file, land the good ones under ``bronze_root``, report one status per file."""
    work = scratch_dir(spark, "bronze_ingest_batch")
    return Delivery(spark, deliveries(spark, tables_dir), work).land(bronze_root or f"{work}/bronze", run_ts, batch_id)


def landed_columns(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS, batch_id: str = BATCH_ID) -> DataFrame:
    """Land every loadable file with all its columns; list the columns that each dataset received and how full they are."""
    work = scratch_dir(spark, "landed_columns")
    delivery = Delivery(spark, deliveries(spark, tables_dir), work)
    return landing.column_fill(delivery.records, delivery.land(f"{work}/bronze", run_ts, batch_id))


def manifest(statuses: DataFrame) -> DataFrame:
    """Per dataset: files tried, files failed, rows landed, and whether all succeeded."""
    return statuses.groupBy("dataset_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("status") == "FAILED").cast("bigint").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("rows_read"))), F.lit(0)).cast("bigint").alias("rows_read"),
    ).withColumn("all_ok", F.col("failed") == 0)


def batch_ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest(bronze_ingest_batch(spark, tables_dir))


def partitioned_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land bronze rows by date and batch, replay the last landing, and count rows per partition read back."""
    rows = read_bronze(spark, tables_dir, "transactions")
    root = f"{scratch_dir(spark, 'partitioned_landing')}/transactions"
    bronze.write_landing(rows, root)
    last = rows.agg(F.max("ingestion_date")).first()[0]
    bronze.write_landing(rows.where(F.col("ingestion_date") == last), root)
    back = bronze.scan_landings(spark, root)
    return back.groupBy("ingestion_date", "_batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing and batch of bronze transactions at once, as stored text with partition columns."""
    ensure_utc(spark)
    return read_bronze(spark, tables_dir, "transactions")

