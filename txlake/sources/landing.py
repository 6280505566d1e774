"""Delivered CSV files: validation, all-text parsing and lineage, on the executors.

A delivery is a DataFrame with one row per announced file: ``file_id``,
``file_name``, ``dataset_name``, ``delivered_at`` and the file's bytes in
``payload`` (NULL when the file never arrived).  ``delivered_files`` builds it
from a folder with Spark's ``binaryFile`` source; a table of deliveries has the
same shape.

Parsing stays in JVM expressions: records are split with a regular expression
that honours quoted fields (doubled quotes, quoted line breaks, LF or CRLF),
fields with a second one, and every data record becomes a row.  A file is read
by one task (a quoted line break makes CSV unsplittable); everything after the
split is ordinary row-parallel work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.functions.casts import instant_text, instant_text_col
from txlake.functions.text import na_to_null
from txlake.model import LINEAGE_COLUMNS, NA_TOKENS, SOURCE_COLUMNS

# A quote opens a quoted value only at the start of a field; doubled quotes and line breaks may stand inside.
QUOTED = r'"(?:[^"]++|"")*+'
FIELD = rf'(?:{QUOTED}"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|)'
# A record: fields up to a line end; a quote that never closes takes the rest of the file.
RECORD_RE = rf'((?:{FIELD},)*+(?:{QUOTED}\z|{FIELD}))(?:\r\n?|\n|\z)'
UNCLOSED_RE = rf'\A(?:{FIELD},)*+{QUOTED}\z'
# Every field of a record takes the comma before it, so that an empty first field counts.
FIELD_RE = rf',({QUOTED}\z|{FIELD})'

FAILURE_REASONS = ("missing", "empty", "not_utf8", "malformed", "header_only")


def delivered_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Deliveries from files in ``folder``; the dataset is the file name's prefix before '_YYYYMMDD'."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return raw.select(
        F.xxhash64("path").alias("file_id"), name.alias("file_name"),
        F.regexp_extract(name, r"^(.*?)_[0-9]{8}", 1).alias("dataset_name"),
        F.col("modificationTime").alias("delivered_at"), F.col("length").alias("size_bytes"),
        F.col("content").alias("payload"))


def _unquote(field: Column) -> Column:
    parts = rf'(?s)\A({QUOTED})"(.*)\z'
    inner = F.regexp_replace(F.substring(F.regexp_extract(field, parts, 1), 2, 2**31 - 1), '""', '"')
    return F.when(field.startswith('"') & field.rlike(parts), F.concat(inner, F.regexp_extract(field, parts, 2))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of unquoted field values of one CSV record."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_RE), 1), _unquote)


def _text(payload: Column) -> Column:
    """File bytes as text, without a leading UTF-8 byte-order mark."""
    return F.regexp_replace(payload.cast("string"), r"^\uFEFF", "")


def column_names(header: Column) -> Column:
    """A header's fields as distinct names: a repeated NAME becomes NAME.1, NAME.2, an empty one 'Unnamed: position'."""
    def name(field: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(header, F.lit(1), i), lambda other: other == field))
        return (F.when(field == "", F.concat(F.lit("Unnamed: "), i.cast("string")))
                .when(earlier > 0, F.concat(field, F.lit("."), earlier.cast("string"))).otherwise(field))
    return F.transform(header, name)


def file_records(files: DataFrame) -> DataFrame:
    """One row per CSV record of every readable file: ``pos`` 0 is the header.

    Blank lines and the final line break add no record.  Each row carries the
    file's column names so that later steps need no join.
    """
    readable = files.where(F.col("payload").isNotNull())
    recs = F.filter(F.regexp_extract_all(_text(F.col("payload")), F.lit(RECORD_RE), 1), lambda r: r != "")
    carried = [c for c in ("file_id", "file_name", "dataset_name", "delivered_at") if c in files.columns]
    named = readable.select(*carried, recs.alias("_txl_recs")).withColumn(
        "header", column_names(split_fields(F.get(F.col("_txl_recs"), F.lit(0)))))
    exploded = named.select(*carried, "header", F.posexplode("_txl_recs").alias("pos", "record"))
    return exploded.withColumn("fields", split_fields(F.col("record")))


def validate(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Status of each delivered file, and its number of data records when loadable.

    The first failure that applies is reported: 'missing' (no bytes), 'empty'
    (zero bytes or only white space), 'not_utf8', 'malformed' (a record with
    more fields than the header, or a quote that never closes) or 'header_only' (no data record).  Records
    with fewer fields than the header are allowed.
    """
    text = F.col("payload").cast("string")
    base = files.select(
        "file_id", "file_name", "dataset_name",
        F.col("payload").isNull().alias("_missing"),
        (F.length("payload") == 0).alias("_zero"),
        F.is_valid_utf8(text).alias("_utf8"),
        text.rlike(r"^\s*$").alias("_blank"))
    loadable = files.where(F.col("payload").isNotNull() & (F.length("payload") > 0)
                           & F.is_valid_utf8(F.col("payload").cast("string")))
    recs = file_records(loadable) if records is None else records
    stats = recs.groupBy(F.col("file_id").alias("_txl_fid")).agg(
        F.count_if(F.col("pos") > 0).alias("_records"),
        F.max(F.when(F.col("pos") > 0, F.size("fields"))).alias("_max_fields"),
        F.bool_or(F.col("record").rlike(UNCLOSED_RE)).alias("_unclosed"),
        F.max(F.when(F.col("pos") == 0, F.size("fields"))).alias("_header_fields"))
    j = base.join(stats, base["file_id"] == stats["_txl_fid"], "left")
    reason = (F.when(F.col("_missing"), F.lit("missing"))
              .when(F.col("_zero") | F.col("_blank"), F.lit("empty"))
              .when(~F.col("_utf8"), F.lit("not_utf8"))
              .when(F.coalesce(F.col("_unclosed") | (F.col("_max_fields") > F.col("_header_fields")), F.lit(False)), F.lit("malformed"))
              .when(F.coalesce(F.col("_records"), F.lit(0)) == 0, F.lit("header_only")))
    return j.select(
        "file_id", "file_name", "dataset_name",
        F.when(reason.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("_records")).otherwise(F.lit(0)).cast("bigint").alias("data_records"))


def records_as_columns(records: DataFrame, columns, tokens=NA_TOKENS) -> DataFrame:
    """Data records as text columns named by each file's header; NA tokens become NULL.

    ``columns`` lists header names, or maps output columns to them.  A column
    missing from a header, or a missing trailing field, is NULL.
    """
    data = records.where(F.col("pos") > 0)
    names = columns if isinstance(columns, dict) else {c: c for c in columns}
    values = {out: na_to_null(F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)) - 1), tokens)
              for out, name in names.items()}
    carried = [c for c in ("file_id", "file_name", "dataset_name", "delivered_at", "pos") if c in records.columns]
    return data.select(*carried, *[v.cast("string").alias(c) for c, v in values.items()])


def stamp_lineage(rows: DataFrame, run_ts: dt.datetime | None, batch_id, file_col: str = "file_name",
                  ingested_col: str | None = None) -> DataFrame:
    """Add ``_ingested_at``, ``_source_file`` (base name), ``_batch_id`` and ``ingestion_date``.

    With ``run_ts`` every row shares one landing time; otherwise the landing
    time is read from the timestamp column ``ingested_col`` of each row.
    ``batch_id`` is text or a Column.
    """
    if run_ts is not None:
        utc = run_ts.astimezone(dt.timezone.utc) if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
        ingested, date = F.lit(instant_text(utc)), F.lit(utc.date().isoformat())
    else:
        ingested, date = instant_text_col(F.col(ingested_col)), F.date_format(F.col(ingested_col), "yyyy-MM-dd")
    batch = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    return rows.withColumns({
        "_ingested_at": ingested,
        "_source_file": F.regexp_extract(F.col(file_col), r"([^/]+)$", 1),
        "_batch_id": batch,
        "ingestion_date": date,
    })


def delivered_columns(records: DataFrame, dataset: str) -> dict[str, str]:
    """Bronze columns of a dataset with the header names they hold: the known ones, then all others delivered.

    Tables compare column names without regard to case, so a name that differs
    from an earlier or a lineage column only in case gets a trailing underscore.
    """
    columns = {c: c for c in SOURCE_COLUMNS.get(dataset, ())}
    taken = {c.lower() for c in (*columns, *LINEAGE_COLUMNS, "file_id", "file_name", "dataset_name", "delivered_at", "pos")}
    names = records.where("pos = 0").select(F.explode("header").alias("name")).distinct().orderBy("name")
    for row in names.collect():
        column = row["name"]
        if column in columns:
            continue
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        columns[column] = row["name"]
    return columns


def bronze_rows(records: DataFrame, status: DataFrame, dataset: str, run_ts, batch_id, ingested_col=None) -> DataFrame:
    """Bronze rows of one dataset from the records of its successfully validated files.

    ``batch_id`` is text or a Column over the record rows; without ``run_ts``
    the landing time is the timestamp column ``ingested_col`` of each record.
    """
    ok = status.where((F.col("status") == "SUCCESS") & (F.col("dataset_name") == dataset)).select(
        F.col("file_id").alias("_txl_ok"))
    recs = records.where(F.col("dataset_name") == dataset)
    recs = recs.join(ok, recs["file_id"] == ok["_txl_ok"], "left_semi")
    cols = delivered_columns(recs, dataset)
    rows = stamp_lineage(records_as_columns(recs, cols), run_ts, batch_id, ingested_col=ingested_col)
    quoted = ["`" + c.replace("`", "``") + "`" for c in cols]
    return rows.select(*quoted, "_ingested_at", "_source_file", "_batch_id", "ingestion_date")


def column_fill(records: DataFrame, status: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Files, records and values that are not NULL per dataset and delivered column of the successful files."""
    ok = status.where(F.col("status") == "SUCCESS").select("file_id")
    value = na_to_null(F.get(F.col("fields"), F.col("i")), tokens)
    cells = (records.where("pos > 0").join(ok, "file_id", "left_semi")
             .select("file_id", "dataset_name", "fields", F.posexplode("header").alias("i", "column_name")))
    per_file = cells.groupBy("file_id", "dataset_name", "column_name").agg(
        F.count(F.lit(1)).alias("records"), F.count(value).alias("filled_values"))
    return per_file.groupBy("dataset_name", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("records").cast("bigint").alias("records"),
        F.sum("filled_values").cast("bigint").alias("filled_values"))
