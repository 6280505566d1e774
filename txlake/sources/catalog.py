"""The session catalog: staging as views, marts as replaced tables, folders in buckets."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def replace_table(df: DataFrame, database: str, name: str) -> str:
    """Make ``database.name`` hold exactly ``df``, a Parquet table in a folder of its own.

    The rows are written to a new folder first and the table is then pointed at
    it, one change in the catalog: readers see the old rows or the new ones, and
    a failed write leaves the old table as it was.  Earlier folders stay, as
    running queries may still read them.  Only a table whose columns change is
    dropped and created again.
    """
    spark, full = df.sparkSession, f"`{database}`.`{name}`"
    path = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(full):
        if _columns(spark.table(full)) == _columns(spark.read.parquet(path)):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
            return full
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    return full


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema]


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, *partition_by: str) -> None:
    """Write ``df`` as Parquet to ``path`` in buckets of ``key``, in a folder for each value of ``partition_by``."""
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    (df.write.format("parquet").partitionBy(*partition_by).bucketBy(buckets, key).option("path", path).mode("overwrite")
     .saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # leaves the files


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read what :func:`write_buckets` wrote so that joins and groups on ``key`` need no shuffle.

    Only a catalog table can say that files are in buckets, so the folder is
    entered once per session catalog, under a name made from its path.
    """
    name = f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{column}` {kind}" for column, kind in _columns(spark.read.parquet(path)))
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def replace_view(spark: SparkSession, database: str, name: str, select_sql: str) -> str:
    full = f"`{database}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS {select_sql}")
    return full
