"""Bronze zone: all-text tables with lineage, partitioned by landing date and batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.model import bronze_table
from txlake.session import read_if_exists, table_path

PARTITION_COLUMNS = ("ingestion_date", "_batch_id")


def read_bronze(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """The bronze table of ``dataset`` under ``tables_dir`` (every landing and batch)."""
    return scan_landings(spark, table_path(tables_dir, bronze_table(dataset)))


def scan_landings_if_any(spark: SparkSession, root: str) -> DataFrame | None:
    """As :func:`scan_landings`; None if nothing has landed under ``root``."""
    return None if read_if_exists(spark, root) is None else scan_landings(spark, root)


def write_landing(df: DataFrame, root: str) -> None:
    """Write bronze rows under ``root/ingestion_date=../_batch_id=..``.

    Dynamic partition overwrite replaces only the partitions present in ``df``:
    replaying a batch rewrites its own partitions and a new batch adds new ones.
    """
    (df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
       .partitionBy(*PARTITION_COLUMNS).parquet(root))


def scan_landings(spark: SparkSession, root: str) -> DataFrame:
    """Read every landing and batch under ``root``, with every column that any of them has, as text.

    The schema is merged over all files, so a column that only later landings
    bring is NULL in earlier ones.  The merged schema is then given to the scan:
    partition values such as batch '002' stay text instead of becoming numbers.
    """
    found = spark.read.option("mergeSchema", True).parquet(root).schema
    partitions = {name for name in PARTITION_COLUMNS if name in found.names}
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in partitions else f.dataType) for f in found])
    other = [f.name for f in schema if f.dataType != T.StringType()]
    return spark.read.schema(schema).parquet(root).withColumns({name: F.col(f"`{name}`").cast("string") for name in other})
