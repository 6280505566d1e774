"""Session helpers shared by every job: UTC clock, scratch folders, table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every instant in the lake is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is only read.  When
    it is unset (a local session, as in tests) a fresh local folder is created
    and registered so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="txlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/txlake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def _versions(spark: SparkSession, folder: str) -> tuple[list[int], list[int]]:
    """Numbers of all versions below ``folder`` and of the completely written ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return [], []
    found = sorted(int(s.getPath().getName()) for s in files.listStatus(path) if s.getPath().getName().isdigit())
    done = [n for n in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n:08d}/_SUCCESS"))]
    return found, done


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the current version in ``folder`` and return it read back; earlier versions are never touched.

    A stop while it is written leaves the previous version in force.
    """
    found, _ = _versions(df.sparkSession, folder)
    path = f"{folder}/{max(found, default=0) + 1:08d}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def published(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version that was completely written, or None if there is none."""
    _, done = _versions(spark, folder)
    return spark.read.parquet(f"{folder}/{done[-1]:08d}") if done else None


def table_path(tables_dir: str, name: str) -> str:
    """Location of a lake table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing has been written there yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written copy, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
