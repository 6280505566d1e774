"""The whole run, from delivered files to a tested star schema under one root."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.model import DATASETS
from txlake.plans import gold, landing, serving
from txlake.plans.silver import SilverInputs, write_silver
from txlake.session import materialize, scratch_dir
from txlake.sources import staging


def warehouse_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, run_ts: dt.datetime = landing.RUN_TS,
                      batch_id: str = landing.BATCH_ID, url: str | None = None) -> DataFrame:
    """Land the delivered files on top of the bronze tables, then rebuild silver, staging and gold; count every table's rows.

    Everything is written under ``root``: ``bronze`` (new landings; earlier ones
    stay where they are), ``silver``, ``gold`` and ``reports``, which holds the
    status of each delivered file and each staging table.  A file or table that
    fails is reported there and the run goes on; a staging table that did not
    load has a NULL count.  Gold is published only when all its tables and
    assertions are written.  Running again with the same ``batch_id`` and time
    replaces that batch and gives the same tables.
    """
    root = (root or scratch_dir(spark, "warehouse")).rstrip("/")
    url = url or staging.embedded_url(f"txlake_{uuid.uuid4().hex[:8]}")
    materialize(landing.bronze_ingest_batch(spark, tables_dir, run_ts, batch_id, f"{root}/bronze"), f"{root}/reports/files")
    lake = SilverInputs(spark, tables_dir, landings=f"{root}/bronze")

    silver = write_silver(lake, f"{root}/silver")
    loads = serving.load_staging(spark, {name: silver[f"silver_{name}"] for name in DATASETS}, url)
    loads = materialize(loads, f"{root}/reports/staging")
    model = gold.GoldModel(lake, gold.new_build(f"{root}/gold"), silver)
    tables = gold.publish_gold(model, f"{root}/gold")

    counted = [("bronze", name, lake.bronze(name)) for name in DATASETS]
    counted += [("silver", name, df) for name, df in silver.items()] + [("gold", name, df) for name, df in tables.items()]
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count") for layer, name, df in counted]
    counts.append(loads.select(F.lit("staging").alias("layer"), "table_name", F.col("rows_loaded").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)
