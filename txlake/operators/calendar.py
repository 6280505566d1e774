"""Calendar dimension generated from a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end]``: parts, ISO weekday (Monday = 1), names, weekend flag."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    iso_dow = F.weekday("full_date") + 1
    return days.select(
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").cast("int").alias("day"),
        iso_dow.cast("int").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )
