"""Data-quality profiling aggregates.

Each profile is one aggregation pass (partial aggregation on the map side)
followed by an unpivot of its single result row, so the cost is one scan
however many columns are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.functions.text import pct


def _unpivot(wide: DataFrame, fields: list[tuple[str, dict]]) -> DataFrame:
    """Explode one wide row into one row per field: ``[(name, {out_col: wide_col})]``."""
    structs = [F.struct(F.lit(name).alias("column_name"), *[F.col(src).alias(dst) for dst, src in cols.items()])
               for name, cols in fields]
    return wide.select(F.explode(F.array(*structs)).alias("_txl_r")).select("_txl_r.*")


def null_profile(df: DataFrame, dataset: str, columns) -> DataFrame:
    """Percent NULL per column (half-even, 2 places); only a NULL counts as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    long = _unpivot(wide, [(c, {"nulls": f"_n{i}", "rows": "_rows"}) for i, c in enumerate(columns)])
    return long.select(F.lit(dataset).alias("dataset"), "column_name", pct("nulls", "rows").alias("null_pct"))


def key_surplus(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """Rows beyond one per key (all NULL keys are one key) and their share of all rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    r = per_key.agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_keys"))
    r = r.select(F.lit(dataset).alias("dataset"), F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                 "distinct_keys")
    return r.withColumn("surplus", F.col("row_count") - F.col("distinct_keys")).withColumn(
        "surplus_pct", pct("surplus", "row_count"))


def duplicate_conflicts(df: DataFrame, key: str, columns) -> DataFrame:
    """Exact copies versus conflicting versions among repeated keys (NULL equals NULL)."""
    contents = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = contents.groupBy(key).agg(
        F.count(F.lit(1)).alias("_contents"), F.sum("_copies").alias("_rows"),
        F.sum(F.when(F.col("_copies") >= 2, F.col("_copies")).otherwise(0)).alias("_exact"),
        F.sum(F.when(F.col("_copies") == 1, 1).otherwise(0)).alias("_singles"))
    return per_key.agg(
        F.coalesce(F.sum("_exact"), F.lit(0)).cast("bigint").alias("exact_rows"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_singles")).otherwise(0)), F.lit(0)).cast("bigint").alias("conflicting_rows"),
        F.count_if(F.col("_contents") >= 2).cast("bigint").alias("conflicting_keys"))


def repeated_key_rows(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Every row whose key occurs at least twice (all NULL keys are one key), with the key's row count.

    Counts come from a partial aggregation and are joined back with a
    null-safe equi-join, so a hot key never has to be held by one window task.
    """
    counts = (df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) >= 2)
              .select(F.col(key).alias("_txl_key"), F.col(out).cast("bigint").alias(out)))
    return df.join(counts, df[key].eqNullSafe(counts["_txl_key"]), "inner").drop("_txl_key")


def column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-NULL count and HyperLogLog++ distinct estimate per column.

    Rows are unpivoted to (column, value) and aggregated per column, so there
    is one small sketch per group instead of one wide aggregation buffer per
    column (whose generated code grows with the number of columns).  Partial
    aggregation keeps the shuffle at one sketch per column per task.
    """
    cols = df.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    long = df.select(pairs.alias("_txl_p")).select("_txl_p.column_name", "_txl_p.value")
    return long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("non_null"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
