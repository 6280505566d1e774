"""Latest-row-per-key deduplication and the rows it drops.

``keep_latest`` keeps one row per key with ``row_number() == 1``; Spark plans
this as a ``WindowGroupLimit`` that keeps only the best row per key inside each
map task before the shuffle, so even a key holding a third of all rows sends at
most one row per task across the network.

``superseded`` returns every dropped row without ranking a whole key group in
one task: identical rows are counted by a partial aggregation, the counted rows
join their key's kept row (a one-row-per-key side, so adaptive skew-join
splitting applies to a hot key), and each comes out as often as it was dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_ordering(order_cols, tie_cols) -> list[Column]:
    """Greatest order values first, NULL last; then the tie-break columns the same way."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (*order_cols, *tie_cols)]
    return [c.desc_nulls_last() for c in cols]


def keep_latest(df: DataFrame, key: str, ordering: list[Column]) -> DataFrame:
    """One row per ``key`` value (all NULL keys form one group): the first by ``ordering``."""
    w = Window.partitionBy(F.col(key)).orderBy(*ordering)
    return df.withColumn("_txl_rank", F.row_number().over(w)).where(F.col("_txl_rank") == 1).drop("_txl_rank")


def null_safe_equal(left: DataFrame, right: DataFrame, pairs) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def superseded(df: DataFrame, kept: DataFrame, key: str, carry: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``df`` that are not their group's kept row; a group of n rows yields n - 1.

    ``carry`` maps kept-row columns to output names (e.g. the kept row's landing
    time) added to every superseded row.
    """
    carry = carry or {}
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_txl_n"))
    k = kept.select([F.col(c).alias(f"_kept_{c}") for c in cols])
    joined = counted.join(k, counted[key].eqNullSafe(k[f"_kept_{key}"]), "inner")
    is_kept = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_kept_{c}")) for c in cols])
    dropped = F.col("_txl_n") - is_kept.cast("int")
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), dropped)).alias("_txl_copy")
    return joined.where(dropped > 0).select(
        *cols, *[F.col(f"_kept_{src}").alias(dst) for src, dst in carry.items()], copies).drop("_txl_copy")
