"""Lookups that attach reference attributes without multiplying rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENT = 100  # most keys that can be split in a join


def attach(df: DataFrame, ref: DataFrame, key: str, columns, ref_key: str | None = None) -> DataFrame:
    """Left equi-join on exact ``key`` text; ``ref`` must hold one row per key.

    NULL keys never match.
    """
    ref_key = ref_key or key
    r = ref.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias("_txl_ref_key"), *columns)
    return df.join(r, df[key] == r["_txl_ref_key"], "left").drop("_txl_ref_key")


def existence_flag(df: DataFrame, ref: DataFrame, key: str, flag: str, ref_key: str | None = None) -> DataFrame:
    """``flag`` is true when ``key`` equals some non-NULL reference key, NULL otherwise.

    The reference keys are made distinct first so that a key listed several
    times never multiplies rows.
    """
    ref_key = ref_key or key
    ids = ref.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias("_txl_ref_key")).distinct()
    ids = ids.withColumn(flag, F.lit(True))
    return df.join(ids, df[key] == ids["_txl_ref_key"], "left").drop("_txl_ref_key")


def orphans(df: DataFrame, ref: DataFrame, key: str, ref_key: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``key`` matches no non-NULL reference key (anti join)."""
    ref_key = ref_key or key
    ids = ref.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias("_txl_ref_key")).distinct()
    return df.where(F.col(key).isNotNull()).join(ids, df[key] == ids["_txl_ref_key"], "left_anti")


def hot_keys(df: DataFrame, key: str, partitions: int) -> dict[str, int]:
    """Keys that would fill two shuffle partitions or more, with how many, from a sketch of frequent items.

    At most ``FREQUENT`` keys are returned, however large ``df`` is.
    """
    found = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{key}`, {FREQUENT})").alias("top")).first()
    return {t["item"]: -(-t["count"] * partitions // found["rows"]) for t in found["top"] or () if t["count"] * partitions >= 2 * found["rows"]}


def point_in_time(df: DataFrame, versions: DataFrame, key: str, version_key: str, at: str,
                  valid_from: str = "valid_from", valid_to: str = "valid_to", columns=()) -> DataFrame:
    """Left as-of join: versions with equal key and ``valid_from <= at < valid_to`` (open end allowed).

    Plans as an equi-join on the key with a range residual.  The rows of a hot
    key are dealt into parts that meet a copy of its few versions each, so that
    no task gets them all.  A row with no version gets NULL ``columns``.
    """
    parts = hot_keys(df, key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def number(column: Column) -> Column:
        """Into how many parts a key is dealt."""
        known = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[column] if parts else F.lit(None)
        return F.coalesce(known, F.lit(1)).cast("bigint")

    v = versions.select(F.col(version_key).alias("_txl_pit_key"), F.col(valid_from).alias("_txl_from"),
                        F.col(valid_to).alias("_txl_to"), *columns,
                        F.explode(F.sequence(F.lit(0).cast("bigint"), number(F.col(version_key)) - 1)).alias("_txl_pit_part"))
    left = df.withColumn("_txl_part", F.when(number(F.col(key)) > 1, F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), number(F.col(key)))).otherwise(0))
    cond = (
        (left[key] == v["_txl_pit_key"]) & (left["_txl_part"] == v["_txl_pit_part"])
        & (v["_txl_from"] <= left[at])
        & (v["_txl_to"].isNull() | (left[at] < v["_txl_to"]))
    )
    return left.join(v, cond, "left").drop("_txl_pit_key", "_txl_from", "_txl_to", "_txl_part", "_txl_pit_part")
