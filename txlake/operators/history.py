"""Type-2 slowly changing history: versions valid over ``[valid_from, valid_to)``.

A NULL ``valid_to`` marks the open (current) version.  A merge compares each
source row with its key's open version on the tracked columns (NULL equals
NULL) and keeps, closes or opens versions in one pass.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def scd_id(key: Column, valid_from: Column) -> Column:
    """32 lower-case hex characters identifying a (key, valid_from) version."""
    return F.md5(F.concat_ws("|", F.coalesce(key, F.lit("")), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def _ts(run_ts: dt.datetime):
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts.astimezone(dt.timezone.utc)).cast("timestamp")


def initial(source: DataFrame, key: str, columns, run_ts: dt.datetime) -> DataFrame:
    """First snapshot: one open version per source row, valid from ``run_ts``."""
    t = _ts(run_ts)
    v = source.select(*columns).withColumns({"updated_at": t, "valid_from": t, "valid_to": F.lit(None).cast("timestamp")})
    return v.withColumn("scd_id", scd_id(F.col(key), F.col("valid_from"))).select(*columns, *VERSION_COLUMNS)


def merge(history: DataFrame, source: DataFrame, key: str, columns, tracked, run_ts: dt.datetime) -> DataFrame:
    """Apply one source extract at ``run_ts`` and return the whole new history.

    Changed keys get their open version closed at ``run_ts`` and a new open
    version; new keys get a first version; unchanged and absent keys keep
    their open version.  ``source`` must hold one row per key.

    The versions of a key are gathered before the join, so a history that is
    stored in buckets of ``key`` is neither shuffled nor read twice.
    """
    t, fields = _ts(run_ts), [*columns, *VERSION_COLUMNS]
    new = source.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))

    def applied(history: DataFrame, new: DataFrame, same) -> DataFrame:
        versions = history.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias("_versions"))
        joined = versions.join(new, same(versions[key], new["_key"]), "full_outer").select(
            F.coalesce("_versions", F.array().cast(versions.schema["_versions"].dataType)).alias("_versions"), "_new")
        current = F.filter("_versions", lambda v: v["valid_to"].isNull())
        differs = reduce(lambda a, b: a | b, [~F.get(current, F.lit(0))[c].eqNullSafe(F.col("_new")[c]) for c in tracked])
        opens = F.col("_new").isNotNull() & ((F.size(current) == 0) | differs)
        kept = F.transform("_versions", lambda v: F.when(opens & v["valid_to"].isNull(), v.withField("valid_to", t)).otherwise(v))
        opened = F.struct(*(F.col("_new")[c].alias(c) for c in columns), scd_id(F.col("_new")[key], t).alias("scd_id"),
                          t.alias("updated_at"), t.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
        added = F.when(opens, F.array(opened)).otherwise(F.array().cast(versions.schema["_versions"].dataType))
        return joined.select(F.inline(F.concat(kept, added)))

    # A NULL key equals itself only in a null-safe join, which no buckets fit; there is one such key at most.
    missing = F.col(key).isNull()
    return applied(history.where(~missing), new.where("_key is not null"), lambda a, b: a == b).unionByName(
        applied(history.where(missing), new.where("_key is null"), lambda a, b: a.eqNullSafe(b)))
