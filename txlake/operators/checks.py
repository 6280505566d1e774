"""Integrity assertions: each returns its violations; no row means the assertion passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlake.session import materialize, scratch_dir

RUN = 1 << 15


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows, with their row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .where(F.col("n") > 1).withColumnRenamed(column, "dup_value"))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Rows per (column, value as text) over several columns in one pass; NULL is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return (df.select(F.explode(pairs).alias("_txl_pair")).groupBy("_txl_pair.column", "_txl_pair.value")
            .agg(F.count(F.lit(1)).alias("n")))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def _number(df: DataFrame, column: str) -> Column | None:
    """A key column as a whole number; None for types that have no such form."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.DateType):
        return F.unix_date(df[column]).cast("bigint")
    return df[column].cast("bigint") if isinstance(kind, T.IntegralType) else None


def key_runs(parent: DataFrame, field: str) -> DataFrame:
    """Stretches of ``RUN`` possible keys in which the keys of ``parent`` have no gap, with their first and last key.

    Gapless surrogate keys need one row for each ``RUN`` of them.  The runs are
    written, so that Spark knows their size when it plans a join with them.
    """
    number = _number(parent, field)
    runs = (parent.where(number.isNotNull()).groupBy(F.floor(number / RUN).cast("bigint").alias("_txl_run"))
            .agg(F.min(number).alias("_txl_first"), F.max(number).alias("_txl_last"), F.count_distinct(number).alias("_txl_n"))
            .where("_txl_last - _txl_first + 1 = _txl_n").drop("_txl_n"))
    return materialize(runs, scratch_dir(parent.sparkSession, "key-runs"))


def in_runs(number: Column, runs: DataFrame) -> Column:
    """Join condition: the key lies in a run without gaps, so it exists."""
    return (F.floor(number / RUN).cast("bigint") == runs["_txl_run"]) & number.between(runs["_txl_first"], runs["_txl_last"])


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str,
                            where: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (after an optional filter on the child).

    Rows whose key lies in a gapless run of parent keys are passed at once; only
    the others are compared with the keys themselves, so no child row is
    shuffled while all gapless keys exist.
    """
    c = child.where(F.col(column).isNotNull())
    if where:
        c = c.where(F.expr(where))
    if _number(child, column) is not None and _number(parent, field) is not None:
        runs = key_runs(parent, field)
        c = c.join(runs, in_runs(_number(c, column), runs), "left_anti")
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_txl_parent")).distinct()
    return c.join(keys, c[column] == keys["_txl_parent"], "left_anti")


def unknown_keys(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``column``, ``value`` as text and ``n`` rows for every non-NULL key of ``child`` that its parent lacks.

    ``parents`` gives the parent and its field for each key column.  All columns
    are checked in one pass over ``child``, as in :func:`relationship_violations`.
    """
    missing = []
    for n, (column, (parent, field)) in enumerate(parents.items()):
        runs = key_runs(parent, field)
        child = child.join(runs, in_runs(_number(child, column), runs), "left").withColumn(f"_txl_known{n}", F.col("_txl_run").isNotNull())
        child = child.drop("_txl_run", "_txl_first", "_txl_last")
        missing.append(F.when(F.col(column).isNotNull() & ~F.col(f"_txl_known{n}"),
                              F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"))))
    doubtful = child.select(F.inline(F.array_compact(F.array(*missing)))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionByName, [parent.select(F.lit(column).alias("column"), F.col(field).cast("string").alias("value"))
                                           for column, (parent, field) in parents.items()])
    return doubtful.join(known, ["column", "value"], "left_anti")


def composite_key_violations(df: DataFrame, columns) -> DataFrame:
    """Combinations of ``columns`` (NULLs group together) occurring more than once."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)


def summary(name: str, violations: DataFrame) -> DataFrame:
    """One row: failures (violation rows or groups), and whether to warn and to fail the run."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("assertion"), "failures",
        (F.col("failures") > 0).alias("should_warn"), (F.col("failures") > 0).alias("should_error"))
