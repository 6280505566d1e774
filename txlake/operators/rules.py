"""Rule flagging and the silver / quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.model import REASONS_COLUMN


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """Ordered codes of the rules whose predicate is true; a NULL predicate adds nothing."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(code)) for code, pred in rules]))


def flag(df: DataFrame, rules: list[tuple[str, Column]], column: str = REASONS_COLUMN) -> DataFrame:
    return df.withColumn(column, reasons(rules))


def accepted(flagged: DataFrame, column: str = REASONS_COLUMN) -> DataFrame:
    return flagged.where(F.size(column) == 0)


def rejected(flagged: DataFrame, column: str = REASONS_COLUMN) -> DataFrame:
    return flagged.where(F.size(column) > 0)


def split(flagged: DataFrame, silver_drop=(), column: str = REASONS_COLUMN) -> tuple[DataFrame, DataFrame]:
    """(silver, quarantine): rows without reasons, minus ``silver_drop`` and the reasons; rows with reasons."""
    silver = accepted(flagged, column).drop(column, *silver_drop)
    return silver, rejected(flagged, column)


def target_of(column: str = REASONS_COLUMN) -> Column:
    return F.when(F.size(column) == 0, F.lit("silver")).otherwise(F.lit("quarantine"))
