"""Small text helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlake.model import NA_TOKENS


def as_column(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_column(col), r"^\s+|\s+$", "")


def na_to_null(col, tokens=NA_TOKENS) -> Column:
    """NULL for a value exactly equal (case-sensitive, untrimmed) to an NA token."""
    c = as_column(col)
    return F.when(~c.isin(*tokens), c)


def join_reasons(col, sep: str = ",") -> Column:
    return F.array_join(as_column(col), sep)


def pct(part, whole, digits: int = 2) -> Column:
    """100 * part / whole rounded half-even; NULL when whole is 0 or NULL."""
    return F.bround(F.try_divide(as_column(part).cast("double") * F.lit(100.0), as_column(whole).cast("double")), digits)
