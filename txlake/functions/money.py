"""Sums of money without binary rounding noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlake.functions.text import as_column

LARGEST = 1e15  # doubles from here on cannot hold hundredths


def exact(amount) -> Column:
    """A double as a decimal with nine places; NULL from 1e15 on, where :func:`beyond` takes over."""
    a = as_column(amount)
    return F.when(F.abs(a) < LARGEST, a.try_cast("decimal(25,9)"))


def beyond(amount) -> Column:
    """Amounts too large for :func:`exact`, as they are; else NULL."""
    a = as_column(amount)
    return F.when(F.abs(a) >= LARGEST, a)


def together(exact_sum: Column, beyond_sum: Column) -> Column:
    """One double from the sums of both parts; 0 if there was nothing to add."""
    return F.coalesce(exact_sum.cast("double"), F.lit(0.0)) + F.coalesce(beyond_sum, F.lit(0.0))


def total(amount) -> Column:
    """Aggregate: the sum of a double column; NULL adds nothing and an empty sum is 0."""
    return together(F.sum(exact(amount)), F.sum(beyond(amount)))
