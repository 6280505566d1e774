"""Lenient casts from delivered text to typed values.

Each function returns a Column that is NULL, never an error, for text that does
not match the accepted form.  The forms are checked with a regular expression
first, because Spark's own cast accepts looser text ('1d', '1990', '1990-05-12
junk') that the lake must treat as unparseable.  White space around a value is
allowed for by the expression and dropped by the cast, so values are not copied first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlake.functions.text import as_column, strip_ws

END = r"\z"
# Optional sign, digits, an optional '.' followed by digits, an optional exponent.
NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Calendar date, optionally followed by a time of day and an offset.
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
STRICT_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Instant: 'YYYY-MM-DD[ |T]HH:MM:SS[.fraction][Z|+HH:MM]'.
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def _spaced(pattern: str) -> str:
    """``pattern``, which is anchored at both ends, with white space allowed around the value."""
    return rf"^\s*{pattern.removeprefix('^').removesuffix(END)}\s*{END}"


def to_double(col) -> Column:
    """Text to double; NULL unless it is a plain decimal number within a double's range."""
    s = as_column(col)
    number = s.try_cast("double")
    return F.when(s.rlike(_spaced(NUMBER_RE)) & (F.abs(number) < float("inf")), number)


def to_timestamp_utc(col) -> Column:
    """Text to an instant, read in UTC when it carries no offset (session is UTC)."""
    s = as_column(col)
    return F.when(s.rlike(_spaced(TIMESTAMP_RE)), s.try_cast("timestamp"))


def to_date_strict(col) -> Column:
    """'YYYY-MM-DD' text to a date; anything else, or an impossible day, is NULL."""
    s = as_column(col)
    return F.when(s.rlike(_spaced(STRICT_DATE_RE)), s.try_cast("date"))


def to_date_lenient(col) -> Column:
    """A real calendar date 'YYYY-MM-DD', optionally followed by a time of day."""
    s = strip_ws(as_column(col))
    return F.when(s.rlike(DATE_RE), F.substring(s, 1, 10).try_cast("date"))


def cast_columns(df, casts: dict):
    """Apply ``{column: cast function}`` in one projection, keeping column order."""
    return df.withColumns({name: fn(F.col(name)) for name, fn in casts.items()})


def instant_text(ts: dt.datetime) -> str:
    """ISO-8601 UTC text for a landing time: seconds, a fraction only when non-zero, '+00:00'."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc).isoformat()


def instant_text_col(col) -> Column:
    """Column version of :func:`instant_text` for a timestamp column."""
    c = as_column(col)
    micros = F.unix_micros(c) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))
