"""Phone-number (MSISDN) normalisation, validation and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlake.functions.text import as_column, strip_ws

E164_RE = r"^\+[0-9]{10,15}\z"


def normalize_msisdn(col) -> Column:
    """International '+digits' form.

    All white space is removed; a leading '00' becomes '+' followed by the next
    20 characters; a value without '+' gets one.  NULL stays NULL and a value of
    only white space becomes '+'.  Normalising twice changes nothing.
    """
    raw = as_column(col)
    s = F.regexp_replace(raw, r"\s", "")
    return (
        F.when(raw.isNull() | raw.rlike(r"^\+\S*\z"), raw)  # most numbers are in this form already
        .when(s.startswith("00"), F.concat(F.lit("+"), F.substring(s, 3, 20)))
        .when(s.startswith("+"), s)
        .otherwise(F.concat(F.lit("+"), s))
    )


def is_valid_msisdn(col) -> Column:
    """True for '+' and 10 to 15 ASCII digits, false otherwise, NULL for NULL."""
    return as_column(col).rlike(E164_RE)


# Formatting classes reported by the phone profile, in the order they are tested.
MSISDN_CLASSES = ("NULL", "E164_VALID", "PREFIX_00", "CONTAINS_SPACE", "MISSING_PLUS", "OTHER_INVALID")


def classify_msisdn(col) -> Column:
    """Label a raw phone value by its first formatting problem, after trimming."""
    s = strip_ws(as_column(col))
    return (
        F.when(s.isNull(), F.lit("NULL"))
        .when(s.rlike(E164_RE), F.lit("E164_VALID"))
        .when(s.startswith("00"), F.lit("PREFIX_00"))
        .when(s.contains(" "), F.lit("CONTAINS_SPACE"))
        .when(s.rlike(r"^[0-9]+\z"), F.lit("MISSING_PLUS"))
        .otherwise(F.lit("OTHER_INVALID"))
    )
