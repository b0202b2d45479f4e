"""Generic text column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as plain text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  Spark's cast alone would
# also accept words such as 'NaN' or suffixes such as '1d'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trim_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def remove_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character of ``chars``."""
    return F.translate(c, chars, "")


def to_double(c: Column) -> Column:
    """Numeric text to DOUBLE; anything else (null included) to null."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def to_long(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def first_match(c: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern``, or null when there is none."""
    return F.regexp_substr(c, F.lit(pattern))


def contains_any(c: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond
