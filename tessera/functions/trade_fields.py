"""Column expressions for monthly trade report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names (lower case) and their numbers.  Some report files spell
# September without its final letter, so that spelling is accepted as well.
MONTH_NUMBERS = {
    "january": 1,
    "february": 2,
    "march": 3,
    "april": 4,
    "may": 5,
    "june": 6,
    "july": 7,
    "august": 8,
    "september": 9,
    "septembe": 9,
    "october": 10,
    "november": 11,
    "december": 12,
}

# Label of the annual total line in a report.
TOTAL_LABEL = "Jan. - Dec."

# Season of each month number: Mar-May spring, Jun-Aug summer, Sep-Nov autumn, Dec-Feb winter.
SEASONS = {
    "spring": [3, 4, 5],
    "summer": [6, 7, 8],
    "autumn": [9, 10, 11],
    "winter": [12, 1, 2],
}


def trimmed(c: Column) -> Column:
    """Text with white space removed at both ends (tabs and line breaks included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def heading_year(period: Column) -> Column:
    """The year of a year-heading line (all ASCII digits once trimmed), else null."""
    t = trimmed(period)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def month_number(period: Column) -> Column:
    """1..12 for a month-name line, compared without case and trimmed; else null."""
    mapping = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.lower(trimmed(period)))


def is_total_line(period: Column) -> Column:
    return F.coalesce(trimmed(period) == F.lit(TOTAL_LABEL), F.lit(False))


def season_label(month: Column) -> Column:
    expr = None
    for label, months in SEASONS.items():
        expr = (F.when if expr is None else expr.when)(month.isin(months), F.lit(label))
    return expr
