"""Column expressions that turn scraped property-ad text into typed fields.

The ads are Hebrew with some English.  Every parser maps malformed text to
null instead of failing, so one bad ad never stops a job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import contains_any, first_match, remove_chars, to_int, trim_ws

# Floor words meaning floor 0: ground floor, basement.
ZERO_FLOOR_WORDS = ["קומת קרקע", "קומת מרתף"]

# Entrance-date words: immediate, not stated (both "not defined"), flexible.
ENTRANCE_IMMEDIATE = "מיידי"
NOT_STATED = "לא צויין"
ENTRANCE_FLEXIBLE = "גמיש"

# Price text meaning "build your home", which carries no price.
NO_PRICE_WORDS = ["בנה ביתך"]

# Amenity answers, tested as case-sensitive substrings, no-words first.
NO_WORDS = ["FALSE", "אין", "no", "False", "לא"]
YES_WORDS = ["יש", "yes", "TRUE", "True", "כן"]

# Characters stripped from street names and descriptions.
PUNCTUATION = ',"!?/״'

# Condition recodes: "new" counts as renovated, the flag text FALSE as not stated.
CONDITION_NEW = "חדש"
CONDITION_RENOVATED = "משופץ"
CONDITION_RECODE = {CONDITION_NEW: CONDITION_RENOVATED, "FALSE": NOT_STATED}

# The five condition levels and the names of their 0/1 columns.
CONDITION_LEVELS = {
    "cond_save": "שמור",
    "cond_renovation": "משופץ",
    "cond_not_mentioned": "לא צויין",
    "cond_old": "ישן",
    "cond_requires_renovation": "דרוש שיפוץ",
}

# Furniture text and its ordinal code: none, not stated, partial, full.
FURNITURE_CODES = {"אין": 0, "לא צויין": 1, "חלקי": 2, "מלא": 3}


def floor_number(floor_out_of: Column) -> Column:
    """Floor of the ad: 0 for ground or basement, else the first run of digits."""
    digits = F.regexp_extract_all(floor_out_of, F.lit("[0-9]+"), 0)
    return (
        F.when(floor_out_of.isNull(), F.lit(None))
        .when(floor_out_of.isin(ZERO_FLOOR_WORDS), F.lit(0))
        .otherwise(F.get(digits, 0).try_cast("int"))
        .cast("int")
    )


def total_floors(floor_out_of: Column) -> Column:
    """Floors in the building: the second run of digits, 0 with only one run."""
    digits = F.regexp_extract_all(floor_out_of, F.lit("[0-9]+"), 0)
    return (
        F.when(floor_out_of.isNull(), F.lit(None))
        .when(floor_out_of.isin(ZERO_FLOOR_WORDS), F.lit(0))
        .when(F.size(digits) >= 2, F.get(digits, 1).try_cast("int"))
        .when(F.size(digits) == 1, F.lit(0))
        .cast("int")
    )


def entrance_bucket(entrance_date: Column, as_of: _dt.date | str) -> Column:
    """not_defined / flexible / less_than_6 months / months_6_12 / above_year, else null."""
    as_of_date = F.lit(str(as_of)).cast("date")
    parts = F.regexp_extract_all(entrance_date, F.lit("[0-9]+"), 0)
    well_formed = entrance_date.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    iso = F.concat_ws(
        "-", F.get(parts, 2), F.lpad(F.get(parts, 1), 2, "0"), F.lpad(F.get(parts, 0), 2, "0")
    )
    date = F.when(well_formed, F.try_to_date(iso, "yyyy-MM-dd"))
    gap = F.datediff(date, as_of_date)
    return (
        F.when(
            entrance_date.isNull() | entrance_date.isin(ENTRANCE_IMMEDIATE, NOT_STATED),
            F.lit("not_defined"),
        )
        .when(entrance_date.contains(ENTRANCE_FLEXIBLE), F.lit("flexible"))
        .when(date.isNull(), F.lit(None))
        .when(gap <= 182, F.lit("less_than_6 months"))
        .when(gap >= 365, F.lit("above_year"))
        .otherwise(F.lit("months_6_12"))
    )


def street_name(street: Column) -> Column:
    """Text before the first digit or comma, punctuation removed, trimmed."""
    head = F.regexp_extract(street, r"^([^0-9,]*)", 1)
    return F.when(street.isNotNull(), trim_ws(remove_chars(head, PUNCTUATION)))


def district(city_area: Column) -> Column:
    """Text after the first comma, or the whole text when there is none."""
    return F.regexp_replace(city_area, r"^[^,]*,", "")


def price_value(price: Column) -> Column:
    """All digits of the price text as an integer; 'build your home' and digit-less text are null."""
    digits = F.regexp_replace(price, "[^0-9]", "")
    return F.when(~price.isin(NO_PRICE_WORDS), F.when(digits != "", digits.try_cast("long")))


def room_count(room_number: Column) -> Column:
    """First run of digits and dots as a number."""
    return first_match(room_number, r"[0-9.]+").try_cast("double")


def area_value(area: Column) -> Column:
    """Leftmost 'digits, any character, digit' as a number, else all digits as a number."""
    head = first_match(area, r"[0-9]+.[0-9]").try_cast("double")
    digits = F.regexp_replace(area, "[^0-9]", "")
    return F.coalesce(head, F.when(digits != "", digits.try_cast("double")))


def image_count(num_of_images: Column) -> Column:
    t = trim_ws(num_of_images)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def amenity_flag(text: Column) -> Column:
    """0 when any no-word occurs, else 1 when any yes-word occurs, else null."""
    return (
        F.when(contains_any(text, NO_WORDS), F.lit(0))
        .when(contains_any(text, YES_WORDS), F.lit(1))
        .cast("int")
    )


def recode_condition(condition: Column) -> Column:
    expr = condition
    for src, dst in CONDITION_RECODE.items():
        expr = F.when(condition == src, F.lit(dst)).otherwise(expr)
    return expr


def clean_description(description: Column) -> Column:
    return remove_chars(description, PUNCTUATION)


def condition_columns(condition: Column) -> list[Column]:
    """Five 0/1 columns, all null for a null condition."""
    return [
        F.when(condition.isNotNull(), (condition == level).cast("int")).alias(name)
        for name, level in CONDITION_LEVELS.items()
    ]


def furniture_code(furniture: Column) -> Column:
    mapping = F.create_map(*[x for k, v in FURNITURE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, furniture).cast("int")


def request_int(c: Column) -> Column:
    """Posted integer text, trimmed; anything else null."""
    return to_int(trim_ws(c))
