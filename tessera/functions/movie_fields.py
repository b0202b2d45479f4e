"""Column expressions and the one Python helper for movie records."""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAILS_STRUCT = T.StructType(
    [
        T.StructField("series", T.IntegerType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("cast_size", T.IntegerType()),
        T.StructField("director", T.StringType()),
        T.StructField("storyline", T.StringType()),
    ]
)

_INT32 = (-(2**31), 2**31 - 1)


def _opt_int(v):
    if v is None:
        return True, None
    if isinstance(v, int) and not isinstance(v, bool) and _INT32[0] <= v <= _INT32[1]:
        return True, v
    return False, None


def parse_details_text(text: str | None):
    """Read a stored details list ``[series, [languages], cast size, director, storyline]``.

    The text is a Python literal, so it is read with ``ast.literal_eval`` (which
    evaluates literals only, never code).  Anything that is not such a
    five-item list gives None.
    """
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list) or len(value) != 5:
        return None
    series, languages, cast_size, director, storyline = value
    ok_s, series = _opt_int(series)
    ok_c, cast_size = _opt_int(cast_size)
    if not (ok_s and ok_c):
        return None
    if languages is not None:
        if not isinstance(languages, list) or not all(isinstance(x, str) for x in languages):
            return None
    if director is not None and not isinstance(director, str):
        return None
    if storyline is not None and not isinstance(storyline, str):
        return None
    return series, languages, cast_size, director, storyline


def _unpack_batch(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched parse of the details text into a struct (all fields null when malformed)."""
    rows = [parse_details_text(t) for t in texts]
    empty = (None, None, None, None, None)
    cols = list(zip(*[r if r is not None else empty for r in rows])) or [[]] * 5
    return pd.DataFrame(
        {
            "series": pd.array(cols[0], dtype="Int32"),
            "languages": pd.Series(cols[1], dtype=object),
            "cast_size": pd.array(cols[2], dtype="Int32"),
            "director": pd.Series(cols[3], dtype=object),
            "storyline": pd.Series(cols[4], dtype=object),
        }
    )


def split_members(text: Column, sep: str = ", ") -> Column:
    """Members of a delimited text, each trimmed, empty members dropped."""
    parts = F.split(text, sep, -1)
    trimmed = F.transform(parts, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda x: x != "")


def unpack_details(details: Column) -> Column:
    """Struct of the five details fields parsed from their stored text."""
    from pyspark.sql import SparkSession

    from tessera.runtime import ship_package

    ship_package(SparkSession.getActiveSession())
    return F.pandas_udf(_unpack_batch, DETAILS_STRUCT)(details)
