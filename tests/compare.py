"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((v is None, "num", float(v)))
        else:
            out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], rel: float = 1e-9):
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            numeric = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (va, ve) if v is not None)
            if numeric and (isinstance(va, float) or isinstance(ve, float)):
                if va is None or ve is None:
                    assert va is None and ve is None, f"{col}: {va} vs {ve} in {ra} / {re_}"
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"{col}: {va} vs {ve} in {ra} / {re_}"
            else:
                assert va == ve, f"{col}: {va!r} vs {ve!r} in {ra} / {re_}"
