"""Helpers to compare Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

from tests.conftest import DATA_ROOT

TABLES = ("weather_obs", "station_text", "daily_text", "area_lines", "obs_files")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row):
    return tuple(repr(round(x, 3)) if isinstance(x, float) else repr(x) for x in row)


def normalise(rows, ordered: bool = False):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False):
    a = normalise(actual, ordered)
    e = normalise(expected, ordered)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  spark  {x}\n  duckdb {y}"
