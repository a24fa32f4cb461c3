"""Helpers for comparing job results with reference results."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "vehicle_data",
    "gps_data",
    "traffic_data",
    "weather_data",
    "emergency_data",
    "feed_messages",
    "observations",
]


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the tables of ``tables_dir`` as views, in UTC."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in row) for row in df.collect()]


def rows_of_duck(rel, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multiset equality after normalisation; shows a few differences."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    if a == e:
        return
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:5]
    missing = list((ce - ca).elements())[:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected\n  unexpected: {extra}\n  missing: {missing}"
    )
