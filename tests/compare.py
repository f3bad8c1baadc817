"""Comparing a Spark result with an expected table, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "feed_frames trade_messages trade_store person_messages person_store symbol_subscriptions ingest_offsets"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None if False else float("nan")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").value // 1000
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rtol * max(abs(a), abs(b), 1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rtol: float = 1e-6, columns=None) -> None:
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"width differs at row {i}: {x} vs {y}"
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert _close(u, v, rtol), f"row {i} column {name}: {u!r} != expected {v!r}\n  actual {x}\n  expected {y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
