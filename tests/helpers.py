"""Row comparison helpers for tests."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["tick_lines", "loans", "cards", "bank_txns", "incident_lines", "posts", "bib_records",
          "payment_msgs", "telemetry_frames", "minute_bars", "product_feed", "log_lines"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def _same(x, y):
    if x is None or y is None:
        return x is None and y is None
    numeric = (float, decimal.Decimal, int)
    if isinstance(x, numeric) and isinstance(y, numeric) and not isinstance(x, bool):
        fx, fy = float(x), float(y)
        return abs(fx - fy) <= 1e-6 * max(1.0, abs(fx), abs(fy))
    return x == y


def assert_same_rows(actual, expected):
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
