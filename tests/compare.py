"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["trips", "landed_files", "arrival_events", "raw_lines", "stations", "daily_metrics"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted(tuple(_norm(v) for v in r) for r in spark_rows)
    right = sorted(tuple(_norm(v) for v in r) for r in duck_rows)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i}: {a} != {b}"
    return True, ""
