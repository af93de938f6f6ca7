"""Helpers that compare a Spark result with rows from DuckDB or from Python, order-free."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("trip_messages", "trip_archive", "offset_commits")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL with the stored tables registered as views; returns column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value, digits: int = 9):
    """A hashable, comparable form of a cell: floats rounded to relative precision, containers recursed."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(frame) -> tuple[list[str], list[tuple]]:
    """Collect a Spark DataFrame into column names and rows."""
    rows = frame.collect()
    return frame.columns, [tuple(r) for r in rows]


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> tuple[int, list, list]:
    """Multiset difference of two row lists after normalising cells."""
    a = Counter(tuple(normalize(v) for v in row) for row in left)
    b = Counter(tuple(normalize(v) for v in row) for row in right)
    only_left = list((a - b).elements())
    only_right = list((b - a).elements())
    return len(only_left) + len(only_right), only_left[:limit], only_right[:limit]
