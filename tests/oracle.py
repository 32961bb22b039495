"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("holdings", "locations", "geocode_replies", "summary_replies", "documents")


def tables_dir(scale: str) -> str:
    """The folder of one scale (``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _sort_key(row: tuple) -> tuple:
    key = []
    for value in row:
        if value is None:
            key.append((0, ""))
        elif isinstance(value, float):
            key.append((1, "nan" if math.isnan(value) else f"{value:.9g}"))
        else:
            key.append((2, repr(value)))
    return tuple(key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def differences(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Row-by-row differences after sorting both sides the same way; empty when equal."""
    if len(spark_rows) != len(sql_rows):
        return [f"row count {len(spark_rows)} != {len(sql_rows)}"]
    left = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(r) for r in sql_rows), key=_sort_key)
    found = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            found.append(f"{a} != {b}")
            if len(found) >= limit:
                break
    return found
