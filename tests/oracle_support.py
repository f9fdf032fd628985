"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("listing_sh", "listing_sz", "bar_feed", "stock_history")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the landed tables as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6) -> str | None:
    """None when both lists hold the same rows (any order, floats within ``tol``).

    Otherwise a short description of the first difference.
    """
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_):
            return f"width {len(ra)} != {len(re_)}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)) and not isinstance(ve, bool):
                if abs(va - ve) > tol * max(1.0, abs(ve)):
                    return f"value {ra} != {re_}"
            elif isinstance(ve, float) and isinstance(va, int) and not isinstance(va, bool):
                if abs(va - ve) > tol * max(1.0, abs(ve)):
                    return f"value {ra} != {re_}"
            elif va != ve:
                return f"row {ra} != {re_}"
    return None
