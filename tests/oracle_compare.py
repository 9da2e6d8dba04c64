"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["sales_reps", "shops", "products", "holidays", "order_headers", "order_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def compare(spark_rows, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists (empty when they match)."""
    a = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    if not ordered:
        key = lambda r: tuple((k, str(v)) for k, v in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    diffs = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            diffs.append(f"{x} != {y}")
            if len(diffs) > 5:
                break
    return diffs
