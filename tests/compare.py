"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from topicpulse.sources.tables import SCHEMAS


def duck_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, tol=1e-6, limit=5):
    """Differences between two row lists (empty when they match)."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= limit:
                break
    return problems


def compare_job(spark, job, sql: str, tables_dir: str, tol=1e-6):
    df = job(spark, tables_dir)
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck_tables(tables_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert duck_cols == cols, f"columns differ: {cols} vs {duck_cols}"
    return diff_rows(spark_rows, duck_rows, tol)
