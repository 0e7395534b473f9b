"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("gps_rows", "sheet_rows", "uploads", "metric_catalog", "param_sets", "exclusions")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "is_finite") and hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, repr(v))
        for v in row
    )


def _key_first(row, float_cols):
    keys = tuple(v for i, v in enumerate(row) if i not in float_cols)
    return _sort_key(keys) + _sort_key(row)


def compare_rows(spark_rows, duck_rows, rel=1e-7, abs_tol=1e-6):
    """Assert two row lists are equal as multisets, floats within tolerance."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not a:
        return
    width = len(a[0])
    float_cols = {
        i for i in range(width)
        if any(isinstance(r[i], float) for r in a) or any(isinstance(r[i], float) for r in b)
    }
    a.sort(key=lambda r: _key_first(r, float_cols))
    b.sort(key=lambda r: _key_first(r, float_cols))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_job(spark, job, sql: str, base_dir: str):
    df = job(spark, base_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(base_dir)
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [n.lower() for n in df.columns], (names, df.columns)
    compare_rows(spark_rows, rel.fetchall())
