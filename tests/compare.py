"""Row-set comparison of a Spark result with a DuckDB query of the same rules."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("dose_reports", "facilities", "facility_targets", "weather_readings", "storm_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row, key_idx):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, str(v))

    idx = key_idx if key_idx is not None else range(len(row))
    return tuple(k(row[i]) for i in idx)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, con, sql: str, keys=None, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """The Spark result and the SQL result hold the same rows (columns by position)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rel_sql = con.sql(sql)
    want = [tuple(_norm(v) for v in r) for r in rel_sql.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    cols = spark_df.columns
    assert len(cols) == len(rel_sql.columns), f"columns differ: {cols} vs {rel_sql.columns}"
    key_idx = [cols.index(k) for k in keys] if keys else None
    got.sort(key=lambda r: _sort_key(r, key_idx))
    want.sort(key=lambda r: _sort_key(r, key_idx))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
