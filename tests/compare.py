"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["intake_lines", "screening_sites", "model_runs", "predictions", "attributions", "dq_checks", "model_slots",
          "run_records", "record_losses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def diff(spark_rows, sql_rows, digits: int = 6):
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 10 ** (-digits + 1):
                    continue
                if u != v:
                    return f"first difference: spark {x} vs sql {y}"
    return None
