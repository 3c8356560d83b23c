"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["zone_manifest", "api_responses", "power_topic", "live_readings", "warehouse_readings"]


def duck(tables_dir: str, sql: str):
    """(column names, rows) of a DuckDB query over the tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(rows) -> list:
    return sorted((tuple(_norm(x) for x in rec) for rec in rows), key=repr)


def spark_rows(df) -> tuple[list, list]:
    cols = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, sorted(rows, key=repr)


def assert_same(spark_df, duck_result, rel=1e-9):
    cols, srows = spark_rows(spark_df)
    duck_cols, duck_rows = duck_result
    assert list(duck_cols) == cols, (list(duck_cols), cols)
    drows = rows_of(duck_rows)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if (isinstance(x, float) or isinstance(y, float)) and not isinstance(x, bool):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
