"""Comparing a Spark result with DuckDB's answer to the stated SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ["transaction_messages", "account_dimension", "customer_dimension",
          "branch_dimension", "channel_dimension", "consumer_progress",
          "account_opening_balance"]


def duck(folder: str, sql: str):
    """Rows of ``sql`` over the tables of ``folder``; times as epoch micros, dates as day numbers."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    exprs = []
    for c, ty in zip(cols, rel.types):
        name = str(ty).upper()
        q = '"' + c + '"'
        if name.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif name == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q").fetchall()
    return cols, rows


def spark_rows(df):
    """Collected rows with times as epoch micros and dates as day numbers."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.unix_date(F.col(f"`{f.name}`")).cast("long").alias(f.name))
        else:
            exprs.append(F.col(f"`{f.name}`"))
    return df.select(*exprs).collect()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, dt.date):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def close(a, b, rtol=1e-9, atol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= max(atol, rtol * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rtol=1e-9, atol=1e-6):
    cols, drows = duck(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    srows = [tuple(_norm(v) for v in r) for r in spark_rows(spark_df)]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for s, d in zip(srows, drows):
        assert all(close(a, b, rtol, atol) for a, b in zip(s, d)), (s, d)
