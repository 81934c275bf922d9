"""Comparing Spark results with DuckDB results as multisets of plain values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from stockline.spec import TABLES


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _plain(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_plain(x) for x in r) for r in df.collect()]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def rows_of_duck(con, sql: str):
    cur = con.execute(sql)
    return [tuple(_plain(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_multiset(a, b) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def describe_difference(a, b, limit=5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark rows {len(a)}, sql rows {len(b)}; only spark {only_a}; only sql {only_b}"
