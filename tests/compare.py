"""Multiset comparison of a Spark result with a DuckDB result over the same feed tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

FEED_TABLES = ("drivers", "constructors", "circuits", "races", "results", "pit_stops", "lap_times", "qualifying")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(frame: pd.DataFrame, columns: list[str], dates: set[str] = frozenset()) -> Counter:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    out = Counter()
    for r in frame.itertuples(index=False, name=None):
        vals = []
        for c, v in zip(columns, r):
            v = _norm(v)
            if c in dates and v is not None:
                v = str(v)[:10]
            vals.append(v)
        out[tuple(vals)] += 1
    return out


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    columns = spark_df.columns
    dates = {c for c, t in spark_df.dtypes if t == "date"}
    got = rows(spark_df.toPandas(), columns, dates)
    want_frame = duckdb_frame(sql, data_dir)
    assert list(want_frame.columns) == columns, (list(want_frame.columns), columns)
    want = rows(want_frame, columns, dates)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
