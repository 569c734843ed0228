"""Comparison helpers: run reference SQL in DuckDB and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["news_requests", "request_page_sizes", "http_answers", "response_pages", "staged_articles", "article_warehouse"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    return v


def bag(pdf: pd.DataFrame, columns) -> Counter:
    pdf = pdf[list(columns)]
    return Counter(tuple(canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    columns = columns or list(spark_df.columns)
    assert list(expected.columns)[: len(columns)] == list(columns) or set(columns) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {columns}"
    )
    got = bag(spark_df.toPandas(), columns)
    want = bag(expected, columns)
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
