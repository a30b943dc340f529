"""Compare a Spark result with the reference SQL run by DuckDB over the same inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from tastelake.operators.sql import load

INPUTS = ["businesses", "reviews", "reviewers", "tips", "checkins", "landed_files", "review_deliveries", "sentiment_words"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def duckdb_rows(root: str, name: str, columns: list[str]):
    con = duckdb.connect()
    for t in INPUTS:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(load(name))
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df, root: str, name: str):
    """(missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    cols = spark_df.columns
    a = Counter(spark_rows(spark_df))
    b = Counter(duckdb_rows(root, name, cols))
    return b - a, a - b
