"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "train_sessions",
    "test_sessions",
    "content_metadata",
    "term_search_log",
    "user_term_log",
    "content_prices",
    "user_metadata",
    "content_search_log",
    "content_sitewide_log",
    "content_term_log",
    "user_search_log",
    "user_sitewide_log",
    "user_content_search_log",
    "user_content_sitewide_log",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, label=""):
    assert list(spark_cols) == list(duck_cols), f"{label}: columns differ"
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{label}: {len(bad)} rows differ, first {bad[:3]}"
