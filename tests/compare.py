"""Multiset comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("review_lines", "ratings", "movies", "sms_lines", "airports", "routes", "trips",
          "zones", "socket_lines", "number_events", "topic_records", "purchases", "user_items")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    got_rows = spark_df.collect()
    cols, want_rows = duck(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        got = [tuple(_norm(v, digits) for v in r) for r in got_rows]
        want = [tuple(_norm(v, digits) for v in r) for r in want_rows]
    else:
        got, want = normalize(got_rows, digits), normalize(want_rows, digits)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only spark: {list(gs - ws)[:5]}; only duckdb: {list(ws - gs)[:5]}")
