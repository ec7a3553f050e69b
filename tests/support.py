"""Helpers for comparing a job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["accounts", "parties", "party_address", "landing_lines", "feed_manifests", "published_messages"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of a value from either engine (UTC-naive instants, rounded floats)."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(root: str, sql: str):
    return duck(root).sql(sql).fetchall()


def assert_same(spark_rows, expected_rows, show: int = 5) -> None:
    got, want = multiset(spark_rows), multiset(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:show]
        missing = list((want - got).elements())[:show]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
