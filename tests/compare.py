"""Row comparison helpers: multisets of rows with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, tables_dir: str, tables) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, label=""):
    a, e = as_multiset(actual), as_multiset(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )
