"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("books_raw", "books_delivery", "users_raw", "ratings_raw", "yellow_trips")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sql_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    result = con.execute(query)
    names = [d[0] for d in result.description]
    return names, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def assert_same_rows(df, tables_dir: str, query: str) -> None:
    names, expected = sql_rows(tables_dir, query)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    got = rows_of(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def assert_sorted_desc(df, col: str) -> None:
    values = [row[col] for row in df.collect()]
    assert values == sorted(values, reverse=True)
