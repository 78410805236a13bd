"""The small relational helpers: renaming, derived columns, filters, element access,
conditional values, limits and sorts."""

from __future__ import annotations

import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql import functions as F

from scrubjay.functions.dates import extract_month, extract_year
from scrubjay.functions.strings import array_size, replace_regex, split_string, trim_spaces, upper_case
from scrubjay.operators.relational import (
    array_get,
    array_item,
    case_when,
    derive_columns,
    drop_columns,
    filter_above,
    filter_null,
    limit_rows,
    matches_regex,
    rename_columns,
    select_columns,
    sort_descending,
    top_rows,
)


@pytest.fixture()
def frame(spark):
    rows = [(1, "a,b,", 12.5, "2023-12-31 23:59:59"), (2, None, 10.0, "2024-01-01 00:00:00"),
            (3, "x", None, None), (4, "  y\t", 30.0, "2024-02-29 12:00:00")]
    return spark.createDataFrame(rows, "id int, s string, fare double, ts string").withColumn(
        "ts", F.to_timestamp_ntz("ts"))


def test_rename_ignores_absent_names_and_keeps_order(frame):
    renamed = rename_columns(frame, {"s": "text", "missing": "nothing", "FARE": "fare_amount"})
    assert renamed.columns == ["id", "text", "fare_amount", "ts"]


def test_derive_drop_select(frame):
    derived = derive_columns(frame, {"id": F.col("id") * 10, "year": extract_year(F.col("ts"))})
    assert derived.columns == ["id", "s", "fare", "ts", "year"]
    assert [r.id for r in derived.orderBy("id").collect()] == [10, 20, 30, 40]
    assert drop_columns(derived, "s", F.col("fare")).columns == ["id", "ts", "year"]
    assert select_columns(derived, "year", "id").columns == ["year", "id"]


def test_filters(frame):
    assert sorted(r.id for r in filter_above(frame, "fare", 10).collect()) == [1, 4]
    assert [r.id for r in filter_null(frame, "s").collect()] == [2]
    flags = {r.id: r.m for r in frame.select("id", matches_regex("s", r"^[a-z],").alias("m")).collect()}
    assert flags == {1: True, 2: None, 3: False, 4: False}


def test_dates_and_strings(frame):
    rows = {r.id: r for r in frame.select(
        "id", extract_year(F.col("ts")).alias("y"), extract_month(F.col("ts")).alias("m"),
        array_size(split_string(F.col("s"), ",")).alias("n"), trim_spaces(F.col("s")).alias("t"),
        upper_case(replace_regex(F.col("s"), "[,]", ";")).alias("u")).collect()}
    assert (rows[1].y, rows[1].m, rows[2].y, rows[2].m, rows[3].y) == (2023, 12, 2024, 1, None)
    assert (rows[1].n, rows[2].n, rows[3].n) == (3, None, 1)
    assert rows[4].t == "y\t" and rows[1].u == "A;B;"


def test_element_access_and_conditions(spark, frame):
    parts = frame.select("id", split_string(F.col("s"), ",").alias("p"))
    got = {r.id: (r.first, r.fourth) for r in parts.select(
        "id", array_get("p", 0).alias("first"), array_get("p", 3).alias("fourth")).collect()}
    assert got[1] == ("a", None) and got[2] == (None, None)
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(ArrayIndexOutOfBoundsException):
            parts.filter("id = 1").select(array_item("p", 5)).collect()
    picked = {r.id: r.v for r in frame.select(
        "id", case_when(F.col("fare") > 11, F.col("s"), "low").alias("v")).collect()}
    assert picked == {1: "a,b,", 2: "low", 3: "low", 4: "  y\t"}


def test_limits_and_sorts(frame):
    assert limit_rows(frame, 2).count() == 2
    assert [r.id for r in limit_rows(frame, 2, [F.col("id").desc()]).collect()] == [4, 3]
    assert [r.id for r in top_rows(frame, "fare", 10).collect()] == [4, 1, 2]
    tied = frame.withColumn("k", F.lit(1))
    assert [r.id for r in sort_descending(tied, "k", [F.col("id").asc()]).collect()] == [1, 2, 3, 4]
