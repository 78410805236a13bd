"""Profiles: counts, NULL shares, distinct counts with NULL as a value, empty tables."""

from __future__ import annotations

from scrubjay.operators.profile import (
    approx_distinct,
    distinct_count,
    null_counts,
    null_percentages,
    profile_approx,
    profile_table,
)
from scrubjay.operators.relational import group_count, ranked_counts


def test_profile_small_table(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", None)], "k string, v int")
    rows = {r["column"]: r.asDict() for r in profile_table(df, key="k").collect()}
    assert rows["k"] == {"column": "k", "data_type": "string", "row_count": 3, "null_count": 1,
                         "null_pct": 33, "distinct_count": 2}
    assert rows["v"]["data_type"] == "int" and rows["v"]["distinct_count"] is None
    assert {r["column"]: r.null_count for r in null_counts(df).collect()} == {"k": 1, "v": 1}
    assert {r["column"]: r.null_pct for r in null_percentages(df, ["v"]).collect()} == {"v": 33}
    assert tuple(distinct_count(df, "k").collect()[0]) == (3, 2, 1)


def test_profile_empty_table(spark):
    df = spark.createDataFrame([], "k string, v int")
    rows = profile_table(df, key="k").collect()
    assert [(r.row_count, r.null_count, r.null_pct) for r in rows] == [(0, 0, None), (0, 0, None)]
    assert rows[0].distinct_count == 0
    assert [r.null_pct for r in null_percentages(df).collect()] == [None, None]


def test_sketch_estimates_are_close(spark):
    df = spark.range(0, 200_000).selectExpr("id % 50000 AS k", "cast(id % 7 AS string) AS s")
    est = approx_distinct(df, ["k", "s"]).collect()[0]
    assert abs(est.k_estimate - 50000) <= 0.05 * 50000 and est.s_estimate == 7.0
    prof = {r["column"]: r for r in profile_approx(df).collect()}
    assert prof["k"].row_count == 200_000 and prof["k"].null_count == 0


def test_group_counts_keep_null_and_sort(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), (None,)], "k string")
    assert sorted(group_count(df, "k").collect(), key=lambda r: -r["count"])[0]["k"] is None
    counts = [r["count"] for r in ranked_counts(df, "k").collect()]
    assert counts == [3, 2, 1]


def test_key_names_with_dots_and_empty_strings_in_estimates(spark):
    from scrubjay.operators.profile import profile_approx

    df = spark.createDataFrame([("", 1), ("a", 2), ("", None)], "`a.b` string, n int")
    profile = {r["column"]: r for r in profile_table(df, key="a.b").collect()}
    assert profile["a.b"].distinct_count == 2 and profile["n"].null_count == 1
    assert {r["column"]: r.distinct_estimate for r in profile_approx(df).collect()} == {"a.b": 2.0, "n": 2.0}


def test_write_counted_counts_what_was_written(spark, tmp_path):
    from scrubjay.sources.parquet import scan_parquet, sink_parquet
    from scrubjay.sources.sinks import write_counted

    df = spark.range(0, 1234, numPartitions=5)
    assert write_counted(df, lambda d: sink_parquet(d, str(tmp_path / "t"))) == 1234
    assert scan_parquet(spark, str(tmp_path / "t")).count() == 1234
    assert write_counted(df.limit(0), lambda d: sink_parquet(d, str(tmp_path / "e"))) == 0


def test_profile_command_line(spark, sf001, capsys):
    from scrubjay.operators.profile import main

    main([f"{sf001}/ratings_raw.parquet", "--key", "isbn"])
    out = capsys.readouterr().out
    assert "book_rating" in out and "distinct_count" in out
