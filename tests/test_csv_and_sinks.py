"""CSV dialects, schema inference, single-file and overwrite sinks, object-store copies."""

from __future__ import annotations

import os

from scrubjay.sources import sinks
from scrubjay.sources.csv import (
    scan_csv,
    scan_csv_inferred,
    scan_csv_plain,
    schema_report,
    sink_csv,
    sink_csv_quoted,
)
from scrubjay.sources.object_store import copy_table, is_object_store, object_store_settings, session_settings
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.sinks import sink_named_outputs, sink_single_file

VALUES = ['x "q", y', None, "", " pad ", "l1\nl2", "b\\s", "end\\", '\\"', "tab\tx\r", "ünï ✓"]


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def _frame(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "k int, v string")


def _trimmed(value):
    if value is None:
        return None
    stripped = value.strip("".join(chr(c) for c in range(0, 33)))
    return stripped or None


def test_quoted_dialect_round_trip(spark, tmp_path):
    sink_csv_quoted(_frame(spark), str(tmp_path / "q"))
    back = scan_csv(spark, str(tmp_path / "q"), schema="k int, v string").orderBy("k").collect()
    assert [r.v for r in back] == [_trimmed(v) for v in VALUES]


def test_quoted_dialect_untrimmed_keeps_blanks(spark, tmp_path):
    sink_csv_quoted(_frame(spark), str(tmp_path / "q"), trim=False)
    back = scan_csv(spark, str(tmp_path / "q"), schema="k int, v string").orderBy("k").collect()
    assert [r.v for r in back] == [v if v != "" else None for v in VALUES]


def test_plain_dialect_round_trip(spark, tmp_path):
    sink_csv(_frame(spark), str(tmp_path / "p"))
    back = scan_csv_plain(spark, str(tmp_path / "p"), schema="k int, v string").orderBy("k").collect()
    assert [r.v for r in back] == [_trimmed(v) for v in VALUES]


def test_short_rows_padded_and_surplus_dropped(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('a,b,c\n"1","two\nlines","3"\n"4"\n"5","6","7","8"\n')
    rows = [tuple(r) for r in scan_csv(spark, str(path)).collect()]
    assert rows == [("1", "two\nlines", "3"), ("4", None, None), ("5", "6", "7")]


def test_inferred_types_and_kept_text(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text("isbn,year,age\n0123456789,2001,34.5\n0987654321,1999,\n")
    plain = schema_report(spark, scan_csv_inferred(spark, str(path))).collect()
    assert [tuple(r) for r in plain] == [("isbn", "int"), ("year", "int"), ("age", "double")]
    kept = scan_csv_inferred(spark, str(path), keep_text=("isbn",))
    assert [r.isbn for r in kept.collect()] == ["0123456789", "0987654321"]


def test_single_file_and_named_outputs(spark, tmp_path):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "cast(id AS string) AS s")
    sink_single_file(df, str(tmp_path / "one"))
    assert len(_data_files(tmp_path / "one")) == 1
    assert scan_csv(spark, str(tmp_path / "one"), schema=df.schema).count() == 1000
    sink_single_file(df, str(tmp_path / "one_pq"), fmt="parquet")
    assert len(_data_files(tmp_path / "one_pq")) == 1
    written = sink_named_outputs({"a": df, "b": df.limit(3)}, str(tmp_path / "root"))
    assert written == {"a": 1000, "b": 3}
    assert scan_csv(spark, str(tmp_path / "root" / "b")).count() == 3


def test_single_file_is_read_from_rows_stored_by_all_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "run_dir", lambda spark, name: str(tmp_path / name))
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "if(id % 3 = 0, NULL, 'a ') AS s")
    sinks.sink_single_file(df, str(tmp_path / "one"))
    assert len(_data_files(tmp_path / "single-file")) == 7 and len(_data_files(tmp_path / "one")) == 1
    assert sorted(scan_csv(spark, str(tmp_path / "one"), schema=df.schema).collect()) == sorted(df.collect())


def test_rerun_after_stop_leaves_one_copy(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=4)
    target = str(tmp_path / "t")
    sink_parquet(df, target)
    # A run stopped partway leaves uncommitted task output in the temporary folder.
    sink_parquet(df.limit(10), str(tmp_path / "partial"))
    leftover = tmp_path / "t" / "_temporary" / "0"
    leftover.mkdir(parents=True)
    part = _data_files(tmp_path / "partial")[0]
    (leftover / part).write_bytes((tmp_path / "partial" / part).read_bytes())
    assert scan_parquet(spark, target).count() == 100
    sink_parquet(df, target)
    assert scan_parquet(spark, target).count() == 100
    assert not (tmp_path / "t" / "_temporary").exists()


def test_copy_table_local_paths(spark, tmp_path):
    df = spark.range(0, 50).selectExpr("id", "id * 2 AS twice")
    sink_parquet(df, str(tmp_path / "src"))
    copied = copy_table(spark, str(tmp_path / "src"), f"file://{tmp_path}/dst")
    assert sorted(tuple(r) for r in copied.collect()) == sorted(tuple(r) for r in df.collect())


def test_object_store_settings():
    # The key path is made up for the test.
    settings = object_store_settings("/secrets/key.json")
    assert settings["fs.gs.auth.service.account.json.keyfile"] == "/secrets/key.json"
    assert settings["fs.gs.auth.type"] == "SERVICE_ACCOUNT_JSON_KEYFILE"
    assert all(k.startswith("spark.hadoop.") for k in session_settings("/secrets/key.json"))
    assert is_object_store("gs://bucket/x") and not is_object_store("/tmp/x")
    assert object_store_settings("/secrets/key.json", grpc=True)["fs.gs.grpc.enable"] == "true"
    assert "fs.gs.grpc.enable" not in settings


def test_report_runner_finds_reports_and_writes(spark, sf001, tmp_path):
    import pytest

    from scrubjay.reports.run import find_report, main

    assert find_report("books_per_year").__name__ == "books_per_year"
    with pytest.raises(KeyError):
        find_report("scan_table")
    main([sf001, "trips_per_month", "--output", str(tmp_path / "months")])
    assert scan_parquet(spark, str(tmp_path / "months")).count() > 0


def test_job_session_passes_object_store_settings():
    import argparse

    from scrubjay.session import add_storage_arguments

    parser = argparse.ArgumentParser()
    add_storage_arguments(parser)
    # The key path is made up for the test.
    args = parser.parse_args(["--key-file", "/secrets/key.json", "--grpc"])
    assert args.key_file == "/secrets/key.json" and args.grpc
    assert session_settings(args.key_file, args.grpc)["spark.hadoop.fs.gs.grpc.enable"] == "true"
