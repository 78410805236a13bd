"""Streams pick up files as they land, and a restart neither repeats nor skips files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scrubjay.plans.books import clean_books, rename_books
from scrubjay.sources.csv import csv_quoted_writer, scan_csv
from scrubjay.sources.parquet import scan_parquet
from scrubjay.streaming.files import books_stream_clean, raw_stream_landing, users_stream_locations
from scrubjay.streaming.trips import current_month_counts, stream_fare_enrich, stream_month_counts


def _books(spark, start, n):
    return spark.range(start, start + n).selectExpr(
        "lpad(cast(id AS string), 10, '0') AS isbn", "concat('Title ', id, ' / Ã©') AS book_title",
        "concat('Author ', id % 3) AS book_author", "cast(1990 + id % 20 AS string) AS year_of_publication",
        "'Pub' AS publisher", "'s' AS image_url_s", "'m' AS image_url_m", "'l' AS image_url_l")


def test_books_stream_restart(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    csv_quoted_writer(_books(spark, 0, 40).repartition(2), trim=False).mode("append").csv(landing)
    books_stream_clean(spark, landing, target, checkpoint)
    assert scan_parquet(spark, target).count() == 40
    csv_quoted_writer(_books(spark, 40, 30).repartition(3), trim=False).mode("append").csv(landing)
    books_stream_clean(spark, landing, target, checkpoint)
    books_stream_clean(spark, landing, target, checkpoint)
    streamed = scan_parquet(spark, target)
    expected = clean_books(rename_books(scan_csv(spark, landing)))
    assert streamed.count() == 70
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def test_users_stream_and_landing(spark, tmp_path):
    users = spark.range(0, 20).selectExpr("id AS user_id", "concat('city', id, ', region, usa') AS location",
                                          "cast(id AS double) + 0.5 AS age")
    csv_quoted_writer(users.repartition(2)).csv(str(tmp_path / "users"))
    users_stream_locations(spark, str(tmp_path / "users"), str(tmp_path / "clean"), str(tmp_path / "ck"))
    rows = scan_parquet(spark, str(tmp_path / "clean")).collect()
    assert len(rows) == 20 and {r.country for r in rows} == {"USA"} and rows[0].age == int(rows[0].age)
    counts = raw_stream_landing(spark, {"users": str(tmp_path / "users")}, str(tmp_path / "raw"),
                                str(tmp_path / "cks")).collect()
    assert [tuple(r) for r in counts] == [("users", 20)]
    landed = scan_parquet(spark, str(tmp_path / "raw" / "users"))
    assert all(t == "string" for _, t in landed.dtypes)


def test_trip_streams_count_late_rows(spark, tmp_path):
    def trips(rows):
        return spark.createDataFrame(rows, "fare_amount double, ts string").selectExpr(
            "fare_amount", "to_timestamp_ntz(ts) AS tpep_pickup_datetime")

    first = trips([(11.0, "2024-01-05 10:00:00"), (20.0, "2024-01-06 10:00:00"), (5.0, "2024-01-07 10:00:00")])
    late = trips([(30.0, "2023-12-31 23:00:00"), (11.0, "2024-01-05 10:00:00"), (40.0, None), (12.0, "2002-03-01 00:00:00")])
    landing = str(tmp_path / "landing")
    first.write.mode("append").parquet(landing)
    args = (landing, str(tmp_path / "counts"), str(tmp_path / "ck"), first.schema)
    stream_month_counts(spark, *args)
    stream_fare_enrich(spark, landing, str(tmp_path / "enriched"), str(tmp_path / "ck2"), first.schema)
    late.write.mode("append").parquet(landing)
    stream_month_counts(spark, *args)
    stream_month_counts(spark, *args)
    stream_fare_enrich(spark, landing, str(tmp_path / "enriched"), str(tmp_path / "ck2"), first.schema)
    counts = {(r.pickup_year, r.pickup_month): r.trips for r in current_month_counts(spark, args[1]).collect()}
    assert counts == {(2024, 1): 3, (2023, 12): 1, (None, None): 1, (2002, 3): 1}
    enriched = scan_parquet(spark, str(tmp_path / "enriched"))
    assert enriched.count() == 6 and enriched.filter(F.col("pickup_year").isNull()).count() == 1


def test_month_counts_stay_readable_while_a_batch_is_written(spark, tmp_path):
    counts = str(tmp_path / "counts")
    with pytest.raises(FileNotFoundError):
        current_month_counts(spark, counts)
    spark.range(3).write.parquet(f"{counts}/1")
    spark.range(9).write.parquet(f"{counts}/2")
    (tmp_path / "counts" / "2" / "_SUCCESS").unlink()  # as while the second table is being written
    assert current_month_counts(spark, counts).count() == 3


def test_stream_command_line(spark, tmp_path):
    from scrubjay.streaming.run import main

    landing = str(tmp_path / "landing")
    csv_quoted_writer(_books(spark, 0, 12).repartition(2), trim=False).mode("append").csv(landing)
    main(["books", landing, str(tmp_path / "table"), str(tmp_path / "ck")])
    assert scan_parquet(spark, str(tmp_path / "table")).count() == 12


def test_continuous_stream_stopped_and_restarted(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    csv_quoted_writer(_books(spark, 0, 25).repartition(2), trim=False).mode("append").csv(landing)
    query = books_stream_clean(spark, landing, target, checkpoint, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert scan_parquet(spark, target).count() == 25
    csv_quoted_writer(_books(spark, 25, 15).repartition(2), trim=False).mode("append").csv(landing)
    query = books_stream_clean(spark, landing, target, checkpoint, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    isbns = [r.isbn for r in scan_parquet(spark, target).collect()]
    assert len(isbns) == 40 and len(set(isbns)) == 40


def test_stream_stopped_while_running_loses_and_repeats_nothing(spark, tmp_path):
    import time

    landing, target, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    csv_quoted_writer(_books(spark, 0, 60).repartition(6), trim=False).mode("append").csv(landing)
    query = books_stream_clean(spark, landing, target, checkpoint, max_files=1, processing_time="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.05)
    query.stop()
    books_stream_clean(spark, landing, target, checkpoint)
    isbns = [r.isbn for r in scan_parquet(spark, target).collect()]
    assert len(isbns) == 60 and len(set(isbns)) == 60


def test_landing_stream_needs_columns_before_files_arrive(spark, tmp_path):
    import pytest

    from scrubjay.streaming.files import landing_columns

    empty = tmp_path / "empty"
    empty.mkdir()
    with pytest.raises(ValueError):
        landing_columns(spark, str(empty))
    from scrubjay.streaming.files import start_raw_landing

    query_root = str(tmp_path / "raw")
    running = start_raw_landing(spark, {"ratings": str(empty)}, query_root, str(tmp_path / "ck"),
                                columns={"ratings": ["user_id", "isbn", "book_rating"]},
                                processing_time="1 second")
    running["ratings"].stop()
    ratings = spark.createDataFrame([(1, "x ", 0), (2, '"y', 7)], "user_id long, isbn string, book_rating int")
    csv_quoted_writer(ratings, trim=False).mode("append").csv(str(empty))
    counts = raw_stream_landing(spark, {"ratings": str(empty)}, query_root, str(tmp_path / "ck"),
                                columns={"ratings": ["user_id", "isbn", "book_rating"]}).collect()
    assert [tuple(r) for r in counts] == [("ratings", 2)]


def test_landing_stream_command_line(spark, tmp_path, capsys):
    from scrubjay.streaming.run import main

    users = spark.range(0, 7).selectExpr("id AS user_id", "'paris' AS location", "30.0 AS age")
    csv_quoted_writer(users).csv(str(tmp_path / "users"))
    main(["landing", f"users={tmp_path / 'users'}", str(tmp_path / "raw"), str(tmp_path / "ck")])
    assert scan_parquet(spark, str(tmp_path / "raw" / "users")).count() == 7
    assert "users" in capsys.readouterr().out
