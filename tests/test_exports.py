"""What the jobs leave in their output folders, and how they read files that disagree."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from scrubjay.plans.books import AUTHOR_COUNTS, RECENT_BOOKS, books_job, books_report
from scrubjay.plans.trips import trips_export, trips_ordered_job
from scrubjay.session import remove_run_dirs, run_dir
from scrubjay.sources.csv import scan_csv, scan_csv_exact
from scrubjay.sources.landing import land_table
from scrubjay.sources.parquet import scan_table

BOOKS_HEADER = "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L\n"


def _text(folder) -> str:
    return "".join(open(name, encoding="utf-8").read() for name in glob.glob(f"{folder}/part-*"))


def test_trip_export_takes_one_path_for_every_row_count(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01/yellow_trips.parquet"
    for rows in (10, 10_001):
        out = trips_export(spark, source, str(tmp_path / str(rows)), n=rows)
        assert out.count() == rows and out.filter("fare_amount > 10").count() == rows
        assert len(glob.glob(f"{tmp_path}/{rows}/part-*")) == 1


def test_trip_exports_keep_microseconds_and_one_order(spark, data_root, tmp_path):
    trips = spark.read.parquet(f"{data_root}/odd/yellow_trips.parquet")
    late = trips.withColumn("tpep_pickup_datetime", F.expr("tpep_pickup_datetime + interval 0.123456 second"))
    late.write.parquet(str(tmp_path / "trips"))
    source = str(tmp_path / "trips")
    exported = trips_export(spark, source, str(tmp_path / "ten"))
    assert {r[0] for r in exported.select(F.date_format("tpep_pickup_datetime", "SSSSSS")).collect()} <= {"123456", None}
    ordered = trips_ordered_job(spark, source, str(tmp_path / "all"))
    files = sorted(glob.glob(f"{tmp_path}/all/part-*"))
    written = [tuple(r) for name in files for r in scan_csv(spark, name, ordered.schema).coalesce(1).collect()]
    assert written == [tuple(r) for r in ordered.collect()]


def test_books_job_writes_clean_rows_with_every_field_quoted(spark, tmp_path):
    (tmp_path / "in.csv").write_text(BOOKS_HEADER + "0001,Cats &amp; Dogs,Ann,1999,Pub,s,m,l\n")
    books_job(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert '"0001","Cats & Dogs","Ann","1999","Pub","s","m","l"' in _text(tmp_path / "out").splitlines()


def test_report_folders_hold_the_exact_rows(spark, tmp_path):
    rows = [(" Ann", "", 2001), ("Ann", None, 2002), ("", " x ", 2003), ("\\N", "\\\\N", 2004), (None, "old", 1990)]
    cleaned = spark.createDataFrame(rows, "author string, title string, year int")
    books_report(spark, cleaned, str(tmp_path))
    recent = scan_csv_exact(spark, f"{tmp_path}/{RECENT_BOOKS}", "title string, author string, year int").collect()
    assert {(r.author, r.title, r.year) for r in recent} == set(rows[:4])
    counts = scan_csv_exact(spark, f"{tmp_path}/{AUTHOR_COUNTS}", "author string, count long").collect()
    assert {tuple(r) for r in counts} == {(" Ann", 1), ("Ann", 1), ("", 1), ("\\N", 1), (None, 1)}


def test_files_with_reordered_columns_are_refused(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("isbn,title\n1,One\n")
    (folder / "b.csv").write_text("isbn,title\n2,Two\n")
    land_table(spark, str(folder), str(tmp_path / "landed"))
    assert spark.read.parquet(str(tmp_path / "landed")).count() == 2
    (folder / "c.csv").write_text("title,isbn\nThree,3\n")
    with pytest.raises(Exception, match="header"):
        scan_csv(spark, str(folder)).collect()


def test_work_folders_are_removed_on_request(spark, data_root):
    folder = run_dir(spark, "test")
    scan_table(spark, f"{data_root}/odd", "users_raw").write.parquet(folder)
    assert remove_run_dirs(spark) >= 1
    assert not glob.glob(folder.removeprefix("file:") + "/*")
