"""End-to-end jobs on small CSV files that the tests write. The catalogue and reader rows
are made up for the test; some are deliberately damaged."""

from __future__ import annotations

import os

import pytest

from scrubjay.plans.books import StrictRunError as BooksStrictError
from scrubjay.plans.books import books_job, books_report, read_plain_output
from scrubjay.plans.catalog import catalog_refresh
from scrubjay.plans.trips import trips_enrich_job, trips_export
from scrubjay.sources.csv import scan_csv

BOOKS_CSV = (
    "isbn,book_title,book_author,year_of_publication,publisher,image_url_s,image_url_m,image_url_l\n"
    '"000000001X","Night Train\\"";Ada Reed""","2001","Acme Press","s.jpg","m.jpg","l.jpg",""\n'
    '"0000000028","CafÃ© Noir / Vol 1","Bo Li","1999","Pub &amp; Co","s2","m2","l2"\n'
    '"0000000036","  Two\n lines ","","unknown","","s3","m3","l3"\n'
)
USERS_CSV = "user_id,location,age\n1,\"nyc, new york, usa\",34.9\n2,\"paris\",\n3,\"lyon, n/a,\",0.0\n"


@pytest.fixture()
def books_csv(tmp_path):
    path = tmp_path / "books.csv"
    path.write_text(BOOKS_CSV)
    return str(path)


def test_books_job_default(spark, books_csv, tmp_path):
    run = books_job(spark, books_csv, str(tmp_path / "out"))
    assert len(run.profile) == 8 and run.profile[0]["distinct_count"] == 3
    rows = {r.isbn: r for r in run.cleaned.collect()}
    assert tuple(rows["000000001X"]) == ("000000001X", "Night Train", 'Ada Reed"', 2001, "Acme Press",
                                         "m.jpg", "l.jpg", "l.jpg")
    assert rows["0000000028"].title == "Café Noir , Vol 1"
    assert rows["0000000036"].title == "Two lines" and rows["0000000036"].year is None
    assert rows["0000000036"].author is None
    written = scan_csv(spark, str(tmp_path / "out"))
    assert written.count() == 3


def test_books_job_corrected_and_plain(spark, books_csv, tmp_path):
    run = books_job(spark, books_csv, str(tmp_path / "c"), corrected=True)
    row = [r for r in run.cleaned.collect() if r.isbn == "000000001X"][0]
    assert (row.author, row.image_url_small, row.image_url_medium, row.image_url_large) == (
        "Ada Reed", "s.jpg", "m.jpg", "l.jpg")
    books_job(spark, books_csv, str(tmp_path / "p"), dialect="plain")
    back = {r.isbn: r for r in read_plain_output(spark, str(tmp_path / "p")).collect()}
    assert back["000000001X"].author == 'Ada Reed"'


def test_books_job_strict_aborts_without_writing(spark, books_csv, tmp_path):
    with pytest.raises(BooksStrictError):
        books_job(spark, books_csv, str(tmp_path / "s"), strict=True)
    assert not os.path.exists(tmp_path / "s")


def test_books_report(spark, books_csv, tmp_path):
    run = books_job(spark, books_csv, str(tmp_path / "out"))
    counts = {r.output: r.row_count for r in books_report(spark, run.cleaned, str(tmp_path / "rep")).collect()}
    assert counts == {"recent_books": 1, "author_counts": 3}


def test_trips_export_and_enrich(spark, tmp_path):
    trips = spark.createDataFrame(
        [(10.0, "2024-01-01 00:00:00"), (10.01, "2023-12-31 23:59:59"), (-5.0, "2024-01-02 10:00:00"),
         (None, "2024-01-03 10:00:00"), (25.0, None), (12.0, "2024-02-01 00:10:00")],
        "fare_amount double, ts string",
    ).selectExpr("fare_amount", "to_timestamp_ntz(ts) AS tpep_pickup_datetime")
    trips.write.parquet(str(tmp_path / "trips"))
    for fmt in ("csv", "parquet"):
        out = trips_export(spark, str(tmp_path / "trips"), str(tmp_path / f"top_{fmt}"), fmt=fmt)
        got = sorted((r.fare_amount, r.pickup_year, r.pickup_month) for r in out.collect())
        assert got == [(10.01, 2023, 12), (12.0, 2024, 2), (25.0, None, None)]
        assert dict(out.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"
    enriched = trips_enrich_job(spark, str(tmp_path / "trips"), str(tmp_path / "all"))
    assert enriched.count() == 3


def test_catalog_refresh(spark, books_csv, tmp_path):
    users = tmp_path / "users.csv"
    users.write_text(USERS_CSV)
    ratings = tmp_path / "ratings.csv"
    ratings.write_text('user_id,isbn,book_rating\n1,"000000001X",5\n2,"x ",0\n')
    counts = {r.output: r.row_count for r in catalog_refresh(
        spark, {"books": books_csv, "users": str(users), "ratings": str(ratings)}, str(tmp_path / "cat")).collect()}
    assert counts == {"books": 3, "users": 3, "ratings": 2, "books_clean": 3, "users_clean": 3}


def test_books_job_accepts_published_headers(spark, tmp_path):
    published = BOOKS_CSV.replace(
        "isbn,book_title,book_author,year_of_publication,publisher,image_url_s,image_url_m,image_url_l",
        "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L",
    )
    path = tmp_path / "published.csv"
    path.write_text(published)
    run = books_job(spark, str(path), str(tmp_path / "out"))
    assert run.cleaned.columns == ["isbn", "title", "author", "year", "publisher",
                                   "image_url_small", "image_url_medium", "image_url_large"]
    assert run.rows_written == 3


def test_strict_books_job_writes_a_clean_catalogue(spark, tmp_path):
    clean = "\n".join(line for line in BOOKS_CSV.splitlines()[:3]) + "\n"
    path = tmp_path / "clean.csv"
    path.write_text(clean)
    run = books_job(spark, str(path), str(tmp_path / "out"), strict=True)
    assert run.rows_written == 2 and scan_csv(spark, str(tmp_path / "out")).count() == 2


def test_command_lines(spark, books_csv, tmp_path):
    from scrubjay.plans.books import main as books_main
    from scrubjay.sources.landing import main as landing_main
    from scrubjay.sources.object_store import main as copy_main
    from scrubjay.sources.parquet import scan_parquet

    books_main([books_csv, str(tmp_path / "pq"), "--format", "parquet"])
    assert scan_parquet(spark, str(tmp_path / "pq")).count() == 3
    books_main([books_csv, str(tmp_path / "rep"), "--report-only"])
    assert scan_csv(spark, str(tmp_path / "rep" / "author_counts")).count() == 3
    landing_main([str(tmp_path / "raw"), f"books={books_csv}"])
    copy_main([str(tmp_path / "raw" / "books"), str(tmp_path / "copy")])
    assert scan_parquet(spark, str(tmp_path / "copy")).count() == 3


def test_trips_command_line(spark, sf001, tmp_path):
    from scrubjay.plans.trips import main as trips_main
    from scrubjay.sources.parquet import scan_parquet

    trips_main([f"{sf001}/yellow_trips.parquet", str(tmp_path / "all"), "--all"])
    enriched = scan_parquet(spark, str(tmp_path / "all"))
    assert "pickup_month" in enriched.columns and enriched.filter("fare_amount <= 10").count() == 0
    trips_main([f"{sf001}/yellow_trips.parquet", str(tmp_path / "ten"), "--format", "parquet"])
    assert scan_parquet(spark, str(tmp_path / "ten")).count() == 10
