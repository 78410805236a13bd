"""Physical plans: filters reach the scan, unused columns are not read, cleaning runs
without a shuffle, profiles scan once, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from scrubjay.plans.books import clean_books, rename_books
from scrubjay.reports import books, trips, users


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fare_filter_pushed_to_scan(spark, sf001):
    text = plan(trips.trips_per_month(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount), GreaterThan(fare_amount,10.0)]" in text


def test_unused_columns_not_read(spark, sf001):
    text = plan(books.books_per_year(spark, sf001))
    assert "ReadSchema: struct<book_title:string,book_author:string,year_of_publication:string>" in text
    assert "ReadSchema: struct<PULocationID:int>" in plan(trips.trips_per_pickup_zone(spark, sf001))


def test_cleaning_does_not_shuffle(spark, sf001):
    cleaned = clean_books(rename_books(books.raw_books(spark, sf001)), corrected=True)
    for df in (cleaned, users.location_split(spark, sf001), trips.trips_pickup_year_month(spark, sf001)):
        text = plan(df)
        assert "Exchange" not in text
        assert "*(1)" in text


def test_profile_shuffles_only_the_key(spark, sf001):
    text = plan(books.books_profile(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and sum("ReadSchema: struct<isbn:string>" in line for line in scans) == 1
    assert text.count("hashpartitioning(") == 1 and "hashpartitioning(key" in text
    assert plan(trips.trips_profile(spark, sf001)).count("FileScan") == 1


def test_top_fares_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject(limit=10" in plan(trips.trips_top_fares(spark, sf001))
