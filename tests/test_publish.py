"""Earlier outputs stay readable until a run has succeeded.

The catalogue and reader rows are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from scrubjay.plans.books import CLEAN_BOOK_COLUMNS, run_books
from scrubjay.plans.catalog import catalog_refresh
from scrubjay.sources.csv import scan_csv

BOOK = ("0001", "Title", "Ann", "1999", "Pub", "s", "m", "l")


def books(spark, *titles):
    return spark.createDataFrame([(f"{i}", title, *BOOK[2:]) for i, title in enumerate(titles)], ", ".join(f"{c} string" for c in CLEAN_BOOK_COLUMNS))


def broken(df, column):
    """``df`` whose last row can't be read: the failure comes while tasks write."""
    bad = F.when(F.col(column) == "bad", F.raise_error(F.lit("unreadable row"))).otherwise(F.col(column))
    return df.withColumn(column, bad)


def leftovers(folder) -> list[str]:
    return [name for name in os.listdir(folder) if ".staged-" in name]


def test_a_strict_books_run_that_fails_while_writing_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "out")
    run_books(books(spark, "old"), target, strict=True)
    monkeypatch.setattr("scrubjay.plans.books.clean_books", lambda df, corrected: broken(df, "title"))
    with pytest.raises(Exception, match="unreadable row"):
        run_books(books(spark, "new", "bad"), target, strict=True)
    assert [r.title for r in scan_csv(spark, target).collect()] == ["old"]
    assert not leftovers(tmp_path)
