"""The works and delivery jobs on small catalogues made up for the tests."""

from __future__ import annotations

from scrubjay.plans import delivery, works
from scrubjay.plans.delivery import apply_delivery

CLEAN = "isbn string, title string, author string, year int, publisher string, image_url_small string, image_url_medium string, image_url_large string"


def catalogue(spark, rows):
    return spark.createDataFrame([(isbn, title, author, 1999, None, "s", "m", "l") for isbn, title, author in rows], CLEAN)


def test_editions_of_one_book_are_one_work(spark, tmp_path):
    rows = [
        ("5", "The  Élan!", "Reed, Ada"), ("3", "the élan", "ada reed"), ("3", "the élan", "ada reed"), ("4", "The Élan 2", "Ada Reed"),
        ("6", "The Élan", "Reed, Ada, Jr"), ("7", None, "Ada Reed"), ("8", None, "Ada Reed"), ("9", "?!", "Ada Reed"), ("A", "The Élan", ","),
    ]
    catalogue(spark, rows).write.parquet(str(tmp_path / "books"))
    for _ in range(2):  # a rerun leaves one copy
        works.main([str(tmp_path / "books"), str(tmp_path / "works")])
    got = {r.isbn: (r.work, r.editions) for r in spark.read.parquet(str(tmp_path / "works")).collect()}
    assert got == {"3": ("3", 2), "5": ("3", 2)} | {isbn: (isbn, 1) for isbn in "46789A"}


def test_delivery_adds_replaces_and_keeps(spark, tmp_path):
    old = catalogue(spark, [("1", "One", "Ann"), ("2", "Two", None), ("3", "Three", "Ann"), ("3", "Three", "Ann")])
    new = catalogue(spark, [("2", "Two", None), ("3", None, "Ann"), ("4", "Four", "Bob"), ("4", "Four", "Bob")])
    old.write.parquet(str(tmp_path / "old"))
    new.write.parquet(str(tmp_path / "new"))
    for _ in range(2):
        delivery.main([str(tmp_path / name) for name in ("old", "new", "target")])
    after = spark.read.parquet(str(tmp_path / "target"))
    assert sorted((r.isbn, r.title, r.change) for r in after.collect()) == [
        ("1", "One", "kept"), ("2", "Two", "unchanged"), ("3", None, "revised"), ("4", "Four", "new")]
    # The same delivery again changes nothing, and the result can be the next catalogue.
    delivery.main([str(tmp_path / name) for name in ("target", "new", "again")])
    again = spark.read.parquet(str(tmp_path / "again"))
    assert {r.change for r in again.collect()} == {"kept", "unchanged"}
    assert not again.drop("change").exceptAll(after.drop("change")).count()


def test_delivery_of_nothing_and_to_nothing(spark):
    some, none = catalogue(spark, [("1", "One", "Ann")]), catalogue(spark, [])
    assert [r.change for r in apply_delivery(some, none).collect()] == ["kept"]
    assert [r.change for r in apply_delivery(none, some).collect()] == ["new"]
