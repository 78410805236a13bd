"""Cleaning only changed buckets gives the rows of a full run."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from scrubjay.plans import changes
from scrubjay.plans.books import cleaned_catalogue


def test_only_changed_buckets_are_cleaned(spark, sf001, tmp_path):
    books = spark.read.parquet(f"{sf001}/books_raw.parquet").limit(400).cache()
    landed, target = str(tmp_path / "landed"), str(tmp_path / "clean")

    def run(table):
        changes.land_buckets(table, "isbn", landed, 16)
        cleaned = changes.clean_changes(spark, landed, target, 16)
        got, whole = changes.current_books(spark, target), cleaned_catalogue(table)
        assert got.columns == whole.columns and Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))
        return cleaned

    assert run(books.limit(0)) == []
    assert run(books) == list(range(16))
    assert run(books.repartition(3)) == []
    isbn = books.agg(F.min("isbn")).first()[0]
    revised = books.withColumn("publisher", F.when(F.col("isbn") == isbn, F.lit(None)).otherwise(F.col("publisher")))
    changed = run(revised)
    assert len(changed) == 1
    assert run(revised.union(revised.filter(F.col("isbn") == isbn))) == changed  # a repeated row is a change
    gone = changes.bucket_of("isbn", 16) == changed[0]
    assert run(revised.filter(~gone)) == []
    assert run(revised) == changed
    unnamed = revised.limit(2).withColumn("isbn", F.lit(""))
    assert len(run(revised.union(unnamed).union(unnamed.withColumn("isbn", F.lit(None).cast("string"))))) == 1
