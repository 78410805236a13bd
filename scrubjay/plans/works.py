"""The works job: group the editions of one book, so that it counts once under several ISBNs.

Editions belong together when title and author are the same letters and digits, whatever the
case, blanks and punctuation, and whether the author is given as ``Ada Reed`` or ``Reed, Ada``.
The source is a landed Parquet table or the cleaned catalogue.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/works.py BOOKS TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans.books import cleaned_catalogue, one_per_isbn
from scrubjay.sources.parquet import scan_parquet, sink_parquet


def text_key(text: Column) -> Column:
    """Letters and decimal digits of a text in lower case."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def author_key(author: Column) -> Column:
    """Key of an author; with exactly one comma, the part after it comes first."""
    return text_key(F.regexp_replace(author, r"^([^,]*),([^,]*)\z", "$2 $1"))


def group_works(books: DataFrame) -> DataFrame:
    """One row per ISBN of cleaned ``books``: ``isbn, title, author, work, editions``.

    ``work`` is the smallest ISBN of the edition's group and ``editions`` the group's size. An
    edition whose title or author is NULL or has no letters or digits is a work of its own.
    Groups are reduced to one row before they are joined back, so a group of any size fits.
    """
    title, author = text_key(F.col("title")), author_key(F.col("author"))
    usable = F.coalesce((title != "") & (author != ""), F.lit(False))
    # An edition of its own is keyed by its ISBN, so that these spread over tasks too.
    key = F.when(usable, F.concat_ws(" ", title, author)).otherwise(F.concat(F.lit("isbn: "), F.coalesce("isbn", F.lit(""))))
    editions = one_per_isbn(books.select("isbn", "title", "author")).withColumn("key", key)
    works = editions.groupBy("key").agg(F.min("isbn").alias("work"), F.count("*").alias("editions"))
    return editions.join(works, "key").select("isbn", "title", "author", "work", "editions")


def works_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the works of the catalogue at ``source`` to ``target``, replacing earlier output."""
    sink_parquet(group_works(cleaned_catalogue(scan_parquet(spark, source))), target)
    return scan_parquet(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Group the editions of a catalogue into works.")
    parser.add_argument("source")
    parser.add_argument("target")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    works_job(job_session("works", args), args.source, args.target)


if __name__ == "__main__":
    main()
