"""The delivery job: bring the catalogue up to date with a later delivery of part of it.

New editions are added, delivered ones replace what the catalogue had, and the rest stays. Both
sources are landed Parquet tables or cleaned catalogues, so the output of one run can be the
catalogue of the next. Each run needs a target of its own: a job can't replace what it reads.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/delivery.py CATALOGUE DELIVERY TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans.books import CLEAN_BOOK_COLUMNS, cleaned_catalogue, one_per_isbn
from scrubjay.sources.parquet import scan_parquet, sink_parquet


def apply_delivery(catalogue: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per ISBN of either cleaned table, with what the delivery did to it in ``change``.

    ``change`` is ``new`` (only delivered), ``revised`` (delivered with another value in any
    column), ``unchanged`` (delivered as it was) or ``kept`` (not delivered). Delivered values
    count, NULLs included, and NULL equals NULL.
    """
    rest = F.struct(*(name for name in CLEAN_BOOK_COLUMNS if name != "isbn"))
    old = one_per_isbn(catalogue).select(F.col("isbn").alias("old_isbn"), rest.alias("old"))
    new = one_per_isbn(delivery).select(F.col("isbn").alias("new_isbn"), rest.alias("new"))
    change = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "new")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged")
        .otherwise("revised")
    )
    both = old.join(new, F.col("old_isbn").eqNullSafe(F.col("new_isbn")), "full")
    return both.select(
        F.coalesce("new_isbn", "old_isbn").alias("isbn"), F.coalesce("new", "old").alias("book"), change.alias("change")
    ).select("isbn", "book.*", "change")


def delivery_job(spark: SparkSession, catalogue: str, delivery: str, target: str) -> DataFrame:
    """Write the catalogue after the delivery to ``target``, replacing earlier output."""
    old, new = (cleaned_catalogue(scan_parquet(spark, path)) for path in (catalogue, delivery))
    sink_parquet(apply_delivery(old, new), target)
    return scan_parquet(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Apply a later delivery to the book catalogue.")
    for name in ("catalogue", "delivery", "target"):
        parser.add_argument(name)
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    delivery_job(job_session("delivery", args), args.catalogue, args.delivery, args.target)


if __name__ == "__main__":
    main()
