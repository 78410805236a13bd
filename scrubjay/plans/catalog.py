"""The whole catalogue run: land books, users and ratings in a raw zone, then clean books
and users from the landed tables, in one session.

Landing turns the multi-line CSV files into Parquet once; the cleaning jobs then read a
splittable columnar table. Output layout under the target root::

    raw/books  raw/users  raw/ratings      landed tables, every column text
    books_clean  users_clean               cleaned CSV in the quoted dialect

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/catalog.py BOOKS_CSV USERS_CSV RATINGS_CSV ROOT
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scrubjay.plans.books import rename_books, run_books
from scrubjay.plans.users import rename_users, run_users
from scrubjay.sources.landing import land_raw_tables, landed_counts
from scrubjay.sources.parquet import scan_parquet
from scrubjay.sources.publish import staged_outputs

def catalog_refresh(spark: SparkSession, sources: Mapping[str, str], root: str) -> DataFrame:
    """Land ``sources`` (books, users, ratings CSV) under ``root/raw`` and write cleaned
    books and users under ``root``. Returns ``(output, row_count)`` for the three landed
    tables and the two cleaned outputs, counted from what was written. All
    outputs change together, once the last one is complete, and a rerun leaves one copy of each. Landed tables are counted
    from their Parquet footers and cleaned outputs while they are written, so no output is
    read back in full."""
    root = root.rstrip("/")
    with staged_outputs(spark) as stage:
        raw_root = stage(f"{root}/raw")
        land_raw_tables(spark, sources, raw_root)
        books = run_books(rename_books(scan_parquet(spark, f"{raw_root}/books")), stage(f"{root}/books_clean"))
        users = run_users(rename_users(scan_parquet(spark, f"{raw_root}/users")), stage(f"{root}/users_clean"))
    landed = landed_counts(spark, {name: f"{root}/raw/{name}" for name in sources}).withColumnRenamed("table_name", "output")
    cleaned = spark.createDataFrame(
        [("books_clean", books.rows_written), ("users_clean", users.rows_written)], "output string, row_count bigint"
    )
    return landed.unionByName(cleaned)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Land and clean the whole catalogue.")
    parser.add_argument("books")
    parser.add_argument("users")
    parser.add_argument("ratings")
    parser.add_argument("root")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("catalog", args)
    sources = {"books": args.books, "users": args.users, "ratings": args.ratings}
    catalog_refresh(spark, sources, args.root).show()


if __name__ == "__main__":
    main()
