"""The changes job: clean only the part of a landed catalogue that changed since the last run.

Rows are dealt to buckets by ISBN, and each bucket has a digest that doesn't depend on the order of its rows.
Buckets whose digest is that of the last run keep their cleaned rows; only the others are read, cleaned and
written. A full run gives the same rows.

The landed table and the target each hold ``rows/`` and ``digests/``. The target's digests are replaced last,
so buckets of a run that failed in between are cleaned again by the next one.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/changes.py BOOKS LANDED TARGET [--buckets N]
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scrubjay.plans.books import clean_books_schema, cleaned_catalogue
from scrubjay.sources.parquet import scan_parquet
from scrubjay.sources.publish import staged_outputs

#: Buckets of a landed catalogue. With more of them, a small delivery changes a smaller part.
BUCKETS = 256
DIGEST_COLUMNS = "bucket int, row_count long, digest string"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a text key. Cleaning reads an empty text as NULL, so both go to one bucket."""
    return F.pmod(F.xxhash64(F.nullif(F.col(key), F.lit(""))), F.lit(buckets)).cast("int")


def bucket_digests(rows: DataFrame) -> DataFrame:
    """:data:`DIGEST_COLUMNS` of each ``bucket``: sums of two hashes of every row, so repeated rows count too."""
    values = [F.struct(F.col(f"`{name}`").isNull(), f"`{name}`") for name in rows.columns if name != "bucket"]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return rows.groupBy("bucket").agg(F.count("*").alias("row_count"), F.concat_ws(",", *sums).alias("digest"))


def land_buckets(table: DataFrame, key: str, landed: str, buckets: int = BUCKETS) -> None:
    """Write a table by bucket of ``key``, with its digests, replacing earlier output at ``landed``."""
    spark = table.sparkSession
    dealt = table.withColumn("bucket", bucket_of(key, buckets))
    with staged_outputs(spark) as stage:
        folder = stage(landed)
        dealt.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{folder}/rows")
        rows = scan_parquet(spark, f"{folder}/rows") if not table.isEmpty() else dealt
        bucket_digests(rows).coalesce(1).write.parquet(f"{folder}/digests")


def _digests(spark: SparkSession, folder: str) -> dict[int, tuple]:
    """The digests in ``folder`` by bucket, one row each; none where there was no run."""
    try:
        return {row.bucket: tuple(row) for row in scan_parquet(spark, f"{folder}/digests").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def changed_buckets(spark: SparkSession, landed: str, target: str) -> list[int]:
    """Buckets that are landed with other rows than those that ``target`` was cleaned from."""
    old = _digests(spark, target)
    return sorted(bucket for bucket, digest in _digests(spark, landed).items() if old.get(bucket) != digest)


def clean_changes(spark: SparkSession, landed: str, target: str, buckets: int = BUCKETS) -> list[int]:
    """Bring the cleaned catalogue in ``target`` up to date with ``landed``; returns the buckets cleaned."""
    changed = changed_buckets(spark, landed, target)
    if changed:
        rows = scan_parquet(spark, f"{landed}/rows").filter(F.col("bucket").isin(changed))  # other folders aren't read
        cleaned = cleaned_catalogue(rows.drop("bucket")).withColumn("bucket", bucket_of("isbn", buckets))
        writer = cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(f"{target}/rows")
    with staged_outputs(spark) as stage:
        scan_parquet(spark, f"{landed}/digests").coalesce(1).write.parquet(stage(f"{target}/digests"))
    return changed


def current_books(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned catalogue in ``target``, without buckets that hold no rows any more."""
    buckets = list(_digests(spark, target))
    if not buckets:
        return spark.createDataFrame([], clean_books_schema())
    return scan_parquet(spark, f"{target}/rows").filter(F.col("bucket").isin(buckets)).drop("bucket")


def changes_job(spark: SparkSession, books: DataFrame, landed: str, target: str, buckets: int = BUCKETS) -> DataFrame:
    """Land raw books by bucket, clean what changed, and return the whole cleaned catalogue."""
    land_buckets(books, "isbn", landed, buckets)
    clean_changes(spark, landed, target, buckets)
    return current_books(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Clean the part of the book catalogue that changed.")
    for name in ("books", "landed", "target"):
        parser.add_argument(name)
    parser.add_argument("--buckets", type=int, default=BUCKETS, help="keep it the same from run to run")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("changes", args)
    changes_job(spark, scan_parquet(spark, args.books), args.landed, args.target, args.buckets)


if __name__ == "__main__":
    main()
