"""The companions job: for each edition, those whose readers overlap most with its own.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/companions.py RATINGS BOOKS USERS TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.plans.ratings import match_ratings, matched_ratings
from scrubjay.plans.recommend import _kept, number_values
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.publish import staged_outputs

COMPANIONS = 10
#: Readers that two editions must share.
MIN_SHARED = 2
#: Pairs that one task lists, about.
TASK_PAIRS = 5_000_000


def shared_readers(readings: DataFrame) -> DataFrame:
    """``one, other, shared`` for all pairs of editions (each pair once) with :data:`MIN_SHARED` readers or more.

    ``readings`` has each ``user_id`` and ``edition`` once; editions are numbers below 2^30. The pairs of a
    reader grow with the square of what they read, so the busiest reader's aren't listed. A pair that
    counts has another reader too, and so is found anyway; the busiest reader is then added where both
    editions are theirs. Pairs are counted as single numbers, which take little space on their way.
    """
    size = F.col("count")
    of_readers = readings.groupBy("user_id").count().agg(
        F.max_by("user_id", F.struct("count", "user_id")), F.sum(size * size) - F.max(size * size))
    busiest, squares = of_readers.first()
    theirs = readings.filter(F.col("user_id") == F.lit(busiest)).select("edition", F.lit(1).alias("busiest"))
    # An edition's last bit says whether it is the busiest reader's.
    marked = (F.col("edition").cast("long") * 2 + F.coalesce("busiest", F.lit(0))).alias("edition")
    others = readings.filter(F.col("user_id") != F.lit(busiest)).join(theirs, "edition", "left").select("user_id", marked)
    others = others.repartition((squares or 0) // 2 // TASK_PAIRS + 1, "user_id")
    one, other = (others.select("user_id", F.col("edition").alias(name)) for name in ("one", "other"))
    pair = (F.shiftleft("one", 32) + F.col("other")).alias("pair")
    counted = one.join(other, "user_id").filter("one < other").select(pair).groupBy("pair").count()
    one, other = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit(2**32 - 1))
    shared = F.col("count") + one.bitwiseAND(other).bitwiseAND(F.lit(1))
    return counted.select(F.shiftright(one, 1).alias("one"), F.shiftright(other, 1).alias("other"), shared.alias("shared")).filter(F.col("shared") >= MIN_SHARED)


def companions(matched: DataFrame, count: int = COMPANIONS) -> DataFrame:
    """``isbn, rank, companion, title, shared, likeness`` of up to ``count`` companions of each edition.

    ``matched`` has the ratings of the ratings job; a rating of 0 counts as read. ``likeness`` is the
    share of readers of either edition who have read both. Equal ones go by ISBN.
    """
    readings = _kept(matched.groupBy("user_id", "isbn").agg(F.min("title").alias("title")), "readings")
    editions = readings.groupBy("isbn").agg(F.count("*").alias("readers"), F.min("title").alias("title"))
    editions = _kept(editions.join(number_values(readings, "isbn", "edition"), "isbn"), "editions")
    pairs = shared_readers(readings.join(editions, "isbn").select("user_id", "edition"))
    for side in ("one", "other"):
        pairs = pairs.join(editions.select(F.col("edition").alias(side), F.struct("isbn", "readers", "title").alias(f"of_{side}")), side)
    likeness = F.col("shared") / (F.col("of_one.readers") + F.col("of_other.readers") - F.col("shared"))
    sides = [
        F.struct(F.col(f"of_{edition}.isbn").alias("isbn"), F.col(f"of_{companion}.isbn").alias("companion"), F.col(f"of_{companion}.title").alias("title"))
        for edition, companion in (("one", "other"), ("other", "one"))
    ]
    listed = pairs.select("shared", likeness.alias("likeness"), F.inline(F.array(*sides)))
    rank = F.row_number().over(Window.partitionBy("isbn").orderBy(F.desc("likeness"), "companion"))
    return listed.withColumn("rank", rank).filter(F.col("rank") <= count).select(
        "isbn", "rank", "companion", "title", "shared", "likeness")


def companions_job(spark: SparkSession, ratings: str, books: str, users: str, target: str) -> DataFrame:
    """Read landed ratings, books and users, and write each edition's companions as Parquet to ``target``."""
    matched = matched_ratings(match_ratings(*(scan_parquet(spark, path) for path in (ratings, books, users))))
    with staged_outputs(spark) as stage:
        sink_parquet(companions(matched), stage(target))
    return scan_parquet(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="List the editions that share most readers with each edition.")
    for name in ("ratings", "books", "users", "target"):
        parser.add_argument(name)
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    companions_job(job_session("companions", args), args.ratings, args.books, args.users, args.target)


if __name__ == "__main__":
    main()
