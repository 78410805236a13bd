"""The trip check: keep each sound trip of a month once, and set the others aside with a reason.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/trip_checks.py SOURCE TARGET ASIDE [--month 2024-01]
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.publish import staged_outputs

PICKUP, DROPOFF, FARE = "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount"
MONTH = "2024-01"
#: Copies of a repeated row that are written out at a time.
COPIES = 10_000


def month_range(month: str) -> tuple[Column, Column]:
    """The first moment of a month (``2024-01``), and of the one after it, without a time zone."""
    first = F.to_date(F.lit(f"{month}-01"))
    return first.cast("timestamp_ntz"), F.add_months(first, 1).cast("timestamp_ntz")


def fault(month: str = MONTH) -> Column:
    """The first check that a trip fails by itself; NULL for a sound trip."""
    first, after = month_range(month)
    fare = F.col(FARE)
    return (
        F.when(F.col(PICKUP).isNull(), "no_pickup")
        .when((F.col(PICKUP) < first) | (F.col(PICKUP) >= after), "other_month")
        .when(~F.coalesce(F.col(DROPOFF) > F.col(PICKUP), F.lit(False)), "bad_times")
        .when(fare.isNull() | F.isnan(fare) | (F.abs(fare) == float("inf")), "no_fare")
        .when(fare < 0, "refund")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Each different row once, with ``copies``. NULL equals NULL, NaN equals NaN, and 0.0 equals -0.0.

    Equal rows are counted in each task before the shuffle, so one row may be repeated any number of
    times. Grouping turns -0.0 into 0.0; the sign is put back, for all copies if any had it.
    """
    doubles = [field.name for field in df.schema.fields if field.dataType.typeName() == "double"]
    negative = [F.when(F.col(name).cast("string") == "-0.0", 1 << i).otherwise(0) for i, name in enumerate(doubles)]
    signs = sum(negative, F.lit(0)).cast("long")
    counted = df.withColumn("signs", signs).groupBy(df.columns).agg(F.count("*").alias("copies"), F.max("signs").alias("signs"))
    restored = {
        name: F.when(F.col("signs").bitwiseAND(F.lit(1 << i)) != 0, F.lit(-0.0)).otherwise(F.col(name))
        for i, name in enumerate(doubles)
    }
    return counted.withColumns(restored).drop("signs")


def sound_trips(trips: DataFrame, month: str = MONTH) -> DataFrame:
    """The trips that pass every check, each once, with ``copies``."""
    return count_copies(trips.filter(fault(month).isNull()))


def further_copies(counted: DataFrame) -> DataFrame:
    """All copies but the first of each row of :func:`count_copies`, spread over tasks."""
    repeated = counted.filter("copies > 1").withColumn("more", F.col("copies") - 1)
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = repeated.withColumn("block", F.explode(F.expr(f"sequence(0, (more - 1) div {COPIES})"))).repartition(tasks)
    size = F.least(F.lit(COPIES), F.col("more") - F.col("block") * COPIES).cast("int")
    return blocks.withColumn("copy", F.explode(F.array_repeat(F.lit(0), size))).drop("copies", "more", "block", "copy")


def trip_check_job(spark: SparkSession, source: str, target: str, aside: str, month: str = MONTH) -> DataFrame:
    """Write sound trips to ``target``, and all other rows, with their ``reason``, to ``aside``.

    Both replace earlier output together. Returns the sound trips as written.
    """
    trips = scan_parquet(spark, source)
    work = run_dir(spark, "sound-trips")
    sink_parquet(sound_trips(trips, month), work)  # counted once for both outputs
    sound = scan_parquet(spark, work)
    faulty = trips.withColumn("reason", fault(month)).filter("reason is not null")
    with staged_outputs(spark) as stage:
        sink_parquet(sound.select(trips.columns), stage(target))
        sink_parquet(faulty.unionByName(further_copies(sound).withColumn("reason", F.lit("repeat"))), stage(aside))
    return scan_parquet(spark, target)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Keep sound trips, and set the others aside with a reason.")
    for name in ("source", "target", "aside"):
        parser.add_argument(name)
    parser.add_argument("--month", default=MONTH, help="the month that the file is for, as 2024-01")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    trip_check_job(job_session("trip-checks", args), args.source, args.target, args.aside, args.month)


if __name__ == "__main__":
    main()
