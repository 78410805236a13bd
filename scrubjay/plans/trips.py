"""The trips job: keep taxi trips with a fare above a threshold, add the pickup year and
month, and export them.

The fare filter reaches the Parquet scan as a pushed filter, and the export's row limit
stops the scan as soon as enough rows are found. Only the final few rows pass through the
single writer task of a one-file export.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/trips.py SOURCE TARGET \
        [--all | --ordered] [--format csv|parquet] [--rows N] [--min-fare X] [--key-file KEY [--grpc]]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.dates import extract_month, extract_year
from scrubjay.operators.relational import (
    filter_above,
    group_count,
    limit_rows,
    ranked_counts,
    top_rows,
)
from scrubjay.sources.csv import csv_quoted_writer, scan_csv
from scrubjay.sources.object_store import is_object_store, object_store_settings
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.sinks import sink_single_file

PICKUP = "tpep_pickup_datetime"
FARE = "fare_amount"
PICKUP_ZONE = "PULocationID"
MIN_FARE = 10
EXPORT_ROWS = 10


def add_pickup_parts(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Append ``pickup_year`` and ``pickup_month`` of the stored pickup time."""
    return trips.withColumns({"pickup_year": extract_year(F.col(ts)), "pickup_month": extract_month(F.col(ts))})


def fare_trips(trips: DataFrame, min_fare: float = MIN_FARE) -> DataFrame:
    """Trips with a fare strictly above ``min_fare``, with pickup year and month."""
    return add_pickup_parts(filter_above(trips, FARE, min_fare))


def month_counts(enriched: DataFrame) -> DataFrame:
    """Trips per pickup (year, month); NULL pickups form the (NULL, NULL) group."""
    return group_count(enriched, "pickup_year", "pickup_month", name="trips")


def zone_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone, largest first."""
    return ranked_counts(trips, PICKUP_ZONE, name="trips")


def top_fares(trips: DataFrame, n: int = EXPORT_ROWS) -> DataFrame:
    """The ``n`` trips with the highest fares, highest first, with pickup year and month."""
    return add_pickup_parts(top_rows(trips, FARE, n))


def _options(uri: str, key_file: str | None) -> dict[str, str]:
    return object_store_settings(key_file) if key_file and is_object_store(uri) else {}


def trips_export(spark: SparkSession, source: str, target: str, min_fare: float = MIN_FARE,
                 n: int = EXPORT_ROWS, order_by=None, fmt: str = "csv",
                 key_file: str | None = None) -> DataFrame:
    """Write ``n`` enriched fare trips as one file in ``target``; return what was written.

    Which ``n`` rows is open unless ``order_by`` is given. Each task passes on ``n`` rows at
    most; an ordered export keeps the first ``n`` of each task. The returned rows are read back from the written file, so they are exactly the
    exported ones.
    """
    candidates = fare_trips(scan_parquet(spark, source, _options(source, key_file)), min_fare)
    rows = limit_rows(candidates, n, order_by)
    sink_single_file(rows, target, fmt, options=_options(target, key_file))
    if fmt == "csv":
        return scan_csv(spark, target, schema=rows.schema, options=_options(target, key_file))
    return scan_parquet(spark, target, _options(target, key_file))


def trips_enrich_job(spark: SparkSession, source: str, target: str, min_fare: float = MIN_FARE,
                     key_file: str | None = None) -> DataFrame:
    """Write every enriched fare trip as Parquet to ``target``; return the written table."""
    enriched = fare_trips(scan_parquet(spark, source, _options(source, key_file)), min_fare)
    sink_parquet(enriched, target, _options(target, key_file))
    return scan_parquet(spark, target, _options(target, key_file))


def trips_ordered_job(spark: SparkSession, source: str, target: str, min_fare: float = MIN_FARE,
                      key_file: str | None = None) -> DataFrame:
    """Write every enriched fare trip as CSV with a header, in order of pickup time and fare.

    The order holds over the files by name; NULLs come last. Returns the rows in this order.
    """
    enriched = fare_trips(scan_parquet(spark, source, _options(source, key_file)), min_fare)
    rest = [name for name in enriched.columns if name not in (PICKUP, FARE)]  # so that ties stand alike in both sorts
    ordered = enriched.orderBy(*(F.col(name).asc_nulls_last() for name in (PICKUP, FARE, *rest)))
    csv_quoted_writer(ordered, trim=False).options(**_options(target, key_file)).csv(target)
    return ordered


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Filter and enrich taxi trips.")
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--all", action="store_true", help="write every matching trip as Parquet")
    parser.add_argument("--ordered", action="store_true", help="write every matching trip as CSV, by pickup time and fare")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    parser.add_argument("--rows", type=int, default=EXPORT_ROWS)
    parser.add_argument("--min-fare", type=float, default=MIN_FARE)
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("trips", args)
    if args.all:
        trips_enrich_job(spark, args.source, args.target, args.min_fare, args.key_file)
    elif args.ordered:
        trips_ordered_job(spark, args.source, args.target, args.min_fare, args.key_file)
    else:
        trips_export(spark, args.source, args.target, args.min_fare, args.rows, fmt=args.format,
                     key_file=args.key_file).show()


if __name__ == "__main__":
    main()
