"""Reports over the taxi trips (``yellow_trips``): the trip job's export and enrichment,
counts by month and pickup zone, the top fares and a profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.operators.overlaps import hourly_peaks
from scrubjay.operators.profile import profile_table, value_profile
from scrubjay.plans.fares import fares_job
from scrubjay.plans.trip_checks import DROPOFF, MONTH, PICKUP, month_range, sound_trips, trip_check_job
from scrubjay.plans.trips import (
    add_pickup_parts,
    fare_trips,
    month_counts,
    top_fares,
    trips_enrich_job,
    trips_export,
    trips_ordered_job,
    zone_counts,
)
from scrubjay.reports import sql
from scrubjay.session import run_dir
from scrubjay.sources.object_store import copy_table
from scrubjay.sources.parquet import scan_table, table_path

TRIPS = "yellow_trips"

# Trip columns and their Spark type names, in file order.
TRIP_COLUMNS = (
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
)


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, TRIPS)


SCAN_TRIPS_PARQUET_SQL = "SELECT * FROM yellow_trips"
OBJECT_STORE_COPY_SQL = SCAN_TRIPS_PARQUET_SQL


def scan_trips_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table with its own schema."""
    return raw_trips(spark, tables_dir)


def object_store_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table copied to a fresh location and read back (local paths here; the same
    call takes object-store URIs and a key file)."""
    return copy_table(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-copy"))


TRIPS_PICKUP_YEAR_MONTH_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM yellow_trips
"""
TRIPS_FARE_ENRICH_SQL = f"SELECT * FROM ({TRIPS_PICKUP_YEAR_MONTH_SQL}) WHERE fare_amount > 10"
TRIPS_PER_MONTH_SQL = (f"SELECT pickup_year, pickup_month, count(*) AS trips FROM ({TRIPS_FARE_ENRICH_SQL}) "
                       "GROUP BY pickup_year, pickup_month")
TRIPS_PER_PICKUP_ZONE_SQL = "SELECT PULocationID, count(*) AS trips FROM yellow_trips GROUP BY PULocationID ORDER BY trips DESC, PULocationID NULLS FIRST"
TRIPS_EXPORT_ORDERED_SQL = f"SELECT * FROM ({TRIPS_FARE_ENRICH_SQL}) ORDER BY tpep_pickup_datetime NULLS LAST, fare_amount NULLS LAST"
TRIPS_ZONE_DAY_TAKINGS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trips,
       round(sum(fare_amount), 2) AS fares, round(sum(tip_amount), 2) AS tips, round(sum(total_amount), 2) AS charged
FROM yellow_trips GROUP BY ALL
"""
TRIPS_PROFILE_SQL = sql.profile_sql("SELECT * FROM yellow_trips", list(TRIP_COLUMNS))


def trips_pickup_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup year and month."""
    return add_pickup_parts(raw_trips(spark, tables_dir))


def trips_fare_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with a fare above 10, enriched, written as Parquet and read back."""
    return trips_enrich_job(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-enriched"))


def trips_export_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched fare trip exported as CSV in order of pickup time and fare."""
    return trips_ordered_job(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-ordered"))


def trips_zone_day_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, fares, tips and charges per pickup day and zone. Refunds are negative and reduce them."""

    def cents(column: str):
        return F.round(F.sum(column), 2)

    return raw_trips(spark, tables_dir).groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        cents("fare_amount").alias("fares"),
        cents("tip_amount").alias("tips"),
        cents("total_amount").alias("charged"),
    )


def trips_fare_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten enriched fare trips exported as one CSV file, read back."""
    return trips_export(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-export-csv"), fmt="csv")


def trips_fare_export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten enriched fare trips exported as one Parquet file, read back."""
    return trips_export(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-export-parquet"), fmt="parquet")


def trips_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare trips per pickup (year, month), stray dates in their own groups."""
    return month_counts(fare_trips(raw_trips(spark, tables_dir)))


def trips_top_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-fare trips, highest first."""
    return top_fares(raw_trips(spark, tables_dir))


def trips_per_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone, largest first."""
    return zone_counts(raw_trips(spark, tables_dir))


def trips_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column: type, rows, NULLs and NULL percentage."""
    return profile_table(raw_trips(spark, tables_dir))


TRIPS_CLEAN_SQL = """
SELECT DISTINCT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND isfinite(fare_amount) AND fare_amount >= 0
"""
TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS ({TRIPS_CLEAN_SQL}),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31 23:00', INTERVAL 1 HOUR)) AS hour),
changes AS (
  SELECT tpep_pickup_datetime AS moment, 1 AS change, 1 AS pickup FROM trips
  UNION ALL SELECT tpep_dropoff_datetime, -1, 0 FROM trips
  UNION ALL SELECT hour, 0, 0 FROM hours
), moments AS (SELECT moment, sum(change) AS change, sum(pickup) AS pickups FROM changes GROUP BY moment),
levels AS (SELECT moment, pickups, sum(change) OVER (ORDER BY moment) AS running FROM moments)
SELECT date_trunc('hour', moment) AS hour, CAST(sum(pickups) AS BIGINT) AS pickups,
       CAST(max(running) AS BIGINT) AS peak, arg_max(moment, (running, -epoch_us(moment))) AS peak_at
FROM levels WHERE moment < TIMESTAMP '2024-02-01' GROUP BY 1
"""


def trips_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip check end to end: each sound trip once, read from the job's output."""
    out = run_dir(spark, "trips-clean")
    return trip_check_job(spark, table_path(tables_dir, TRIPS), f"{out}/trips", f"{out}/aside")


def trips_fare_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fares job end to end: sound trips with the fare that was to be expected."""
    return fares_job(spark, table_path(tables_dir, TRIPS), run_dir(spark, "trips-fares"))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hour of the month, pickups and the most trips under way at once."""
    peaks = hourly_peaks(sound_trips(raw_trips(spark, tables_dir)), PICKUP, DROPOFF, *month_range(MONTH))
    return peaks.withColumnRenamed("started", "pickups")


def trips_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes, percentiles and the most common value of distances and amounts."""
    return value_profile(raw_trips(spark, tables_dir))
