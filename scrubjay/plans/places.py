"""The places job: clean reader accounts as the users job does, and correct misspelt places.

Countries and regions are corrected first. Cities are then compared only within a region and country, as
other regions may have a city of nearly the same name.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/places.py SOURCE TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from scrubjay.functions.places import UNKNOWN
from scrubjay.operators.spelling import MIN_LENGTH, MIN_RATIO, correct_spelling
from scrubjay.plans.users import clean_users, rename_users
from scrubjay.reports import sql
from scrubjay.session import run_dir
from scrubjay.sources.csv import scan_csv_inferred, sink_csv_quoted
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.publish import staged_outputs


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, as both the counts and the correction read it."""
    path = run_dir(df.sparkSession, name)
    sink_parquet(df, path)
    return scan_parquet(df.sparkSession, path)


def correct_places(users: DataFrame) -> DataFrame:
    """Cleaned users with misspelt countries, regions and cities replaced; every row stays."""
    users = _kept(users, "users-clean")
    placed = correct_spelling(users, "country", "user_id", ignored=UNKNOWN)
    placed = _kept(correct_spelling(placed, "region", "user_id", ignored=UNKNOWN), "users-placed")
    return correct_spelling(placed, "city", "user_id", ("region", "country"), ignored=UNKNOWN)


def places_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read reader accounts CSV, write the corrected accounts as all-quoted CSV, and return them."""
    users = rename_users(scan_csv_inferred(spark, source, keep_text=("location",)))
    corrected = _kept(correct_places(clean_users(users)), "users-corrected")
    with staged_outputs(spark) as stage:
        sink_csv_quoted(corrected, stage(target))
    return corrected


def _corrected_sql(source: str, column: str, scope: str = "") -> str:
    """``source`` with one column corrected by comparing all its values."""
    same = " AND ".join(f"a.{name} = b.{name}" for name in scope.split(", ")) if scope else "true"
    keys = f"{scope}, {column}" if scope else column
    joined = " AND ".join(f"u.{name} = w.{name}" for name in keys.split(", "))
    others = ", ".join(f"u.{name}" for name in ("user_id", "location", "age", "city", "region", "country") if name != column)
    return f"""
SELECT {others}, coalesce(w.correct, u.{column}) AS {column} FROM ({source}) u LEFT JOIN (
  WITH c AS (SELECT {keys}, count(DISTINCT user_id) AS readers FROM ({source}) WHERE {column} NOT IN ('{UNKNOWN}', '') GROUP BY {keys})
  SELECT {", ".join(f"a.{name}" for name in keys.split(", "))}, first(b.{column} ORDER BY b.readers DESC, b.{column}) AS correct
  FROM c a JOIN c b ON {same} AND b.readers >= {MIN_RATIO} * a.readers AND abs(length(a.{column}) - length(b.{column})) <= 1
       AND length(a.{column}) >= {MIN_LENGTH} AND damerau_levenshtein(a.{column}, b.{column}) = 1
  GROUP BY {", ".join(f"a.{name}" for name in keys.split(", "))}
) w ON {joined}"""


PLACES_CORRECTED_SQL = f"""
WITH cleaned AS MATERIALIZED (
  SELECT user_id, location, {sql.age_sql('age')} AS age, {sql.clean_place_sql('parts[1]')} AS city,
         {sql.clean_place_sql('parts[2]')} AS region, {sql.clean_place_sql('parts[3]')} AS country
  FROM (SELECT user_id, nullif(location, '') AS location, age, string_split(nullif(location, ''), ', ') AS parts FROM users_raw)
), countries AS MATERIALIZED ({_corrected_sql("SELECT * FROM cleaned", "country")}
), regions AS MATERIALIZED ({_corrected_sql("SELECT * FROM countries", "region")}
), cities AS ({_corrected_sql("SELECT * FROM regions", "city", "region, country")}
)
SELECT user_id, location, age, city, region, country FROM cities
"""


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Clean reader accounts and correct misspelt places.")
    parser.add_argument("source")
    parser.add_argument("target")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    places_job(job_session("places", args), args.source, args.target)


if __name__ == "__main__":
    main()
