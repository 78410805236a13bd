"""Reports over reader accounts (``users_raw``): age conversion, location splitting and the
counts and profiles built on them, plus CSV round trips in both dialects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.casts import cast_double_int
from scrubjay.functions.places import fill_unknown, normalize_place, part_count
from scrubjay.operators.location import split_location
from scrubjay.operators.profile import null_percentages, profile_table
from scrubjay.operators.relational import group_count, ranked_counts
from scrubjay.plans.users import PROFILED_USER_COLUMNS, age_rejects, type_users
from scrubjay.reports import sql
from scrubjay.session import run_dir
from scrubjay.sources.csv import scan_csv, scan_csv_plain, sink_csv, sink_csv_quoted
from scrubjay.sources.parquet import scan_table

USERS = "users_raw"


def raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, USERS)


# Reader rows with their location parts (1-based in SQL).
_USER_PARTS_SQL = "SELECT user_id, location, age, string_split(location, ', ') AS parts FROM users_raw"


def _places_sql(rule, with_location: bool = False) -> str:
    location = " location," if with_location else ""
    return (f"SELECT user_id,{location} {rule('parts[1]')} AS city, {rule('parts[2]')} AS region, "
            f"{rule('parts[3]')} AS country FROM ({_USER_PARTS_SQL})")


AGE_CAST_SQL = f"SELECT user_id, age AS age_raw, {sql.age_sql('age')} AS age FROM users_raw"


def age_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ages truncated to whole years; NULL for NULL, NaN, infinite or out-of-range ages."""
    raw = raw_users(spark, tables_dir)
    return raw.select("user_id", F.col("age").alias("age_raw"), cast_double_int(F.col("age")).alias("age"))


USERS_STRICT_REJECTS_SQL = f"SELECT user_id, age AS age_raw FROM users_raw WHERE age IS NOT NULL AND {sql.age_sql('age')} IS NULL"


def users_strict_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers whose age is present but cannot become an int; a strict run refuses them."""
    return age_rejects(raw_users(spark, tables_dir))


LOCATION_FILL_UNKNOWN_SQL = _places_sql(sql.fill_unknown_sql)
PLACE_NORMALIZE_SQL = _places_sql(sql.normalize_place_sql)
LOCATION_SPLIT_SQL = _places_sql(sql.clean_place_sql, with_location=True)


def location_fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional parts with missing and placeholder parts as Unknown, others as typed."""
    placed = split_location(raw_users(spark, tables_dir), rule=fill_unknown)
    return placed.select("user_id", "city", "region", "country")


def place_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional parts normalised (abbreviations upper, others title case), no filling."""
    placed = split_location(raw_users(spark, tables_dir), rule=normalize_place)
    return placed.select("user_id", "city", "region", "country")


def location_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader's location split into city, region and country, never NULL."""
    placed = split_location(raw_users(spark, tables_dir))
    return placed.select("user_id", "location", "city", "region", "country")


USERS_PER_COUNTRY_SQL = f"SELECT country, count(*) AS users FROM ({LOCATION_SPLIT_SQL}) GROUP BY country ORDER BY users DESC, country NULLS FIRST"
USERS_PER_REGION_SQL = (f"SELECT country, region, count(*) AS users FROM ({LOCATION_SPLIT_SQL}) "
                        "GROUP BY country, region ORDER BY users DESC, country NULLS FIRST, region NULLS FIRST")


def users_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per cleaned country, largest first."""
    return ranked_counts(location_split(spark, tables_dir), "country", name="users")


def users_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per cleaned (country, region) pair, largest first."""
    return ranked_counts(location_split(spark, tables_dir), "country", "region", name="users")


LOCATION_PART_COUNTS_SQL = """
SELECT CAST(len(string_split(location, ', ')) AS INTEGER) AS parts, count(*) AS users
FROM users_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def location_part_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per number of comma-space separated location parts."""
    parts = raw_users(spark, tables_dir).select(part_count(F.col("location")).alias("parts"))
    return group_count(parts, "parts", name="users").orderBy(F.col("parts").asc_nulls_first())


_TYPED_USERS_SQL = f"SELECT user_id, location, {sql.age_sql('age')} AS age FROM users_raw"
_USER_TYPES = [("user_id", "bigint"), ("location", "string"), ("age", "int")]
USERS_PROFILE_SQL = sql.profile_sql(_TYPED_USERS_SQL, _USER_TYPES, key="user_id")
USERS_NULL_PERCENTAGES_SQL = f'SELECT "column", null_pct FROM ({sql.profile_sql(_TYPED_USERS_SQL, _USER_TYPES)})'


def users_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column after the age cast: type, rows, NULLs, NULL percentage; distinct ids."""
    return profile_table(type_users(raw_users(spark, tables_dir)), key="user_id")


def users_null_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-percentage share of NULLs per reader column, after the age cast."""
    return null_percentages(type_users(raw_users(spark, tables_dir)), PROFILED_USER_COLUMNS)


# Writers trim characters up to U+0020 from both ends; an empty result reads back as NULL.
CSV_ROUNDTRIP_SQL = r"""
SELECT user_id, nullif(regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS location, age
FROM users_raw
"""
CSV_QUOTED_ROUNDTRIP_SQL = CSV_ROUNDTRIP_SQL
CSV_PLAIN_ROUNDTRIP_SQL = CSV_ROUNDTRIP_SQL


def csv_quoted_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader accounts written as all-quoted CSV and read back with their types."""
    raw = raw_users(spark, tables_dir)
    target = run_dir(spark, "users-quoted-csv")
    sink_csv_quoted(raw, target)
    return scan_csv(spark, target, schema=raw.schema)


def csv_plain_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader accounts written as plain CSV and read back with a backslash escape."""
    raw = raw_users(spark, tables_dir)
    target = run_dir(spark, "users-plain-csv")
    sink_csv(raw, target)
    return scan_csv_plain(spark, target, schema=raw.schema)
