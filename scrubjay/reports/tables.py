"""Reports over all raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubjay.operators.keys import key_report
from scrubjay.sources.parquet import scan_table

RAW_TABLES = ("books_raw", "users_raw", "ratings_raw", "yellow_trips", "books_delivery")


def tables_key_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest sets of columns that identify the rows of each raw table."""
    return key_report(spark, {name: scan_table(spark, tables_dir, name) for name in RAW_TABLES})
