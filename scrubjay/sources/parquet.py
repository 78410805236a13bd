"""Parquet reading and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read Parquet with its embedded schema; filters and projections reach the scan."""
    return spark.read.options(**(options or {})).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the raw table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` from a folder of ``<name>.parquet`` tables."""
    return scan_parquet(spark, table_path(tables_dir, name))


def sink_parquet(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Write Parquet, replacing earlier output at ``path`` so a rerun leaves one copy.

    Parquet keeps types, NULLs, empty strings and outer blanks exactly as they are.
    """
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
