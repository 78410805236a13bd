"""Landing raw CSV files as tables in a raw zone.

Landing reads each file once, as text with its own header, and stores it as Parquet. Later
jobs then read a splittable, columnar table (with column pruning and predicate pushdown)
instead of re-parsing a multi-line CSV file. Spark reads such a file in one task;
``sources.csv_splits`` spreads a large one over many.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources.csv import scan_csv
from scrubjay.sources.csv_splits import scan_csv_splits
from scrubjay.sources.parquet import scan_parquet, sink_parquet

RAW_DATASETS = ("books", "users", "ratings")


def land_table(spark: SparkSession, source: str, target: str, large_files: bool = False) -> None:
    """Land one CSV file (or folder) as a Parquet table of strings, replacing earlier landings.

    With ``large_files`` each file is read by many tasks, which takes a pass more.
    """
    sink_parquet((scan_csv_splits if large_files else scan_csv)(spark, source), target)


def landed_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` for landed Parquet tables, counted from what was written."""
    counts = [
        scan_parquet(spark, path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def land_raw_tables(spark: SparkSession, sources: Mapping[str, str], raw_root: str,
                    large_files: bool = False) -> DataFrame:
    """Land each named CSV source as ``<raw_root>/<name>`` and report rows landed per table.

    Every column is landed as a string, whatever the header holds, and an empty string is
    landed as NULL. A rerun, also after a stop, overwrites each table and gives the same
    tables and counts.
    """
    tables = {}
    for name, source in sources.items():
        target = f"{raw_root.rstrip('/')}/{name}"
        land_table(spark, source, target, large_files)
        tables[name] = target
    return landed_counts(spark, tables)


def main(argv: list[str] | None = None) -> None:
    """``RAW_ROOT NAME=CSV [NAME=CSV ...]``: land CSV files as raw-zone tables."""
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Land raw CSV files as Parquet tables of text.")
    parser.add_argument("raw_root")
    parser.add_argument("sources", nargs="+", help="NAME=PATH, for example books=landing/Books.csv")
    parser.add_argument("--large-files", action="store_true", help="read each file by many tasks")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    sources = dict(item.split("=", 1) for item in args.sources)
    land_raw_tables(job_session("landing", args), sources, args.raw_root, args.large_files).show()


if __name__ == "__main__":
    main()
