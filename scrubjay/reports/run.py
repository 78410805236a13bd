"""Run one report over a folder of raw tables and show or save the result.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/reports/run.py TABLES_DIR REPORT [--output PATH]
        [--format parquet|csv] [--rows N]

``REPORT`` is a report function name from ``scrubjay.reports.books``, ``users``,
``ratings``, ``trips`` or ``tables`` (for example ``books_per_year`` or ``trips_per_month``). With
``--output`` the full result is written (replacing earlier output); otherwise the first
``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scrubjay.reports import books, ratings, tables, trips, users
from scrubjay.sources.csv import sink_csv_quoted
from scrubjay.sources.parquet import sink_parquet

REPORT_MODULES = (books, users, ratings, trips, tables)


def find_report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The report function called ``name``."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise KeyError(f"no report named {name!r}")


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Run a scrubjay report.")
    parser.add_argument("tables_dir")
    parser.add_argument("report")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--rows", type=int, default=20)
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session(f"report-{args.report}", args)
    result = find_report(args.report)(spark, args.tables_dir)
    if args.output:
        (sink_parquet if args.format == "parquet" else sink_csv_quoted)(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
