"""The books job: read the catalogue CSV, profile it, repair shifted rows, clean titles,
cast the year and write CSV.

The job parses its input once, into Parquet in the shared work folder, and profiles, cleans and
writes from there. Cleaning is a single projection with no
shuffle, so it scales with the number of input files and executors.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/plans/books.py SOURCE TARGET [--corrected] [--strict]
        [--format quoted|plain|parquet] [--report-root ROOT | --report-only]
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.casts import cast_string_int
from scrubjay.functions.text import clean_title
from scrubjay.operators.profile import profile_table
from scrubjay.operators.realign import realign_rows
from scrubjay.operators.relational import ranked_counts, rename_columns
from scrubjay.operators.repair import repair_shifted_rows, strict_reject_count
from scrubjay.sources.csv import scan_csv, scan_csv_plain, sink_csv, sink_csv_quoted
from scrubjay.session import run_dir
from scrubjay.sources.csv_splits import scan_csv_splits
from scrubjay.sources.parquet import scan_parquet, sink_parquet
from scrubjay.sources.publish import staged_outputs
from scrubjay.sources.sinks import sink_named_outputs, write_counted

log = logging.getLogger(__name__)

# Raw catalogue column -> cleaned name, for landed tables and files with lower-case headers.
BOOK_COLUMNS = {
    "isbn": "isbn",
    "book_title": "title",
    "book_author": "author",
    "year_of_publication": "year",
    "publisher": "publisher",
    "image_url_s": "image_url_small",
    "image_url_m": "image_url_medium",
    "image_url_l": "image_url_large",
}

# The same renaming for files that carry the catalogue's published headers (ISBN, Book-Title, ...).
BOOK_HEADER_COLUMNS = {
    "ISBN": "isbn",
    "Book-Title": "title",
    "Book-Author": "author",
    "Year-Of-Publication": "year",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_small",
    "Image-URL-M": "image_url_medium",
    "Image-URL-L": "image_url_large",
}

CLEAN_BOOK_COLUMNS = tuple(BOOK_COLUMNS.values())
RAW_BOOK_COLUMNS = tuple(BOOK_COLUMNS)

# Output folders of the report job under its root.
RECENT_BOOKS = "recent_books"
AUTHOR_COUNTS = "author_counts"


class StrictRunError(RuntimeError):
    """A strict run found rows it cannot convert and wrote nothing."""


@dataclass
class BooksRun:
    cleaned: DataFrame
    profile: list[Row]
    rows_written: int


def rename_books(df: DataFrame) -> DataFrame:
    """Give the catalogue columns their cleaned names, from either header style."""
    lower = {c.lower() for c in df.columns}
    mapping = BOOK_COLUMNS if "book_title" in lower else BOOK_HEADER_COLUMNS
    return rename_columns(df, mapping)


def empty_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Read empty strings as NULL, as a CSV reader does; other values are unchanged."""
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"] if cols is None else cols
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in names})


def clean_books(books: DataFrame, corrected: bool = False) -> DataFrame:
    """Repair shifted rows, clean titles and cast the year; keeps every row.

    ``books`` has the cleaned column names. Author, publisher and URLs keep their repaired
    values. ``corrected=True`` uses the corrected repair and mojibake order.
    """
    repaired = repair_shifted_rows(books, corrected=corrected)
    return repaired.select(
        "isbn",
        clean_title(F.col("title"), corrected=corrected).alias("title"),
        "author",
        cast_string_int(F.col("year")).alias("year"),
        "publisher",
        "image_url_small",
        "image_url_medium",
        "image_url_large",
    )


def cleaned_catalogue(table: DataFrame) -> DataFrame:
    """The cleaned rows of a landed catalogue table; an already cleaned one stays as it is."""
    if set(CLEAN_BOOK_COLUMNS) <= set(table.columns):
        return table.select(*CLEAN_BOOK_COLUMNS)
    return clean_books(empty_to_null(rename_books(table)))


def one_per_isbn(books: DataFrame) -> DataFrame:
    """One row per ISBN; of unequal rows the smallest, so that every run keeps the same one."""
    rest = F.struct(*(name for name in books.columns if name != "isbn"))
    return books.groupBy("isbn").agg(F.min(rest).alias("book")).select("isbn", "book.*")


def realign_books(books: DataFrame) -> DataFrame:
    """Catalogue rows with fields moved by any number of columns put back; ``isbn`` never moves."""
    return realign_rows(books, CLEAN_BOOK_COLUMNS[1:], joined="title")


def clean_books_schema() -> str:
    return (
        "isbn string, title string, author string, year int, publisher string, "
        "image_url_small string, image_url_medium string, image_url_large string"
    )


def run_books(books: DataFrame, target: str, corrected: bool = False, strict: bool = False,
              dialect: str = "quoted") -> BooksRun:
    """Profile renamed books, optionally refuse unconvertible rows, clean and write.

    In strict mode the rows to refuse are counted first, and nothing is written if there
    are any. Earlier output at ``target`` stays until the new one is complete.
    """
    if strict and books.agg(strict_reject_count()).first()[0]:
        raise StrictRunError("strict books run refused rows; nothing was written")
    profile = profile_table(books, key="isbn").collect()
    for row in profile:
        log.info("books profile: %s", row.asDict())
    cleaned = clean_books(books, corrected=corrected)
    writers = {"quoted": sink_csv_quoted, "plain": sink_csv, "parquet": sink_parquet}
    if dialect not in writers:
        raise ValueError(f"unknown output format {dialect!r}")
    with staged_outputs(books.sparkSession) as stage:
        written = write_counted(cleaned, lambda df: writers[dialect](df, stage(target)))
    return BooksRun(cleaned, profile, written)


def books_job(spark: SparkSession, source: str, target: str, corrected: bool = False,
              strict: bool = False, dialect: str = "quoted", large_files: bool = False) -> BooksRun:
    """Read the catalogue CSV at ``source`` (all columns as text) and write the cleaned rows
    to ``target``, replacing earlier output there. ``dialect`` is ``quoted`` (all-quoted
    CSV), ``plain`` (minimal quoting, backslash escapes) or ``parquet``. ``large_files`` reads
    each file by many tasks."""
    parsed = run_dir(spark, "books-parsed")  # a multi-line CSV file is one task; Parquet isn't
    sink_parquet(rename_books((scan_csv_splits if large_files else scan_csv)(spark, source)), parsed)
    books = scan_parquet(spark, parsed)
    return run_books(books, target, corrected=corrected, strict=strict, dialect=dialect)


def read_plain_output(spark: SparkSession, target: str) -> DataFrame:
    """Read plain-dialect output of the books job back with its column types."""
    return scan_csv_plain(spark, target, schema=clean_books_schema())


def recent_books(cleaned: DataFrame, after_year: int = 2000) -> DataFrame:
    """Title, author and year of books published strictly after ``after_year``."""
    return cleaned.filter(F.col("year") > after_year).select("title", "author", "year")


def author_counts(cleaned: DataFrame) -> DataFrame:
    """Books per author over all cleaned rows, largest first."""
    return ranked_counts(cleaned, "author", name="count")


def books_report(spark: SparkSession, cleaned: DataFrame, root: str, after_year: int = 2000) -> DataFrame:
    """Write recent books and the author ranking under ``root``; report rows written.

    Returns ``(output, row_count)``, the rows each write produced.
    """
    written = sink_named_outputs(
        {RECENT_BOOKS: recent_books(cleaned, after_year), AUTHOR_COUNTS: author_counts(cleaned)}, root
    )
    return spark.createDataFrame(list(written.items()), "output string, row_count bigint")


def books_report_job(spark: SparkSession, source: str, root: str, after_year: int = 2000) -> DataFrame:
    """Clean the catalogue CSV at ``source`` and write the report under ``root``."""
    cleaned = clean_books(rename_books(scan_csv(spark, source)))
    return books_report(spark, cleaned, root, after_year)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Clean a book catalogue CSV.")
    parser.add_argument("source")
    parser.add_argument("target", help="output folder (the report root with --report-only)")
    parser.add_argument("--corrected", action="store_true", help="corrected repair and mojibake order")
    parser.add_argument("--strict", action="store_true", help="abort, writing nothing, on unconvertible rows")
    parser.add_argument("--format", default="quoted", choices=("quoted", "plain", "parquet"),
                        help="all-quoted CSV, plain CSV with backslash escapes, or Parquet")
    parser.add_argument("--report-root", help="also write recent books and author counts here")
    parser.add_argument("--report-only", action="store_true",
                        help="write only recent_books and author_counts under TARGET")
    parser.add_argument("--large-files", action="store_true", help="read each file by many tasks")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("books", args)
    if args.report_only:
        books_report_job(spark, args.source, args.target).show()
        return
    run = books_job(spark, args.source, args.target, corrected=args.corrected, strict=args.strict,
                    dialect=args.format, large_files=args.large_files)
    for row in run.profile:
        print(row.asDict())
    if args.report_root:
        books_report(spark, run.cleaned, args.report_root).show()


if __name__ == "__main__":
    main()
