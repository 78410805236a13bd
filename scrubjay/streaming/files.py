"""Cleaning and landing jobs over CSV files as they land in a folder.

A file stream needs its schema up front; the catalogue and reader schemas are fixed, and
landing takes the header of the files already present. New files are picked up in order
of arrival, ``max_files`` per batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrubjay.plans.books import RAW_BOOK_COLUMNS, clean_books, rename_books
from scrubjay.plans.users import clean_users, rename_users
from scrubjay.sources.csv import QUOTE, scan_csv
from scrubjay.sources.landing import landed_counts
from scrubjay.streaming.common import append_files, batch_options

# Reader accounts as landed in CSV files.
USERS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.DoubleType()),
])


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


BOOKS_CSV_SCHEMA = text_schema(RAW_BOOK_COLUMNS)


def csv_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
               max_files: int | None = None) -> DataFrame:
    """New CSV files in ``source_dir`` in the quoted dialect, ``max_files`` per batch."""
    return (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", QUOTE)
        .option("escape", QUOTE)
        .option("enforceSchema", False)
        .options(**batch_options(max_files))
        .csv(source_dir)
    )


def header_schema(spark: SparkSession, source_dir: str, schema: T.StructType) -> T.StructType:
    """``schema`` under the names that the files in ``source_dir`` use, if there are any yet."""
    try:
        names = landing_columns(spark, source_dir)
    except ValueError:
        return schema
    if len(names) != len(schema):
        raise RuntimeError(f"files in {source_dir} have {len(names)} columns, not {len(schema)}")
    return T.StructType([T.StructField(name, field.dataType) for name, field in zip(names, schema)])


def books_stream_clean(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                       corrected: bool = False, max_files: int | None = None,
                       processing_time: str | None = None):
    """Clean catalogue CSV files as they land and append the rows to ``target``."""
    books = rename_books(csv_stream(spark, source_dir, header_schema(spark, source_dir, BOOKS_CSV_SCHEMA), max_files))
    return append_files(clean_books(books, corrected=corrected), target, checkpoint,
                        processing_time=processing_time, name="books_clean")


def users_stream_locations(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                           max_files: int | None = None,
                           processing_time: str | None = None):
    """Cast ages and split locations of reader CSV files as they land; append to ``target``."""
    users = rename_users(csv_stream(spark, source_dir, header_schema(spark, source_dir, USERS_CSV_SCHEMA), max_files))
    return append_files(clean_users(users), target, checkpoint, processing_time=processing_time,
                        name="users_locations")


def landing_columns(spark: SparkSession, source_dir: str) -> list[str]:
    """Column names from the header of the CSV files already in ``source_dir``."""
    try:
        return scan_csv(spark, source_dir).schema.fieldNames()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise ValueError(
            f"no CSV header to read in {source_dir}; pass the dataset's columns explicitly"
        ) from error


def start_raw_landing(spark: SparkSession, sources: Mapping[str, str], raw_root: str, checkpoint_root: str,
                      max_files: int | None = None,
                      processing_time: str | None = None,
                      columns: Mapping[str, list[str]] | None = None) -> dict[str, StreamingQuery]:
    """Start landing each dataset's new CSV files into ``<raw_root>/<name>``, every column
    as text; return the streams by dataset name.

    Each dataset has its own checkpoint under ``checkpoint_root``. Column names come from
    ``columns`` when given for a dataset, else from the header of the files already in its
    source folder (a stream started before any file lands needs them given). Without
    ``processing_time`` each stream catches up and stops before the next one starts.
    """
    queries = {}
    for name, source_dir in sources.items():
        names = list((columns or {}).get(name) or landing_columns(spark, source_dir))
        stream = csv_stream(spark, source_dir, text_schema(names), max_files)
        queries[name] = append_files(stream, f"{raw_root.rstrip('/')}/{name}",
                                     f"{checkpoint_root.rstrip('/')}/{name}",
                                     processing_time=processing_time, name=f"land_{name}")
    return queries


def raw_stream_landing(spark: SparkSession, sources: Mapping[str, str], raw_root: str, checkpoint_root: str,
                       max_files: int | None = None,
                       columns: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Land every CSV file that has arrived, for each dataset, and report the landed tables
    as ``(table_name, row_count)``. A rerun on the same checkpoints lands only new files."""
    start_raw_landing(spark, sources, raw_root, checkpoint_root, max_files, None, columns)
    return landed_counts(spark, {name: f"{raw_root.rstrip('/')}/{name}" for name in sources})
