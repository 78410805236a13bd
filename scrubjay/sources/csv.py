"""CSV in the two dialects the jobs use.

* The *quoted* dialect is the jobs' own: a header, every field in double quotes, inner
  quotes doubled, fields free to span lines. It is used for reading raw files and for the
  cleaned outputs.
* The *plain* dialect is Spark's default writer: quotes only where needed and a backslash
  before inner quotes. It must be read back with a backslash escape.

Both writers trim characters up to U+0020 from the ends of values by default, and an empty
string reads back as NULL. ``trim=False`` keeps outer blanks for exact round trips.

A CSV file read with multi-line fields cannot be split, so each file is one task; large
inputs should arrive as many files, or be landed once as Parquet (``sources.landing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = '"'
BACKSLASH = "\\"


def _reader(spark: SparkSession, escape: str, multiline: bool, options: dict[str, str] | None):
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", QUOTE)
        .option("escape", escape)
        .option("enforceSchema", False)  # a file whose header differs is an error, not matched by position
        .options(**(options or {}))
    )


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read quoted-dialect CSV with a header.

    Without a schema every column is a string named from the header, whatever the header
    holds, and no inference pass runs. Short rows are padded with NULL and surplus fields
    dropped.
    """
    reader = _reader(spark, QUOTE, multiline, options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_inferred(
    spark: SparkSession,
    path: str | list[str],
    keep_text: tuple[str, ...] = (),
    multiline: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read quoted-dialect CSV with column types inferred from every value.

    Inference costs one extra pass over the input. A column with any non-numeric value
    becomes a string. Columns named in ``keep_text`` are read as strings whatever their
    values, so key columns such as ISBNs keep leading zeros.
    """
    inferred = _reader(spark, QUOTE, multiline, options).option("inferSchema", True).csv(path).schema
    keep = {name.lower() for name in keep_text}
    if not any(field.name.lower() in keep for field in inferred.fields):
        return _reader(spark, QUOTE, multiline, options).schema(inferred).csv(path)
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name.lower() in keep else f
        for f in inferred.fields
    ]
    return _reader(spark, QUOTE, multiline, options).schema(T.StructType(fields)).csv(path)


def scan_csv_plain(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read plain-dialect CSV (backslash escapes), as written by ``sink_csv``."""
    reader = _reader(spark, BACKSLASH, multiline, None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Times keep their microseconds. The readers take times with any number of digits.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _trim_options(trim: bool) -> dict[str, str]:
    if trim:
        return {}
    return {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_quoted_writer(df: DataFrame, trim: bool = True):
    """A writer for the quoted dialect, replacing earlier output at its target."""
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", QUOTE)
        .option("escape", QUOTE)
        .options(**EXACT_TIMES, **_trim_options(trim))
    )


def sink_csv_quoted(df: DataFrame, path: str, trim: bool = True) -> None:
    """Write the jobs' output dialect: header, every field quoted, inner quotes doubled."""
    csv_quoted_writer(df, trim).csv(path)


#: Stands for NULL in exact CSV. A text of backslashes and an N gets one backslash more in the file.
NULL_MARK = "\\N"
_LIKE_MARK = r"^(\\+N)\z"


def _replace_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [field.name for field in df.schema.fields if field.dataType == T.StringType()]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement) for name in texts})


def sink_csv_exact(df: DataFrame, path: str) -> None:
    """Write the quoted dialect so that outer blanks, empty strings and NULLs can be told apart."""
    csv_quoted_writer(_replace_texts(df, _LIKE_MARK, r"\\$1"), trim=False).option("nullValue", NULL_MARK).option("emptyValue", "").csv(path)


def scan_csv_exact(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read what ``sink_csv_exact`` wrote, value for value."""
    rows = scan_csv(spark, path, schema, options={"nullValue": NULL_MARK, "emptyValue": ""})
    return _replace_texts(rows, r"^\\(\\+N)\z", "$1")


def sink_csv(df: DataFrame, path: str) -> None:
    """Write plain CSV: header, minimal quoting, backslash before inner quotes."""
    df.write.mode("overwrite").option("header", True).options(**EXACT_TIMES).csv(path)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in order: ``column`` and its Spark ``data_type`` name."""
    rows = [(field.name, field.dataType.simpleString()) for field in df.schema.fields]
    return spark.createDataFrame(rows, "column string, data_type string")
