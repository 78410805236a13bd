"""Large CSV files with line breaks inside fields, read by many tasks.

Spark's CSV reader gives each multi-line file to one task, as a task that starts inside the file can't
tell whether the next line break ends a record. It does if the number of quotes before it is even:

1. Spark reads the file's lines in splits, and counts the quotes of each split.
2. A running sum over the splits tells for each whether it starts inside a quoted field.
3. Tasks join the lines of each record. Records that cross a border between splits leave two or more
   pieces, and only those are shuffled.
4. ``from_csv`` parses the records, with the settings of ``scan_csv``.

This holds for the quoted dialect, and for any file in which quotes only enclose fields or are
doubled inside them. A file with an odd number of quotes is refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.sources.csv import QUOTE, scan_csv

_PIECES = "file long, start long, begins boolean, ends boolean, header boolean, record string"
_PIECE_TYPES = (pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string())


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each split. Its first and last may be pieces, which don't begin or don't end in it."""
    split, inside, begins, header = None, False, True, False
    lines: list[str] = []
    found: list[tuple] = []

    def finish(ends: bool) -> None:
        if lines:
            found.append((*split, begins, ends, header, "\n".join(lines)))
            lines.clear()

    def taken() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(_PIECE_TYPES)
        found.clear()
        names = [field.split()[0] for field in _PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _PIECE_TYPES)], names=names)

    for batch in batches:
        for file, start, starts_inside, odd, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, start) != split:
                finish(False)
                split, inside, begins, header = (file, start), starts_inside, not starts_inside, start == 0
            lines.append(line)
            inside ^= odd
            if not inside:
                finish(True)
                begins, header = True, False
        yield taken()
    finish(False)
    yield taken()


def _splits(lines: DataFrame) -> DataFrame:
    """Whether each split, ``file`` and ``start``, begins inside a quoted field."""
    counted = lines.groupBy("file", "path", "start").agg(F.sum("quotes").alias("quotes"))
    file = Window.partitionBy("file")
    before = F.coalesce(F.sum("quotes").over(file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    refused = F.raise_error(F.concat(F.lit("odd number of quotes in "), "path")).cast("boolean")
    inside = F.when(F.sum("quotes").over(file) % 2 == 1, refused).otherwise(before % 2 == 1)
    return counted.select("file", "start", inside.alias("starts_inside"))


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files as text: ``record``, and ``header``, true for the first of each file."""
    source, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit(QUOTE), F.lit("")))
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.xxhash64(source).alias("file"), source.alias("path"), start.alias("start"), quotes.alias("quotes"), "value")
    # One small row for each split, so for some 100 MB of input. A broadcast join keeps the lines' order.
    placed = lines.join(F.broadcast(_splits(lines)), ["file", "start"])
    placed = placed.select("file", "start", "starts_inside", (F.col("quotes") % 2 == 1).alias("odd"), "value")
    pieces = placed.mapInArrow(_join_lines, _PIECES)

    # In each file, in order: the end of an earlier record, then perhaps the beginning of the next one.
    order = Window.partitionBy("file").orderBy("start", "begins")
    numbered = pieces.filter("not (begins and ends)").withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    joined = numbered.groupBy("file", "number").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("start", "record"))).alias("pieces")
    ).select("header", F.array_join("pieces.record", "\n").alias("record"))
    return pieces.filter("begins and ends").select("header", "record").union(joined)


def scan_csv_splits(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of ``scan_csv``, with each file read by as many tasks as it has splits.

    Reads the input twice, once only to count quotes. Without a schema all columns are strings
    named from the header. A file whose header differs is an error. The rows come in no set order.
    """
    if schema is None:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in scan_csv(spark, path).columns])
    names = [field.name for field in schema.fields]
    options = {"quote": QUOTE, "escape": QUOTE}

    def parsed(kinds: list[str]):
        ddl = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
        return F.from_csv("record", ddl, options)

    records = csv_records(spark, path).withColumn("record", F.regexp_replace("record", r"\r\z", "")).filter("record != ''")
    header = parsed(["string"] * len(names))
    given = F.array(*(F.lower(header.getField(name)) for name in names))
    differs = F.when(given != F.lit([name.lower() for name in names]), F.raise_error(F.concat(F.lit("the header differs: "), "record")).cast("boolean"))
    rows = records.filter(~F.when(F.col("header"), F.coalesce(differs, F.lit(True))).otherwise(False))
    return rows.select(parsed([field.dataType.simpleString() for field in schema.fields]).alias("row")).select("row.*")
