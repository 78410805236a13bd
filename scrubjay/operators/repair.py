"""Repair of catalogue rows whose title and author were fused into one field.

In a shifted row the title field holds ``title\\";author"`` and every later field sits one
column to the left: the author field holds the year, the year field the publisher, and so
on. The mark is an author of four ASCII digits, which a line break may follow. All output columns are computed in
one projection from the original row's values, so no assignment sees another's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.casts import cast_string_int
from scrubjay.functions.strings import split_string
from scrubjay.functions.text import strip_quotes
from scrubjay.operators.relational import array_item

# Separator a shifted row leaves between the title and the author: double quote, semicolon.
FIELD_SEPARATOR = '";'

# An author of exactly four ASCII digits, the whole value.
FOUR_DIGITS = r"^[0-9]{4}\z"

# The year that a shifted row holds as its author. A file with other line ends than its last
# field expects leaves one of them behind it.
SHIFTED_YEAR = r"^[0-9]{4}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z"


def separator_pattern() -> str:
    """Java regular expression matching the separator literally."""
    return "\\Q" + FIELD_SEPARATOR + "\\E"


def is_four_digit(col: Column) -> Column:
    """True when the value is exactly four ASCII digits; NULL for NULL."""
    return col.rlike(FOUR_DIGITS)


def has_separator(title: Column) -> Column:
    """True when the title holds the separator; false otherwise, also for NULL."""
    return F.coalesce(title.contains(FIELD_SEPARATOR), F.lit(False))


def fused_parts(title: Column) -> Column:
    """The title split at every separator, empty parts (trailing ones too) kept."""
    return split_string(title, separator_pattern())


def is_shifted(title: Column, author: Column) -> Column:
    """An author of four digits, with at most one line break behind them, whose title is NULL
    or holds the separator; never NULL."""
    return F.coalesce(author.rlike(SHIFTED_YEAR), F.lit(False)) & (title.isNull() | has_separator(title))


def filter_fused_rows(df: DataFrame, col: str = "title") -> DataFrame:
    """Rows whose ``col`` holds the separator (NULL never does)."""
    return df.filter(F.col(col).contains(FIELD_SEPARATOR))


def repair_shifted_rows(df: DataFrame, corrected: bool = False) -> DataFrame:
    """Move the fields of shifted rows back into place; other rows are unchanged.

    For a shifted row: title and author are parts 0 and 1 of the fused title (parts after
    the second are lost; both NULL for a NULL title), year takes the old author, publisher
    the old year and the large URL the old medium URL. The default leaves the small and
    medium URLs where they are and the author as split, as the books job does;
    ``corrected=True`` also moves both URLs back and strips quotes from the author.
    Columns other than the book fields pass through. Expects the cleaned column names
    (title, author, year, publisher, image_url_small/medium/large).
    """
    shifted = is_shifted(F.col("title"), F.col("author"))
    parts = fused_parts(F.col("title"))
    author = F.get(parts, 1)
    if corrected:
        author = strip_quotes(author)

    def moved(value: Column, column: str) -> Column:
        return F.when(shifted, value).otherwise(F.col(column))

    updates = {
        "title": moved(array_item(parts, 0), "title"),  # a split text has a first part
        "author": moved(author, "author"),
        "year": moved(F.col("author"), "year"),
        "publisher": moved(F.col("year"), "publisher"),
        "image_url_large": moved(F.col("image_url_medium"), "image_url_large"),
    }
    if corrected:
        updates["image_url_small"] = moved(F.col("publisher"), "image_url_small")
        updates["image_url_medium"] = moved(F.col("image_url_small"), "image_url_medium")
    return df.withColumns(updates)


def _strict_checks(title: Column, author: Column, year: Column) -> tuple[Column, Column, Column]:
    """(unsplit_shift, repaired year, bad_year) for one row, each never NULL but the year."""
    unsplit = F.coalesce(is_four_digit(author), F.lit(False)) & title.isNotNull() & ~has_separator(title)
    repaired_year = F.when(is_shifted(title, author), author).otherwise(year)
    bad_year = repaired_year.isNotNull() & cast_string_int(repaired_year).isNull()
    return unsplit, repaired_year, bad_year


def strict_reject_count() -> Column:
    """Aggregate: the number of rows a strict books run refuses (cleaned column names)."""
    unsplit, _, bad_year = _strict_checks(F.col("title"), F.col("author"), F.col("year"))
    return F.count_if(unsplit | bad_year)


def strict_rejects(df: DataFrame, key: str = "isbn") -> DataFrame:
    """Rows a strict books run refuses, one per row and failed check: ``key``, ``reason``,
    ``value``.

    * ``unsplit_shift``: a four-digit author but a non-NULL title without the separator,
      so the row looks shifted and cannot be split (value: the author).
    * ``bad_year``: after the repair, a year text that is not a whole number in int range
      (value: the repaired year text).

    The checks are evaluated in one pass with no shuffle.
    """
    author = F.col("author")
    unsplit, repaired_year, bad_year = _strict_checks(F.col("title"), author, F.col("year"))
    checks = F.array(
        F.struct(unsplit.alias("failed"), F.lit("unsplit_shift").alias("reason"), author.alias("value")),
        F.struct(bad_year.alias("failed"), F.lit("bad_year").alias("reason"), repaired_year.alias("value")),
    )
    failed = F.filter(checks, lambda check: check["failed"])
    return (
        df.select(F.col(key), F.explode(failed).alias("check"))
        .select(key, F.col("check.reason").alias("reason"), F.col("check.value").alias("value"))
    )
