"""Correction of misspelt values, given how many readers use each value.

A value is taken for a misspelling if it is one edit away from one that many more readers use. One edit
inserts, deletes or replaces a character, or swaps two neighbours. Comparing all values isn't needed:
each value is listed under keys that leave out what one edit changes, so that two values share a key
exactly if they are one edit apart. Under each key only the value with most readers matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter values are left alone: one edit changes too much of them.
MIN_LENGTH = 5
#: How many times as many readers the right spelling must have.
MIN_RATIO = 10


def _cut(value: Column, at: Column, length: int) -> tuple[Column, Column]:
    """What stands before position ``at``, and after the ``length`` characters there."""
    return F.substring(value, F.lit(1), at - 1), F.substring(value, at + length, F.char_length(value))


def _keys(value: Column) -> tuple[Column, Column]:
    """The keys under which a value can be found, and those under which its neighbours can be.

    ``r``: one character at a place replaced; ``s``: two neighbours at a place swapped. Of a longer and
    a shorter value, the longer one is found under ``l`` and looks under ``k``.
    """
    places = F.sequence(F.lit(1), F.char_length(value))

    def keyed(kind: str, at: Column, *parts: Column) -> Column:
        return F.concat(F.lit(kind), at.cast("string"), F.lit(":"), *parts)

    replaced = F.transform(places, lambda at: keyed("r", at, *_cut(value, at, 1)))

    def swapped_at(at: Column) -> Column:
        pair = F.array_sort(F.array(F.substring(value, at, F.lit(1)), F.substring(value, at + 1, F.lit(1))))
        before, after = _cut(value, at, 2)
        return keyed("s", at, F.array_join(pair, ""), before, after)

    swapped = F.transform(F.filter(places, lambda at: at < F.char_length(value)), swapped_at)
    shorter = F.array_distinct(F.transform(places, lambda at: F.concat(*_cut(value, at, 1))))
    found = F.concat(replaced, swapped, F.array(F.concat(F.lit("k"), value)), F.transform(shorter, lambda x: F.concat(F.lit("l"), x)))
    looked = F.concat(replaced, swapped, F.array(F.concat(F.lit("l"), value)), F.transform(shorter, lambda x: F.concat(F.lit("k"), x)))
    return found, looked


def find_misspellings(counted: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The misspelt ones of ``scope, value, readers``, as ``scope, value, correct``.

    Only values of one scope are compared. Of several right spellings that with most readers counts,
    and of equal ones the smallest. NULLs and empty values are neither wrong nor right.
    """
    keys = counted.filter("value != ''")
    found, looked = _keys(F.col("value"))
    rank = F.struct((-F.col("readers")).alias("order"), F.col("value").alias("correct"))
    best = keys.select(*scope, F.explode(found).alias("key"), rank.alias("best")).groupBy(*scope, "key").agg(F.min("best").alias("best"))
    looking = keys.filter(F.char_length("value") >= MIN_LENGTH).select(*scope, "value", "readers", F.explode(looked).alias("key"))
    # A value has many keys, so a plan's estimate of their size is far too low to send either side to every task.
    near = looking.join(best.hint("merge"), [*scope, "key"]).filter(-F.col("best.order") >= MIN_RATIO * F.col("readers"))
    return near.groupBy(*scope, "value").agg(F.min("best").alias("best")).select(*scope, "value", "best.correct")


def correct_spelling(df: DataFrame, column: str, reader: str, scope: Sequence[str] = (), ignored: str | None = None) -> DataFrame:
    """``df`` with misspelt values of ``column`` replaced; every row stays, in no set order.

    Readers are the distinct values of ``reader``. ``ignored`` stands for a missing value. It is neither
    replaced nor a replacement. A row with a NULL in the scope keeps its value.
    """
    values = df.select(*scope, F.col(column).alias("value"), F.col(reader).alias("reader")).filter(F.col("value") != F.lit(ignored or ""))
    counted = values.distinct().groupBy(*scope, "value").agg(F.count("reader").alias("readers"))
    wrong = find_misspellings(counted, scope).withColumnRenamed("value", column)
    corrected = F.coalesce("correct", F.col(column)).alias(column)
    return df.join(wrong, [*scope, column], "left").select(*(corrected if name == column else F.col(name) for name in df.columns))
