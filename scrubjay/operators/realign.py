"""Rows whose fields stand in the wrong columns, put back by what the columns usually hold.

A stray separator cuts a field in two and moves the later ones right; a field that was left out moves
them left. Each column gets a profile: how often it holds each word, with all digits alike. The profiles
are learned from the table itself, damaged rows included, as long as most rows are sound. A row is then
aligned with the columns by dynamic programming. It may leave columns out and join the pieces of one
column, at a price for each, and takes the alignment whose fields suit their columns best.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are counted by hash, so that a profile has a fixed size.
WORD_GROUPS = 1 << 14
#: Price of a column left out and of a joined piece, and the most that one unlikely field costs.
CHANGE_COST, LARGEST_COST = 6.0, 12.0


def _words(value: Column) -> Column:
    """Numbers of a value's words, and one for how many there are; none for NULL."""
    words = F.regexp_extract_all(F.regexp_replace(value, "[0-9]", "9"), F.lit(r"([\p{L}\p{N}]+)"))
    marked = F.concat(words, F.array(F.concat(F.lit("#"), F.size(words).cast("string"))))
    groups = F.transform(marked, lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_GROUPS)).cast("int"))
    return F.coalesce(groups, F.array().cast("array<int>"))


def learn_profiles(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """For each group of words and each column the logarithm of the group's share in it."""
    fields = F.posexplode(F.array(*(_words(F.col(name)) for name in columns))).alias("column", "words")
    counted = df.select(fields).select("column", F.explode("words").alias("word")).groupBy("word", "column").count().toArrow()
    counts = np.full((WORD_GROUPS, len(columns)), 0.1)
    counts[counted["word"].to_numpy(), counted["column"].to_numpy()] += counted["count"].to_numpy()
    return np.log(counts / counts.sum(0))


def suitability(words: pa.Array, profiles: np.ndarray) -> np.ndarray:
    """How well each field of each row suits each column: 0 for surely, below 0 for less."""
    fields = words.flatten()
    lengths = fields.value_lengths().to_numpy()
    sums = np.vstack([np.zeros(profiles.shape[1]), np.cumsum(profiles[fields.flatten().to_numpy()], 0)])
    ends = np.cumsum(lengths)
    fit = sums[ends] - sums[ends - lengths]
    fit -= np.logaddexp.reduce(fit, 1)[:, None]
    fit[lengths == 0] = 0
    return np.maximum(fit, -LARGEST_COST).reshape(len(words), -1, profiles.shape[1])


def best_alignments(fit: np.ndarray, missing: np.ndarray, joined: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the first field that belongs there, from 0, and how many do.

    ``missing`` marks fields without a value. Only the column ``joined`` takes more than one field. Columns
    that find no field left at the end cost nothing, and neither do missing fields left over there.
    """
    rows, fields, columns = fit.shape
    score = np.full((rows, fields + 1, columns + 1), -np.inf)
    taken = np.zeros(score.shape, "i8")  # fields that the last column took
    score[:, 0, 0] = 0
    for column in range(columns):
        for used in range(fields + 1):
            for count in range(used + 1 if column == joined else min(used, 1) + 1):
                start = used - count
                gain = fit[:, start:used, column].sum(1) - CHANGE_COST * max(count - 1, 0)
                if count > 1:  # a missing field is no piece of another one
                    gain = np.where(missing[:, start:used].any(1), -np.inf, gain)
                if count == 0 and used < fields:
                    gain = gain - CHANGE_COST
                new = score[:, start, column] + gain
                # On equal terms a column takes its own field.
                better = new >= score[:, used, column + 1] if count == 1 else new > score[:, used, column + 1]
                score[better, used, column + 1], taken[better, used, column + 1] = new[better], count
    left_over = np.cumsum(~missing[:, ::-1], 1)[:, ::-1] > 0  # a value at this field or later
    final = np.where(np.hstack([left_over, np.zeros((rows, 1), bool)]), -np.inf, score[:, :, columns])
    used = fields - final[:, ::-1].argmax(1)
    first, count = np.zeros((rows, columns), "i4"), np.zeros((rows, columns), "i4")
    for column in reversed(range(columns)):
        count[:, column] = taken[np.arange(rows), used, column + 1]
        used = used - count[:, column]
        first[:, column] = used
    return first, count


def align_rows(df: DataFrame, columns: Sequence[str], joined: str, profiles: np.ndarray) -> DataFrame:
    """``df`` with the values of ``columns`` where the profiles say they belong."""

    @F.arrow_udf("struct<first: array<int>, count: array<int>>")
    def place(words: pa.Array, missing: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.struct({"first": pa.list_(pa.int32()), "count": pa.list_(pa.int32())}))
        gaps = missing.flatten().to_numpy(zero_copy_only=False).reshape(len(missing), -1)
        found = best_alignments(suitability(words, profiles), gaps, list(columns).index(joined))
        offsets = pa.array(np.arange(len(words) + 1) * len(columns), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(x.ravel())) for x in found], names=["first", "count"])

    values = [F.col(name) for name in columns]
    placed = df.withColumn("places found", place(F.array(*map(_words, values)), F.array(*(value.isNull() for value in values))))
    fields = F.array(*values)

    def value(at: int) -> Column:
        first, count = F.get("places found.first", F.lit(at)), F.get("places found.count", F.lit(at))
        return F.when(count == 1, F.get(fields, first)).when(count > 1, F.array_join(F.slice(fields, first + 1, count), " "))

    return placed.withColumns({name: value(at) for at, name in enumerate(columns)}).drop("places found")


def realign_rows(df: DataFrame, columns: Sequence[str], joined: str) -> DataFrame:
    """Put the fields of moved rows back into ``columns``, text columns in their right order.

    Pieces of ``joined`` are joined by one blank; fields that were lost or left out are NULL. Every row
    stays, sound ones unchanged, and so do other columns. Profiles are learned twice, the second time
    from rows already put back, so ``df`` is read three times.
    """
    profiles = learn_profiles(df, columns)
    profiles = learn_profiles(align_rows(df, columns, joined, profiles), columns)
    return align_rows(df, columns, joined, profiles)
