"""Document fingerprints: bottom-k sketches of word-shingle hashes, in Spark's own functions.

A sketch is the sorted array of the ``k`` smallest distinct 64-bit hashes of a text's word
shingles. The sketch of two parts together is the ``k`` smallest of both sketches, so sketches
of parts, or of whole groups of documents, merge. Resemblance, containment and the number of
distinct shingles are estimated from sketches alone; sets of up to ``k`` shingles give exact
values. The standard error of a resemblance near 0.5 is about ``0.5 / sqrt(k)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes that a sketch keeps.
SKETCH_SIZE = 128
#: Words in a shingle.
SHINGLE_WORDS = 5


def words(text: Column | str) -> Column:
    """Lower-cased words of a text, split at blanks, tabs and line breaks. Null gives none."""
    lowered = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), "")


def sketch(word_list: str, size: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Sketch of a column of words. Fewer words than a shingle count as one; none give ``[]``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(word_list) - (shingle - 1), F.lit(1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(word_list, at, shingle)))
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return F.when(F.size(word_list) > 0, smallest).otherwise(F.array().cast("array<bigint>"))


def with_sketches(df: DataFrame, sketches: dict[str, str], size: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with a sketch of each text column; ``sketches`` maps new columns to text columns.

    Every row stays, repeated rows too. A column that already has a new column's name is replaced.
    """
    # The words are columns of their own first, so that they are split once and not once a shingle.
    split = df.withColumns({f"{name} words": words(F.col(f"`{text}`")) for name, text in sketches.items()})
    done = split.withColumns({name: sketch(f"{name} words", size) for name in sketches})
    return done.drop(*(f"{name} words" for name in sketches))


def merged(left: Column | str, right: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of what two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column | str, right: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1. Two empty sketches give 1."""
    union = merged(left, right, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(left, right)))
    return F.when(F.size(union) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(column: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``, else from the largest hash."""
    largest = F.element_at(column, -1).cast("double") + F.lit(2.0**63)
    estimate = F.round((size - 1) * F.lit(2.0**64) / largest).cast("long")
    return F.when(F.size(column) < size, F.size(column).cast("long")).otherwise(estimate)


def containment(part: Column | str, whole: Column | str, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too, 0 to 1. An empty part gives 1."""
    shared = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, size)))


def compare_texts(df: DataFrame, text: str, others: dict[str, str], size: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with ``fingerprint`` of ``text``, and for each other text its fingerprint and likeness.

    ``others`` maps a name to a text column; the new columns are ``<name>_fingerprint`` and
    ``near_<name>``. Fingerprints are strings of comma-separated hashes; equal texts have equal
    ones. Null counts as an empty text.
    """
    named = {"fingerprint": text} | {f"{name}_fingerprint": column for name, column in others.items()}
    sketched = with_sketches(df, named, size)
    near = {f"near_{name}": resemblance("fingerprint", f"{name}_fingerprint", size) for name in others}
    return sketched.withColumns(near).withColumns(
        {name: F.concat_ws(",", F.col(name).cast("array<string>")) for name in named}
    )
