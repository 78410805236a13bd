"""General string and array helpers used by the cleaning rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(col: Column, parts) -> Column:
    """True when the value contains any of the literal ``parts`` (a byte-level search)."""
    tests = [col.contains(p) for p in parts]
    return reduce(lambda acc, t: acc | t, tests[1:], tests[0])


def split_string(col: Column, pattern: str) -> Column:
    """Split at every match of a Java regular expression, keeping every empty part,
    trailing ones included."""
    return F.split(col, pattern, -1)


def array_size(arr: Column) -> Column:
    """Number of elements; NULL for a NULL array whatever the session's legacy settings."""
    return F.when(arr.isNotNull(), F.size(arr))


def replace_regex(col: Column, pattern: str, repl: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(col, pattern, repl)


def delete_chars(col: Column, chars: str) -> Column:
    """Delete every occurrence of each listed character.

    Values holding none of them are passed through after a byte search, without the
    per-character rebuild that ``translate`` does.
    """
    return F.when(contains_any(col, list(chars)), F.translate(col, chars, "")).otherwise(col)


def trim_spaces(col: Column) -> Column:
    """Strip outer spaces (U+0020 only; tabs and other blanks stay)."""
    return F.trim(col)


def upper_case(col: Column) -> Column:
    return F.upper(col)


def title_case(col: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    return F.initcap(col)
