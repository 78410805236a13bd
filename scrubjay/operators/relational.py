"""Thin, named forms of the relational steps the jobs use.

Most are a single Spark call; they exist so that jobs read as a list of named steps and so
that the column names and thresholds are arguments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection; names absent from ``df`` are ignored."""
    present = {name.lower() for name in df.columns}
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old.lower() in present})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, or replace existing ones in place, all in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, *cols: ColumnLike) -> DataFrame:
    return df.drop(*cols)


def select_columns(df: DataFrame, *cols: ColumnLike) -> DataFrame:
    return df.select(*cols)


def filter_above(df: DataFrame, col: ColumnLike, threshold) -> DataFrame:
    """Keep rows whose value is strictly above ``threshold``; NULLs are dropped.

    The comparison reaches the Parquet scan as a pushed filter, so row groups whose
    statistics rule them out are skipped.
    """
    return df.filter(_col(col) > F.lit(threshold))


def filter_null(df: DataFrame, col: ColumnLike) -> DataFrame:
    """Keep rows where the column is NULL (empty strings are not NULL)."""
    return df.filter(_col(col).isNull())


def matches_regex(col: ColumnLike, pattern: str) -> Column:
    """Java regular-expression test (NULL for NULL)."""
    return _col(col).rlike(pattern)


def case_when(cond: Column, then, otherwise) -> Column:
    """``then`` where ``cond`` is true; ``otherwise`` where it is false or NULL."""
    then_col = then if isinstance(then, Column) else F.lit(then)
    other_col = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return F.when(cond, then_col).otherwise(other_col)


def array_item(arr: ColumnLike, index: int) -> Column:
    """Zero-based element access that raises when out of range."""
    return _col(arr).getItem(index)


def array_get(arr: ColumnLike, index: int) -> Column:
    """Zero-based element access that gives NULL when out of range."""
    return F.get(_col(arr), index)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """Take ``n`` rows: any ``n`` (scanning stops early), or the first ``n`` by ``order_by``.

    Ordered, Spark plans a per-partition top-``n`` followed by a merge of those small
    lists, so no full sort or shuffle of the input happens.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sort_descending(df: DataFrame, col: ColumnLike, ties: Sequence[ColumnLike] = ()) -> DataFrame:
    """Global sort, largest first; ``ties`` break equal values."""
    return df.orderBy(_col(col).desc(), *ties)


def group_count(df: DataFrame, *keys: ColumnLike, name: str = "count") -> DataFrame:
    """Rows per key, NULL forming its own group.

    Spark counts per partition before the shuffle, so a hot key costs one partial row per
    partition rather than a skewed task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, *keys: ColumnLike, name: str = "count") -> DataFrame:
    """``group_count`` sorted by the count, largest first, equal counts by key.

    The key tie-break makes the order reproducible and, more importantly, lets the range
    partitioning of the global sort split the many groups that share a small count (most
    keys of a large table occur once or twice) across tasks instead of into one.
    """
    ties = [_col(k).asc_nulls_first() for k in keys]
    return sort_descending(group_count(df, *keys, name=name), name, ties)


def top_rows(df: DataFrame, col: ColumnLike, n: int) -> DataFrame:
    """The ``n`` rows with the largest non-NULL ``col``, largest first."""
    return limit_rows(df.filter(_col(col).isNotNull()), n, [_col(col).desc()])
