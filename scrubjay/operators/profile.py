"""Table profiles: row counts, NULL counts and shares, distinct counts, and how values are spread.

Each profile is one aggregation over the table, so the input is scanned once however many
columns are profiled, and only the columns profiled are read. The one-row result is then
turned into one row per column without leaving the JVM.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Size of the distinct-count sketches: 2^14 HyperLogLog buckets, about 8 KB per column and
# a relative standard error near 0.8%, so an error of 5% lies about six deviations out.
SKETCH_LG_K = 14

#: Percentiles of a value profile.
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A rank is wrong by at most one part in this many.
RANK_ACCURACY = 10_000
# Values whose counts a frequent-value sketch keeps; a count is wrong by less than 0.03% of all values.
TRACKED_VALUES = 10_000


def _columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    return list(df.columns if cols is None else cols)


def _named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def _null_count(name: str) -> Column:
    return F.count_if(_named(name).isNull())


def _pct(nulls: str, rows: str) -> Column:
    """floor(100 * nulls / rows) in exact integer arithmetic; NULL for an empty table.

    ``nulls`` and ``rows`` name non-negative count columns of the one-row aggregate.
    """
    return F.when(F.col(rows) > 0, F.expr(f"({nulls} * 100) div {rows}").cast("int"))


def _per_column(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Explode a one-row aggregate into one row per profiled column."""
    return agg_row.select(F.inline(F.array(*entries)))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row: ``row_count``, ``distinct_count`` (NULL counted as one value) and
    ``extra_rows``, the rows beyond one per distinct value.

    Spark removes duplicate keys per partition before the shuffle, so a key that holds a
    large share of the rows does not overload one task.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(_named(col))).alias("distinct_count"),
    ).withColumn("extra_rows", F.col("row_count") - F.col("distinct_count"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column`` and ``null_count``."""
    names = _columns(df, cols)
    agg_row = df.agg(*[_null_count(c).alias(f"n{i}") for i, c in enumerate(names)])
    return _per_column(
        agg_row,
        [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(names)],
    )


def null_percentages(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column`` and ``null_pct``, the whole percentage of NULLs."""
    names = _columns(df, cols)
    agg_row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[_null_count(c).alias(f"n{i}") for i, c in enumerate(names)],
    )
    return _per_column(
        agg_row,
        [
            F.struct(F.lit(c).alias("column"), _pct(f"n{i}", "rows").alias("null_pct"))
            for i, c in enumerate(names)
        ],
    )


def null_share_metrics(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Aggregates ``rows`` and ``nulls_<i>`` per column, for ``observe`` or ``agg``."""
    return [F.count(F.lit(1)).alias("rows")] + [
        _null_count(c).alias(f"nulls_{i}") for i, c in enumerate(cols)
    ]


def null_percentage_rows(values: dict, cols: Sequence[str]) -> list[Row]:
    """``(column, null_pct)`` rows from the values of ``null_share_metrics``."""
    rows = values["rows"]
    return [
        Row(column=c, null_pct=(values[f"nulls_{i}"] * 100) // rows if rows else None)
        for i, c in enumerate(cols)
    ]


def profile_table(df: DataFrame, key: str | None = None, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``column``, ``data_type``, ``row_count``, ``null_count``, ``null_pct``,
    and, when ``key`` is given, ``distinct_count`` (on the key's row only; NULL elsewhere).

    The counters need one scan, and the distinct count one of the key column.
    """
    names = _columns(df, cols)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")] + [_null_count(c).alias(f"n{i}") for i, c in enumerate(names)]
    agg_row = df.agg(*aggs)
    if key is not None:  # apart from the counters, so that only the key is shuffled; both are one row
        distinct_keys = df.select(_named(key).alias("key")).distinct().agg(F.count(F.lit(1)).alias("distinct"))
        agg_row = agg_row.join(distinct_keys)
    entries = []
    for i, c in enumerate(names):
        fields = [
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col("rows").alias("row_count"),
            F.col(f"n{i}").alias("null_count"),
            _pct(f"n{i}", "rows").alias("null_pct"),
        ]
        if key is not None:
            distinct = F.col("distinct") if c == key else F.lit(None).cast("bigint")
            fields.append(distinct.alias("distinct_count"))
        entries.append(F.struct(*fields))
    return _per_column(agg_row, entries)


def distinct_estimate(col: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, as a double.

    Each task builds a HyperLogLog sketch in place and the sketches are merged, so the
    cost is one scan and a few kilobytes per column whatever the data size, and repeated
    values never raise the estimate.
    """
    has_empty = F.coalesce(F.max(F.when(col.cast("string") == "", 1).otherwise(0)), F.lit(0))  # sketches skip ''
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double") + has_empty


def approx_distinct(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                    lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row of distinct-count estimates (as doubles) for the given columns."""
    aliases = list(names) if names is not None else [f"{c}_estimate" for c in cols]
    return df.agg(*[distinct_estimate(_named(c), lg_k).alias(a) for c, a in zip(cols, aliases)])


def profile_approx(df: DataFrame, cols: Sequence[str] | None = None, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per column: ``column``, exact ``row_count`` and ``null_count``, and
    ``distinct_estimate``, an estimate of the distinct non-NULL values."""
    names = _columns(df, cols)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(names):
        aggs.append(_null_count(c).alias(f"n{i}"))
        aggs.append(distinct_estimate(_named(c), lg_k).alias(f"d{i}"))
    agg_row = df.agg(*aggs)
    return _per_column(
        agg_row,
        [
            F.struct(
                F.lit(c).alias("column"),
                F.col("rows").alias("row_count"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"d{i}").alias("distinct_estimate"),
            )
            for i, c in enumerate(names)
        ],
    )


def value_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """How the numbers of each column of type double (or of ``cols``) are spread, one row per column.

    ``filled`` counts the values that are neither NULL nor NaN, the only ones that are used; ``lowest`` and
    ``highest`` are exact. Percentiles are values of the column within 0.1 points of their rank, and
    ``common_value`` with its ``common_count`` is within 0.1% of ``filled`` of the most common one. Both come
    from sketches that tasks build in place, so the cost is one scan however skewed the values are.
    """
    names = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"] if cols is None else list(cols)
    # Adding 0.0 makes one value of the two zeros.
    numbers = df.select(*(F.nullif(_named(c).cast("double"), F.lit(float("nan"))).alias(f"v{i}") + 0.0 for i, c in enumerate(names))).toDF(
        *(f"v{i}" for i in range(len(names))))
    aggs, entries = [], []
    ranks = ", ".join(str(p / 100) for p in PERCENTILES)
    for i, name in enumerate(names):
        aggs += [
            F.count(f"v{i}").alias(f"n{i}"),
            F.min(f"v{i}").alias(f"low{i}"),
            F.max(f"v{i}").alias(f"high{i}"),
            F.expr(f"percentile_approx(v{i}, array({ranks}), {RANK_ACCURACY})").alias(f"p{i}"),
            F.expr(f"approx_top_k(v{i}, 1, {TRACKED_VALUES}) FILTER (WHERE v{i} IS NOT NULL)").alias(f"top{i}"),
        ]
        common = F.get(f"top{i}", F.lit(0))
        entries.append(F.struct(
            F.lit(name).alias("column"),
            F.col(f"n{i}").alias("filled"),
            F.col(f"low{i}").alias("lowest"),
            *(F.get(f"p{i}", F.lit(at)).alias(f"p{percent:02d}") for at, percent in enumerate(PERCENTILES)),
            F.col(f"high{i}").alias("highest"),
            common["item"].alias("common_value"),
            common["count"].alias("common_count"),
        ))
    return _per_column(numbers.agg(*aggs), entries)


def main(argv: list[str] | None = None) -> None:
    """``PATH [--csv] [--key COL] [--approx | --values]``: profile any Parquet or CSV table."""
    from scrubjay.session import add_storage_arguments, job_session
    from scrubjay.sources.csv import scan_csv

    parser = argparse.ArgumentParser(description="Profile a table: types, rows, NULLs, distinct values.")
    parser.add_argument("path")
    parser.add_argument("--csv", action="store_true", help="read quoted-dialect CSV (all text) instead of Parquet")
    parser.add_argument("--key", help="column whose exact distinct count to report")
    parser.add_argument("--approx", action="store_true", help="estimate distinct values of every column")
    parser.add_argument("--values", action="store_true", help="show extremes, percentiles and the most common value of numbers")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("profile", args)
    df = scan_csv(spark, args.path) if args.csv else spark.read.parquet(args.path)
    if args.values:
        result = value_profile(df)
    else:
        result = profile_approx(df) if args.approx else profile_table(df, key=args.key)
    result.show(len(df.columns), truncate=False)


if __name__ == "__main__":
    main()
