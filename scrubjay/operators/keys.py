"""Finding keys: the smallest sets of columns that tell all different rows of a table apart.

Two different rows that are equal in some columns prove that these columns are no key: every key holds at
least one of the columns in which the two differ. The search collects such differences, takes the
smallest sets of columns that meet all of them, and tests these sets on the whole table. A set that fails
gives new differences. Of a large table, a part is searched first, as two rows there prove as much. What
passes is exact; no set is taken for a key by a sample or an estimate.

Usage::

    spark-submit --py-files scrubjay.zip scrubjay/operators/keys.py TABLE [TABLE ...]
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_parquet, sink_parquet

#: Sets of columns that are tested in one pass over the table.
SETS_AT_ONCE = 48
#: Pairs of rows that a failed set may give to the search in one pass. More only save passes.
PAIRS_OF_SET = 500
#: Most sets fail on a part of a large table already: for each of three columns, the rows with some of its values, about so many.
PART_ROWS = 200_000
#: Rows that one task compares, counted once for each set.
TASK_ROWS = 1_000_000

KEY_COLUMNS = "table_name string, key_columns string, key_size int, distinct_rows bigint"


def smallest_covers(differences: set[frozenset[int]]) -> list[tuple[int, ...]]:
    """All smallest sets that share a member with every difference, none of which may be empty."""
    needed = [d for d in sorted(differences, key=len) if not any(other < d for other in differences)]
    size, partial = 0, {frozenset()}
    while True:
        found = {chosen for chosen in partial if all(chosen & d for d in needed)}
        if found:
            return sorted(tuple(sorted(chosen)) for chosen in found)
        size += 1
        partial = {chosen | {member} for chosen in partial for member in next(d for d in needed if not chosen & d)}


def _kept(df: DataFrame, name: str) -> DataFrame:
    work = run_dir(df.sparkSession, name)
    sink_parquet(df, work)
    return scan_parquet(df.sparkSession, work)


def _digest(*names: str) -> Column:
    """A number for the values of some columns. NULLs don't change a hash, so their places are hashed too."""
    return F.xxhash64(*names, *(F.isnull(name) for name in names))


def _by_variety(rows: DataFrame, width: int, count: int) -> list[int]:
    """Columns by how rare their most common value is, rarest first, as found in some of the rows.

    The order only decides how rows are dealt over tasks, and which are looked at first.
    """
    some = rows.filter(F.pmod(F.xxhash64("row"), F.lit(count // PART_ROWS + 1)) == 0)
    values = F.array(*(F.struct(F.lit(i).alias("column"), _digest(f"c{i}").alias("value")) for i in range(width)))
    most = some.select(F.inline(values)).groupBy("column", "value").count().groupBy("column").agg(F.max("count")).collect()
    common = dict(map(tuple, most))
    return sorted(range(width), key=lambda i: (common.get(i, 0), i))


def _alike(rows: DataFrame, sets: dict[int, tuple[int, ...]], dealt_by: int, count: int) -> DataFrame:
    """``set, one, other``: different rows that agree in a set of columns, by its digest.

    All sets hold the column ``dealt_by``. Rows that agree in a set agree in this column, so they
    are dealt over tasks once for all sets.
    """
    tasks = count * len(sets) // TASK_ROWS + 2  # with one each, the tests for all columns would share a task
    dealt = F.pmod(_digest(f"c{dealt_by}"), F.lit(tasks * 100)).cast("int").alias("dealt")
    needed = sorted({i for chosen in sets.values() for i in chosen})
    rows = rows.select("row", dealt, *(f"c{i}" for i in needed)).repartition(tasks, "dealt")
    digests = F.array(*(F.struct(F.lit(n).alias("set"), _digest(*(f"c{i}" for i in chosen)).alias("digest")) for n, chosen in sets.items()))
    groups = rows.select("row", "dealt", F.inline(digests)).groupBy("dealt", "set", "digest").agg(F.min("row").alias("one"), F.max("row").alias("other"))
    return groups.filter("one != other").select("set", "one", "other")


def _differing(rows: DataFrame, pairs: DataFrame, width: int) -> list[tuple[int, frozenset[int]]]:
    """For pairs of rows, ``set`` and the columns in which the two differ."""
    names = [f"c{i}" for i in range(width)]
    # At most SETS_AT_ONCE * PAIRS_OF_SET pairs of row numbers, whatever the table's size.
    pairs = _kept(pairs, "key-pairs")
    ends = pairs.select("set", "one", "other", F.explode(F.array("one", "other")).alias("row"))
    whole = rows.join(F.broadcast(ends), "row").groupBy("set", "one", "other").agg(
        F.min_by(F.struct(*names), "row").alias("a"), F.max_by(F.struct(*names), "row").alias("b"))
    differ = F.array_compact(F.array(*(F.when(~F.col(f"a.{n}").eqNullSafe(F.col(f"b.{n}")), i) for i, n in enumerate(names))))
    return [(number, frozenset(columns)) for number, columns in whole.select("set", differ).distinct().collect()]


def _differences(rows: DataFrame, sets: list[tuple[int, ...]], order: list[int], count: int) -> dict[tuple[int, ...], set[frozenset[int]]]:
    """For each set of columns that isn't a key, the columns in which some rows with equal ones differ."""
    together: dict[int, dict[int, tuple[int, ...]]] = {}
    for number, chosen in enumerate(sets):
        together.setdefault(min(chosen, key=order.index), {})[number] = chosen
    alike = reduce(DataFrame.union, (_alike(rows, some, column, count) for column, some in together.items()))
    drawn = alike.groupBy("set", F.pmod("one", F.lit(PAIRS_OF_SET)).alias("draw")).agg(F.min_by("other", "one").alias("other"), F.min("one").alias("one"))
    found = _differing(rows, drawn.select("set", "one", "other"), len(order))
    result: dict[tuple[int, ...], set[frozenset[int]]] = {}
    for number, columns in found:
        if not columns & set(sets[number]):
            result.setdefault(sets[number], set()).add(columns)
    # Different values can have one digest. Where nothing else was found, the values themselves decide.
    for chosen in {sets[number] for number, _ in found} - set(result):
        groups = rows.groupBy(*(f"c{i}" for i in chosen)).agg(F.min("row").alias("one"), F.max("row").alias("other"))
        pairs = groups.filter("one != other").limit(PAIRS_OF_SET).select(F.lit(0).alias("set"), "one", "other")
        if equal := {columns for _, columns in _differing(rows, pairs, len(order))}:
            result[chosen] = equal
    return result


def _search(rows: DataFrame, order: list[int], count: int, differences: set[frozenset[int]]) -> list[tuple[int, ...]]:
    """The smallest keys of ``rows``. Adds the differences that were found on the way."""
    keys: set[tuple[int, ...]] = set()
    while True:
        candidates = smallest_covers(differences)
        untested = [chosen for chosen in candidates if chosen not in keys]
        if not untested:
            return candidates
        # Sets from all over the list have less in common, and so exclude more of the others.
        tested = untested[::-(-len(untested) // SETS_AT_ONCE)]
        failed = _differences(rows, tested, order, count)
        differences.update(*failed.values())
        keys.update(chosen for chosen in tested if chosen not in failed)


def find_keys(df: DataFrame, table_name: str) -> list[Row]:
    """All keys of the smallest size: ``table_name, key_columns, key_size, distinct_rows``.

    Rows that are equal in every column count once. NULL equals NULL, NaN equals NaN, and 0.0 equals
    -0.0; texts compare exactly. Column names are joined in table order. A table with fewer than two
    different rows has no key to find, and gives nothing. Columns must have a type that can be grouped by.
    """
    width = len(df.columns)
    rows = _kept(df.toDF(*(f"c{i}" for i in range(width))).distinct().withColumn("row", F.monotonically_increasing_id()), "key-rows")
    count = rows.count()
    if count < 2:
        return []
    differences, order = {frozenset(range(width))}, _by_variety(rows, width, count)
    if (parts := count // PART_ROWS) > 1:
        some = [F.pmod(_digest(f"c{i}"), F.lit(parts)) == 0 for i in order[:3]]
        part = _kept(rows.filter(reduce(Column.__or__, some)), "key-part")
        _search(part, order, part.count(), differences)
    candidates = _search(rows, order, count, differences)
    return [Row(table_name, ", ".join(df.columns[i] for i in chosen), len(chosen), count) for chosen in candidates]


def key_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The smallest keys of several tables, each searched by itself."""
    return spark.createDataFrame([row for name, df in tables.items() for row in find_keys(df, name)], KEY_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    from scrubjay.session import add_storage_arguments, job_session

    parser = argparse.ArgumentParser(description="Find the smallest sets of columns that identify a table's rows.")
    parser.add_argument("tables", nargs="+", help="Parquet tables")
    add_storage_arguments(parser)
    args = parser.parse_args(argv)
    spark = job_session("keys", args)
    report = key_report(spark, {path: scan_parquet(spark, path) for path in args.tables})
    report.show(report.count(), truncate=False)


if __name__ == "__main__":
    main()
