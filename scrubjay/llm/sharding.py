"""Sharding by a k-d tree over document metadata.

All documents start as one cell. A cell that is larger than the target is cut at the weighted
median of its widest metadata dimension, so that both sides hold their share of the bytes, until
every cell fits. Shards then hold about equal bytes, and documents alike in their metadata.

Medians are found by counting: the bytes of each cell are summed in equal slices of the order
along its dimension, and the slice that holds the median is sliced again. Only these sums
reach the Spark driver, at most ``SLICES`` numbers for each cell, whatever the number of
documents. Equal values are told apart by a hash of the document's key, so a value that a third
of all documents share is cut like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

#: Bits of a position along a dimension: VALUE_BITS for the value, the rest to part equal values.
VALUE_BITS, POSITION_BITS = 24, 56
#: Slices that a cell is counted in at a time, as a power of two.
SLICE_BITS = 8
#: A median is near enough when the slice that holds it has no more than this share of the cell.
TOLERANCE = 0.0005
#: Documents that are numbered by one task, on average.
NUMBERED_ROWS = 50_000


@dataclass
class Cell:
    """A cell of the tree: its first shard, how many shards it becomes, and how it is cut."""

    first: int
    shards: int
    dimension: int = -1
    cut: int = 0


def _positions(docs: DataFrame, dimensions: Sequence[str], key: str) -> list[Column]:
    """A position from 0 to 2**POSITION_BITS for each dimension, in the order of its values."""
    kinds = dict(docs.dtypes)
    numeric = [name for name in dimensions if kinds[name] not in ("string", "boolean", "binary")]
    bounds = docs.agg(*(f(F.col(f"`{name}`").cast("double")) for name in numeric for f in (F.min, F.max))).first() if numeric else ()
    ranges = {name: (bounds[2 * i] or 0.0, bounds[2 * i + 1] or 0.0) for i, name in enumerate(numeric)}
    top = float(2**VALUE_BITS - 1)
    positions = []
    for i, name in enumerate(dimensions):
        value = F.col(f"`{name}`")
        if name in ranges:
            low, high = ranges[name]
            scaled = (value.cast("double") - low) / max(high - low, 1e-300) * top
        else:  # documents with the same text value stay together; its order has no meaning
            scaled = F.pmod(F.xxhash64(value.cast("string")), F.lit(2**VALUE_BITS)).cast("double")
        whole = F.coalesce(F.least(F.greatest(F.nanvl(scaled, F.lit(0.0)), F.lit(0.0)), F.lit(top)), F.lit(0.0)).cast("long")
        tie = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit(i)), F.lit(2 ** (POSITION_BITS - VALUE_BITS)))
        positions.append(F.shiftleft(whole, POSITION_BITS - VALUE_BITS) + tie)
    return positions


def _lookup(values: dict[int, int], key: Column) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[key]


def _choose_dimensions(points: DataFrame, cells: list[Cell], count: int) -> None:
    """The dimension of each cell whose middle 80 % of documents spread widest."""
    spread = [F.expr(f"percentile_approx(p[{i}], array(0.1, 0.9), 100)") for i in range(count)]
    wide = {row[0]: [b - a for a, b in row[1:]] for row in points.groupBy("cell").agg(*spread).collect()}
    for cell in cells:
        widths = wide.get(cell.first, [0] * count)
        cell.dimension = widths.index(max(widths))


def _find_cuts(points: DataFrame, cells: list[Cell]) -> None:
    """Set each cell's cut so that its lower shards get their share of the cell's bytes."""
    low = {cell.first: 0 for cell in cells}
    goal: dict[int, float] = {}
    total: dict[int, int] = {}
    open_cells = {cell.first: cell for cell in cells}
    along = points.withColumn("at", F.get("p", _lookup({c.first: c.dimension for c in cells}, F.col("cell"))))
    for left in range(POSITION_BITS - SLICE_BITS, -1, -SLICE_BITS):
        inside = along.filter(F.col("cell").isin(list(open_cells))).withColumn("slice", F.shiftright(F.col("at") - _lookup(low, F.col("cell")), left))
        rows = inside.filter(F.col("slice").between(0, 2**SLICE_BITS - 1)).groupBy("cell", "slice").agg(F.sum("size")).collect()
        sums: dict[int, list[tuple[int, int]]] = {}
        for cell, part, size in sorted(rows):
            sums.setdefault(cell, []).append((part, size))
        for first, cell in list(open_cells.items()):
            parts = sums.get(first, [])
            if first not in goal:
                total[first] = sum(size for _, size in parts)
                goal[first] = total[first] * (cell.shards // 2) / cell.shards
            for part, size in parts:
                if goal[first] <= size:
                    break
                goal[first] -= size
            else:
                part, size = 2**SLICE_BITS, 0
            above = goal[first] > size / 2  # the nearer end of the slice
            low[first] += part << left
            cell.cut = low[first] + ((1 << left) if above else 0)
            if size <= TOLERANCE * total[first]:
                del open_cells[first]
        if not open_cells:
            return


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], size: str, key: str, shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    Give the number of shards, or the bytes that a shard should reach. ``size`` is the column
    of sizes, at least 1 each (null counts as 1), ``key`` a column that tells documents apart.
    Null values of a dimension count as its lowest, repeated rows are placed each, and an empty
    table gives an empty one. Columns named ``shard`` or ``slot`` are replaced.

    Pass metadata, not texts: the table is stored anew for each level of the tree.
    """
    rows, total = docs.agg(F.count("*"), F.sum(F.coalesce(size, F.lit(1)))).first()
    if shards is None:
        shards = max(1, -(-(total or 0) // target_bytes))
    points = stored(docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in ("shard", "slot"))).alias("doc"),
        F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long").alias("size"),
        F.xxhash64(F.col(f"`{key}`"), F.lit("slot")).alias("order"),
        F.array(*_positions(docs, dimensions, key)).alias("p"),
        F.lit(0).alias("cell"),
    ), "shard-cells")
    cells = [Cell(0, shards)]
    while rows and (large := [cell for cell in cells if cell.shards > 1]):
        _choose_dimensions(points, large, len(dimensions))
        _find_cuts(points, large)
        at = F.get("p", F.coalesce(_lookup({c.first: c.dimension for c in large}, F.col("cell")), F.lit(0)))
        above = at >= _lookup({c.first: c.cut for c in large}, F.col("cell"))
        upper = _lookup({c.first: c.first + c.shards // 2 for c in large}, F.col("cell"))
        points = stored(points.withColumn("cell", F.when(above, upper).otherwise(F.col("cell"))), "shard-cells")
        cells = [cell for cell in cells if cell.shards == 1] + [
            part for c in large for part in (Cell(c.first, c.shards // 2), Cell(c.first + c.shards // 2, c.shards - c.shards // 2))
        ]
    return _numbered(points, rows).select("doc.*", F.col("cell").alias("shard"), "slot")


def _numbered(points: DataFrame, rows: int) -> DataFrame:
    """Number the documents of each cell; many tasks share a cell, each with its own first number."""
    groups = max(1, rows // NUMBERED_ROWS)
    points = points.withColumn("group", F.pmod("order", F.lit(groups)))
    sizes = points.groupBy("cell", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("cell").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("cell", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("cell", "group").orderBy("order")
    return points.withColumn("n", F.row_number().over(inside)).join(firsts, ["cell", "group"]).withColumn("slot", F.col("first") + F.col("n") - 1)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, by language, source, length and id."""
    docs = scan_table(spark, tables_dir, "documents")
    metadata = docs.select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    dealt = assign_shards(stored(metadata, "shard-metadata"), ["lang", "source", "n_chars", "doc_id"], "size", "doc_id", shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
