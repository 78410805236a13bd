"""How filters interact: what each one removes in every order they could be applied in.

A document's failed filters are a bit mask, and documents with one mask fare alike in every order.
So the corpus is reduced to cells, one for each part and mask, with the number of documents in them.
Each cell is then folded over the array of all orders with higher-order functions, which gives one
struct of counts for each order and step, and the structs of a part's cells are summed by element.
The array of orders is a constant of the query, and a part has at most ``2 ** filters`` cells,
however many documents there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

#: Counted for each part, order and step, besides the Shapley sum.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: The filter for copies. It needs the other documents, so no expression of a text decides it.
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """By letter, whether a text fails a filter: few words, repeated words, capitals, odd signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 2 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_mask(failures: dict[str, Column], letters: str) -> Column:
    """An integer with the bit of each failed filter set; ``letters`` gives the order of the bits."""
    bits = [F.when(failed, 1 << letters.index(letter)).otherwise(0) for letter, failed in failures.items()]
    return reduce(Column.bitwiseOR, bits, F.lit(0))


def count_cells(flagged: DataFrame, copy_bit: int) -> DataFrame:
    """Documents by ``part`` and ``mask``, those that repeat an earlier text with ``copy_bit`` set.

    ``flagged`` has ``doc_id, part, mask, good, toxic`` (0 or 1) and ``content``, a digest of the text.
    All documents are counted as copies first, and then the one of each text with the smallest
    ``doc_id`` is moved to the cell without that bit. So neither a join nor a window ever holds a
    group of copies together. Of rows that repeat a ``doc_id`` with its text, one isn't a copy.
    """
    measures = ("n", "good", "toxic")
    copies = flagged.select("part", F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), F.lit(1).alias("n"), "good", "toxic")
    first = flagged.groupBy("content").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first"))
    moved = first.select("first.*").select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.lit(1).alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), F.lit(-1).alias("n")),
    )).alias("move"))
    moves = moved.select("part", "move.mask", "move.n", *((F.col(m) * F.col("move.n")).alias(m) for m in ("good", "toxic")))
    summed = copies.union(moves).groupBy("part", "mask").agg(*(F.sum(m).alias(m) for m in measures))
    return summed.filter("n > 0")


def order_steps(letters: str) -> Column:
    """All steps of all orders of the filters: ``filter_order, step, letter``, the filter's ``bit``,
    and ``earlier``, the bits of those before it."""
    orders = F.split(F.lit(" ".join(map("".join, permutations(letters)))), " ")

    def bit(letter: Column) -> Column:
        return F.element_at(F.lit([1 << i for i in range(len(letters))]), F.instr(F.lit(letters), letter))

    def steps(order: Column) -> Column:
        filters = F.split(order, "")

        def step(letter: Column, at: Column) -> Column:
            earlier = F.aggregate(F.slice(filters, 1, at), F.lit(0), lambda seen, other: seen.bitwiseOR(bit(other)))
            place = (order.alias("filter_order"), (at + 1).alias("step"), letter.alias("letter"))
            return F.struct(*place, bit(letter).alias("bit"), earlier.alias("earlier"))

        return F.transform(filters, step)

    return F.flatten(F.transform(orders, steps))


def _fold(cell: Column, steps: str) -> Column:
    """The counts of ``COUNTS`` that the documents of one cell add to each step."""

    def count(step: Column) -> Column:
        fails = cell["mask"].bitwiseAND(step["bit"]) != 0
        removed = cell["mask"].bitwiseAND(step["earlier"].bitwiseOR(step["bit"])) == step["bit"]
        kept = cell["mask"].bitwiseAND(step["earlier"].bitwiseOR(step["bit"])) == 0
        cases = ((kept, "n"), (removed, "n"), (fails & ~removed, "n"), (cell["mask"] == step["bit"], "n"), (removed, "good"), (removed, "toxic"))
        return F.struct(*(F.when(case, cell[n]).otherwise(F.lit(0).cast("long")).alias(name) for name, (case, n) in zip(COUNTS, cases)))

    return F.transform(steps, count)


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Counts for each part, order of the filters and step, zeros included.

    ``cells`` has one row for each ``part`` and ``mask`` with ``n``, ``good`` and ``toxic``. The
    result has ``part, filter_order, step``, the counts of ``COUNTS``, and ``shapley``: what the
    step's filter removes, summed over all orders.
    """

    def add(one: Column, other: Column) -> Column:
        return F.struct(*((one[name] + other[name]).alias(name) for name in COUNTS))

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    planned = parts.withColumn("steps", order_steps(letters))
    none = F.transform("steps", lambda _: F.struct(*(F.lit(0).cast("long").alias(name) for name in COUNTS)))
    summed = planned.withColumn("counts", F.aggregate("cells", none, lambda total, cell: F.zip_with(total, _fold(cell, "steps"), add)))

    rows = summed.select("part", F.explode(F.arrays_zip("steps", "counts")).alias("row"))
    shapley = F.sum("row.counts.removed").over(Window.partitionBy("part", "row.steps.letter")).alias("shapley")
    return rows.select("part", "row.steps.filter_order", "row.steps.step", *(f"row.counts.{name}" for name in COUNTS), shapley)


def flag_documents(docs: DataFrame, labels: DataFrame, part: str, letters: str) -> DataFrame:
    """What ``count_cells`` needs of each document: its mask without copies, labels and text digest.

    A null text counts as empty and a null part as an empty string. A document without labels is
    neither good nor toxic; one with several is what any of them says. Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    flags = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failure_mask(text_failures(text), letters).alias("mask"), F.unhex(F.sha2(text, 256)).alias("content"),
    )
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    return flags.join(known, "doc_id", "left").select(
        *flags.columns, F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )


def source_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit five filters for each source of the documents table, in all 120 orders.

    A: under 200 words; B: under half of the words distinct; C: over 2 % capitals; D: a sign that
    prose rarely has; E: the same text as a document with a smaller id, removed or not.
    """
    letters = "ABCD" + COPIES
    docs, labels = (scan_table(spark, tables_dir, name) for name in ("documents", "labels"))
    flagged = stored(flag_documents(docs, labels, "source", letters), "filter-flags")
    return audit_orders(count_cells(flagged, 1 << letters.index(COPIES)), letters)
