"""Benchmark decontamination: find passages of test items in training texts, edited ones too.

1. Seeds are pairs of words that follow each other in an item, or with one word between them.
   They are counted over all training texts.
2. A copy that scores ``MIN_SCORE`` holds a seed from nearly half of the item's places at least,
   whichever words were changed. So the most common places are left out, just so many that every
   copy still holds one of the others. The counts only save time; they lose no copy.
3. A seed found in a text says where in it the item would lie. Smith-Waterman alignment of the
   item with that window scores the copy; insertions, deletions and changed words cost a little.

Test items are a stated query set. They are read in blocks of bounded size, and every block is
held against all texts, so neither table is shuffled and nothing depends on how often a passage
was copied.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources.parquet import scan_table

#: Edited copies of shorter test items can't be told from chance; only exact ones are found.
MIN_WORDS = 4
#: An alignment counts from this share of the item's words on.
MIN_SCORE = 0.5
#: Costs of a changed, missing or added word; an equal word gives 1. ``places_to_search`` relies on
#: costs of 0.5 at least.
MISMATCH, GAP = 0.5, 0.5
#: Test items that are held against the texts at a time.
BLOCK_ITEMS = 20_000

_WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
#: Letters of scripts that put no blanks between words (Thai to Tibetan, Burmese, Khmer, kana and
#: Chinese characters), in a group, and the punctuation used with them.
_UNSPACED = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
    "|[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation. Where a script has no blanks, each letter is a word."""
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return text.lower().encode("utf-8").translate(_WORD_BYTES).split()


def alignment(item: np.ndarray, window: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of two arrays of word numbers, and where in the window it ends."""
    steps = GAP * np.arange(1, len(window) + 1)
    row, best, end = np.zeros(len(window) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row[:-1] + np.where(window == word, 1.0, -MISMATCH), row[1:] - GAP).clip(0)
        new = np.maximum.accumulate(new + steps) - steps  # a gap in the item, of any length
        row = np.concatenate(([0.0], new))
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


def places_to_search(length: int) -> int:
    """How many places of an item are enough to meet every copy, whichever places they are.

    A copy has m equal words, and m - 1 steps from one to the next. A step over two or more other
    words costs 1 or more, so at most m - MIN_SCORE * length steps are that long. The others, at
    least MIN_SCORE * length - 1, are seeds that begin at different places of the item.
    """
    return max(1, length - max(1, ceil(MIN_SCORE * length) - 1))


class ItemBlock:
    """A block of test items, prepared for the search in texts."""

    def __init__(self, items: list[tuple[int, list[bytes]]]):
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        self.items = [(item_id, np.array([number.setdefault(w, len(number) + 1) for w in ws], "i8")) for item_id, ws in items]
        self.single = any(len(numbers) == 1 for _, numbers in self.items)
        self.seeds = np.unique(np.concatenate([np.zeros(0, "i8"), *(self.pairs(numbers, len(numbers) == 1)[0] for _, numbers in self.items)]))
        self.places: dict[int, list[tuple[int, int]]] = {}

    def pairs(self, numbers: np.ndarray, single: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of known words with at most one word between them, and where each begins.

        With ``single``, each known word by itself too, for items of one word.
        """
        at = np.flatnonzero(numbers)
        near = [at[:-step][at[step:] - at[:-step] <= 2] for step in (1, 2)]
        ends = [at[step:][at[step:] - at[:-step] <= 2] for step in (1, 2)]
        begin = np.concatenate(near)
        pairs = numbers[begin] * (len(self.vocabulary) + 1) + numbers[np.concatenate(ends)]
        return (np.concatenate([pairs, numbers[at]]), np.concatenate([begin, at])) if single else (pairs, begin)

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Choose the seeds to search for, given how often each occurs in all texts."""
        self.places = defaultdict(list)
        for index, (_, numbers) in enumerate(self.items):
            pairs, begin = self.pairs(numbers, len(numbers) == 1)
            often = np.bincount(begin, counts[np.searchsorted(self.seeds, pairs)], len(numbers) - 1)
            chosen = np.argsort(often, kind="stable")[: places_to_search(len(numbers))]
            for which in np.flatnonzero(np.isin(begin, chosen)):
                self.places[int(pairs[which])].append((index, int(begin[which])))
        self.seeds = np.array(sorted(self.places), "i8")

    def find(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a text (0: in no item), where seeds begin in it, and the seeds' indices."""
        get = self.vocabulary.get
        numbers = np.array([get(word, 0) for word in words(text)], "i8")
        pairs, at = self.pairs(numbers, self.single)
        if not len(at) or not len(self.seeds):
            return numbers, at[:0], at[:0]
        index = np.searchsorted(self.seeds, pairs).clip(max=len(self.seeds) - 1)
        hit = self.seeds[index] == pairs
        return numbers, at[hit], index[hit]

    def copies(self, text: str | None) -> Iterator[tuple[int, float, int]]:
        """Each item that the text holds: its id, score and the number of the word where it ends."""
        numbers, at, index = self.find(text)
        starts: dict[int, list[int]] = defaultdict(list)
        for place, seed in zip(at.tolist(), index.tolist()):
            for item, offset in self.places[int(self.seeds[seed])]:
                starts[item].append(place - offset)
        for item, begins in starts.items():
            item_id, item_words = self.items[item]
            size = len(item_words)  # a copy has at most so many words added or missing
            if size < MIN_WORDS:
                if exact := [b for b in begins if b >= 0 and np.array_equal(numbers[b : b + size], item_words)]:
                    yield item_id, 1.0, max(exact) + size
                continue
            best, until = (0.0, 0), -size
            for begin in sorted(begins):
                if begin < until:
                    continue  # the last window holds this place too
                low, until = max(0, begin - size), begin + size
                window = numbers[low : until + 2 * size]
                if np.isin(item_words, window).sum() < MIN_SCORE * size:
                    continue
                score, end = alignment(item_words, window)
                best = max(best, (score / len(item_words), low + end))
            if best[0] >= MIN_SCORE:
                yield item_id, best[0], best[1]


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemBlock]:
    block: list[tuple[int, list[bytes]]] = []
    for row in items.select(item_id, text).filter(F.col(text).isNotNull()).toLocalIterator():
        if item_words := words(row[1]):
            block.append((row[0], item_words))
        if len(block) == BLOCK_ITEMS:
            yield ItemBlock(block)
            block = []
    if block:
        yield ItemBlock(block)


def _seed_counts(docs: DataFrame, block: ItemBlock, text: str) -> np.ndarray:
    """How often each seed of the block's items occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.seeds), "i8")
        for batch in batches:
            for value in batch.column(0):
                np.add.at(total, block.find(value.as_py())[2], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["seed", "n"])

    counts = np.zeros(len(block.seeds), "i8")
    for seed, n in docs.select(text).mapInArrow(count, "seed long, n long").groupBy("seed").sum("n").toLocalIterator():
        counts[seed] = n
    return counts


def find_copies(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """Pairs of a text and a test item that it holds: ``doc_id, item_id, score, end_word``.

    ``score`` is the alignment's score over the item's number of words, at least ``MIN_SCORE``,
    and 1 for an exact copy. Null and empty texts hold nothing; repeated rows are found each;
    without items there are no pairs.
    """
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id long, score double, end_word long"
    found = docs.sparkSession.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in schema.split(", "))))
    for block in _item_blocks(items, item_id, text):
        block.keep_rarest(_seed_counts(docs, block, text))

        def search(batches: Iterator[pa.RecordBatch], block: ItemBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *copy) for i, value in enumerate(batch.column(1)) for copy in block.copies(value.as_py())]
                ids = batch.column(0).take(pa.array([row[0] for row in rows], pa.int64()))
                rest = [pa.array([row[k] for row in rows], kind) for k, kind in ((1, pa.int64()), (2, pa.float64()), (3, pa.int64()))]
                yield pa.RecordBatch.from_arrays([ids, *rest], names=["doc_id", "item_id", "score", "end_word"])

        found = found.union(docs.select(doc_id, text).mapInArrow(search, schema))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the score."""
    return find_copies(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "benchmark"))
