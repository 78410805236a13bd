"""Phrases: runs of words that stand together far more often than their parts do.

1. Tasks hash runs of words with a rolling polynomial over the texts' bytes, for many texts at
   once. A run's fingerprint follows from two prefix sums, whatever its length.
2. The shuffle adds up fingerprints, not words. Each keeps a pointer to one occurrence, and the sum
   of a second, independent polynomial over all occurrences.
3. Only frequent phrases are read out of the texts that their pointers name. Where the sum isn't
   that of the phrase alone, phrases share the fingerprint, and are counted again by their text.
4. Scores are plain SQL on exact counts.

Words are counted first, then pairs, then runs of three. A run can only be frequent if both shorter
runs in it are, so the frequent ones are marked in a table of ``FILTER_BITS`` bits, and tasks leave
out longer runs without a mark. Where the table fills up, more rows are shuffled; results are the same.

Texts are bytes in UTF-8 here, with A to Z in lower case. The signs ``.,;:!?`` and line breaks
cut a text into pieces that no phrase crosses; blanks and tabs separate words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

LONGEST = 3
MIN_COUNT = 10
#: A phrase is dropped if a longer one around it has at least this many percent of its occurrences.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
#: Language of documents that have none.
UNDETERMINED = "und"

#: Size of the table that marks frequent runs. It goes to every task.
FILTER_BITS = 1 << 26

#: Bytes that are hashed at a time (more if there is no sign to cut at), and that are counted together.
HASHED_BYTES, COUNTED_BYTES = 1 << 20, 1 << 22
#: Subgroups in which the best phrases of a language are found first.
RANKING_GROUPS = 64

_BREAKS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IS_BREAK, _IS_WORD = np.zeros(256, bool), np.ones(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_IS_WORD[list(_BREAKS + _BLANKS)] = False
_LOWER = np.frombuffer(bytes(range(256)).lower(), "u1")
_WORD = rb"[^\t-\r .,;:!?]+"
_RUNS = [re.compile(rb"[ \t]+".join([_WORD] * size)) for size in range(LONGEST + 1)]

#: Both polynomials: a random number for each byte value, and an odd base, which has an inverse modulo 2**64.
_RANDOM = np.random.default_rng(7)
_VALUES = _RANDOM.integers(0, 2**64, (2, 256), "u8")
_BASES = [int(base) // 8 * 8 + 5 for base in _RANDOM.integers(0, 2**64, 2, "u8")]
_MIX = 0x9E3779B97F4A7C15


def _powers(count: int, known: dict = {}) -> np.ndarray:
    """Powers of both bases and of their inverses, at least ``count`` of each."""
    if known.get("count", 0) < count:
        bases = [*_BASES, *(pow(base, -1, 2**64) for base in _BASES)]
        table = np.ones((4, count), "u8")
        for row, base in zip(table, bases):
            row[1:] = base
            np.multiply.accumulate(row, out=row)
        known.update(count=count, table=table)
    return known["table"]


#: Bits of the second polynomial. Sums of so few don't overflow.
CHECK_BITS = 20


def language_key(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


def fingerprint(phrase: bytes, size: int, lang: str, bits: int = 62) -> tuple[int, int]:
    """Fingerprint and check of a phrase of ``size`` words with single blanks between them.

    The last two bits of the fingerprint are the number of words. Fewer ``bits`` make more phrases collide.
    """
    one, two = (
        sum(int(values[byte]) * pow(base, at, 2**64) for at, byte in enumerate(phrase)) % 2**64 ^ language_key(lang)
        for values, base in zip(_VALUES, _BASES)
    )
    return (one * _MIX % 2**64 >> (64 - bits) << 2 | size) - (1 << 63), two >> (64 - CHECK_BITS)


class Runs:
    """All runs of ``size`` words in bytes whose texts each end with a line break.

    ``fingerprints``, ``checks``, ``starts`` (places of the first byte) and ``texts`` (numbers of
    the texts) have one entry for each run. Runs of no words stand for the words of a language.
    ``marked`` tells by fingerprint which runs one word shorter are frequent; others aren't followed up.
    """

    def __init__(self, data: np.ndarray, first: int, ends: np.ndarray, langs: np.ndarray, bits: int, size: int, marked: np.ndarray | None = None):
        is_word = _IS_WORD[data]
        edges = np.flatnonzero(np.diff(is_word, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        text = np.searchsorted(ends, first + start, "right").astype("i4")
        kept = is_word | np.concatenate([[False], is_word[:-1]])  # words, each with one byte after it
        kept_before = np.cumsum(kept, dtype="i4")
        at, to = kept_before[start] - 1, kept_before[end - 1]
        values = np.where(is_word, data, 32)[kept]
        pieces = np.cumsum(_IS_BREAK[data], dtype="i4")[start]
        powers = _powers(len(values) + 1)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(v[values] * p[: len(values)])]) for v, p in zip(_VALUES, powers)]

        def hashes(a: np.ndarray, words: int, which: int) -> np.ndarray:
            total = (sums[which][to[a + words - 1]] - sums[which][at[a]]) * powers[2 + which][at[a]] if words else np.uint64(0)
            return total ^ langs[text[a]]

        def keys(a: np.ndarray, words: int) -> np.ndarray:
            mixed = hashes(a, words, 0) * np.uint64(_MIX) >> np.uint64(64 - bits)
            return (mixed << np.uint64(2) | np.uint64(words)) ^ np.uint64(1 << 63)

        a = np.arange(max(len(start) - max(size, 1) + 1, 0))
        a = a[pieces[a] == pieces[a + max(size, 1) - 1]]
        if marked is not None:
            frequent = is_marked(marked, keys(np.arange(len(start) - size + 2), size - 1)) if len(a) else a
            a = a[frequent[a] & frequent[a + 1]] if len(a) else a
        self.fingerprints = keys(a, size).view("i8")
        self.checks = hashes(a, size, 1) >> np.uint64(64 - CHECK_BITS)
        self.starts = (first + start[a]).astype("u4")
        self.texts = text[a]


def _slot(fingerprints: np.ndarray) -> np.ndarray:
    """The bit of each fingerprint in a table of marks."""
    return fingerprints >> np.uint64(2) & np.uint64(FILTER_BITS - 1)


def is_marked(marked: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slots = _slot(fingerprints)
    return (marked[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def mark(counted: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits with those of the given fingerprints set."""
    slot = F.shiftrightunsigned("fingerprint", 2).bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast((shiftrightunsigned(fingerprint, 2) & {FILTER_BITS - 1}) & 63 as int))")
    words = counted.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("marks")).toArrow()
    marked = np.zeros(FILTER_BITS // 64, "u8")
    marked[words["word"].to_numpy()] = words["marks"].to_numpy().view("u8")
    return marked


def _runs(texts: pa.Array, langs: pa.Array, bits: int, size: int, marked: np.ndarray | None = None) -> Iterator[Runs]:
    """The runs of a batch of texts, in blocks that end between two pieces."""
    offsets = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2], "u1")[offsets[0] : offsets[-1]]]
    ends = (offsets[1:] - offsets[0]).astype("i8")
    coded = langs.dictionary_encode()
    keys = np.array([language_key(lang) for lang in coded.dictionary.to_pylist()], "u8")[coded.indices.to_numpy()]
    first = 0
    while first < len(data):
        last = first + HASHED_BYTES
        while last < len(data) and not _IS_BREAK[data[last - 1]]:
            last += 1
        yield Runs(data[first:last], first, ends, keys, bits, size, marked)
        first = last


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``COUNTED_BYTES`` of text, or one text."""
    for batch in batches:
        sizes = np.cumsum(pa.compute.binary_length(batch["text"]).to_numpy())
        at = 0
        while at < len(sizes):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + COUNTED_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def _phrase_at(data: bytes, place: int, size: int) -> bytes:
    """The run of ``size`` words at a place, with single blanks; empty if there is none."""
    match = _RUNS[size].match(data, place)
    return re.sub(rb"[ \t]+", b" ", match[0]) if match and size else b""


def count_fingerprints(docs: DataFrame, bits: int, sizes: tuple[int, ...], marked: np.ndarray | None = None) -> DataFrame:
    """``fingerprint, n, checks, doc_id, place`` of the frequent runs of the given sizes.

    ``checks`` is the sum of all occurrences' checks; ``doc_id`` and ``place`` (a byte) point to one of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, size in ((part, size) for part in _batches(batches) for size in sizes):
            blocks = [(b.fingerprints, b.checks, b.starts, b.texts) for b in _runs(batch["text"], batch["lang"], bits, size, marked)]
            found, checks, starts, texts = map(np.concatenate, zip(*blocks))
            del blocks
            lengths = pa.compute.binary_length(batch["text"]).to_numpy().astype("i8")
            order = np.argsort(found, kind="stable")
            found = found[order]
            at = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else order
            one = order[at]
            place = (starts[one] - (np.cumsum(lengths) - lengths)[texts[one]]).astype("i4")
            total = np.add.reduceat(checks[order], at).view("i8") if len(at) else at
            columns = [pa.array(found[at]), pa.array(np.diff(at, append=len(found))), pa.array(total), batch["doc_id"].take(pa.array(texts[one])), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "n", "checks", "doc_id", "place"])

    key = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"fingerprint long, n long, checks long, doc_id {key}, place int").groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.first("doc_id").alias("doc_id"), F.first("place").alias("place")
    )
    return counted.filter(F.col("n") >= MIN_COUNT)


def read_phrases(docs: DataFrame, counted: DataFrame, bits: int) -> DataFrame:
    """``fingerprint, lang, size, phrase, n`` of what ``count_fingerprints`` gives.

    ``phrase`` is null where several phrases share the fingerprint.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 100) for whole in batches for at in range(0, whole.num_rows, 100)):
            rows = []
            for lang, text, found in zip(*(batch[name] for name in ("lang", "text", "found"))):
                lang, data = lang.as_py(), text.as_py().encode().lower()
                for item in found.as_py():
                    key, n = item["fingerprint"], item["n"]
                    phrase = _phrase_at(data, item["place"], key & 3)
                    own, check = fingerprint(phrase, key & 3, lang, bits)
                    if own == key:  # not so if another row has the same doc_id
                        rows.append((key, lang, key & 3, phrase.decode() if check * n == item["checks"] else None, n))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["fingerprint", "lang", "size", "phrase", "n"])

    found = counted.groupBy("doc_id").agg(F.collect_list(F.struct("fingerprint", "place", "n", "checks")).alias("found"))
    texts = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"])).select("lang", "text", "found")
    return texts.mapInArrow(read, "fingerprint long, lang string, size int, phrase string, n long").dropDuplicates(["fingerprint"])


def count_texts(docs: DataFrame, fingerprints: list[int], bits: int) -> DataFrame:
    """``lang, size, phrase, n`` of the frequent phrases that have one of these fingerprints, by their text."""
    wanted = np.array(fingerprints, "i8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            counts: Counter = Counter()
            data, langs = b"".join(text.as_py().encode() for text in batch["text"]).lower(), batch["lang"].to_pylist()
            for size in range(LONGEST + 1):
                for block in _runs(batch["text"], batch["lang"], bits, size):
                    for i in np.flatnonzero(np.isin(block.fingerprints, wanted)).tolist():
                        counts[langs[block.texts[i]], size, _phrase_at(data, block.starts[i], size).decode()] += 1
            columns = list(zip(*((*key, n) for key, n in counts.items()))) or [[]] * 4
            kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "size", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def frequent_phrases(docs: DataFrame, bits: int = 62) -> DataFrame:
    """All runs of up to ``LONGEST`` words that occur ``MIN_COUNT`` times in a language, and how often.

    The result has ``lang, size, phrase, n``. Rows of size 0 count all words of a language. A null
    text counts as empty and a null ``lang`` as ``und``. Each row counts, repeated ones too.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"),
    )
    levels = [stored(count_fingerprints(texts, bits, (0, 1)), "frequent-words")]
    for size in range(2, LONGEST + 1):
        levels.append(stored(count_fingerprints(texts, bits, (size,), mark(levels[-1])), "frequent-runs"))
    phrases = stored(read_phrases(texts, reduce(DataFrame.union, levels), bits), "phrases")
    collided = [row[0] for row in phrases.filter("phrase is null").select("fingerprint").collect()]
    phrases = phrases.filter("phrase is not null").drop("fingerprint")
    return phrases.union(count_texts(texts, collided, bits)) if collided else phrases


def score_phrases(phrases: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``phrases`` is what ``frequent_phrases`` gives. A phrase of ``a`` occurrences is cut after each
    of its words into parts with ``l`` and ``r`` occurrences; the cut with the lowest
    ``a * a / (l * r)``, in millionths, counts. All parts are at least as frequent as the phrase.
    Equal scores rank by ``a`` and then by phrase.
    """
    words = F.split("phrase", " ")

    def part(at, size):
        return F.concat_ws(" ", F.slice(words, at, size))

    candidates = phrases.filter("size > 1").withColumnRenamed("n", "a")
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = candidates.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    for side, text in (("l", part(F.lit(1), F.col("k"))), ("r", part(F.col("k") + 1, F.col("size") - F.col("k")))):
        cuts = cuts.withColumn("part", text).join(known.withColumnRenamed("times", side), ["lang", "part"]).drop("part")
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r"))
    cuts = cuts.withColumns({"above": (a * a * 1_000_000).cast("decimal(38,0)"), "below": (l * r).cast("decimal(38,0)")})
    best = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    places = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: part(at, size))))
    inner = candidates.filter("size > 2").select("lang", F.explode(places).alias("phrase"), "a")
    covering = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(covering, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a"))
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = (F.desc("score"), F.desc("a"), "phrase")
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS))
    for keys in (("lang", group), ("lang",)):  # first in small groups, so that no task sorts a whole language
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    all_words = phrases.filter("size = 0").select("lang", "n")
    return kept.join(all_words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of two or three words in each language of the documents table."""
    return score_phrases(frequent_phrases(scan_table(spark, tables_dir, "documents")))
