"""Language-model scores from a class-based bigram model.

The probability of a text is the product, over its words and a closing end token, of
``P(class | class before) * P(word | class)``, both smoothed by adding 0.5.

* The ``CLUSTERED_WORDS`` most frequent words get their classes by exchange clustering: words
  are moved, one at a time, to the class that makes the training text most likely.
* Every other word that the training texts hold twice or more then moves to the class that its
  neighbours make most likely, for ``ASSIGN_PASSES`` passes. Neighbours count by their class if
  they are clustered words, or else by their ending.
* Words that the training texts hold once, or not at all, belong to a class by their ending. So
  words seen once tell where new words stand. Each class keeps a share for words unseen, which is
  dealt out as if there were as many of them as there are known words.

Counts cover all training texts. A word is known by the 64-bit hash of its bytes. Counts of
the ``FREQUENT_WORDS`` most frequent words go to every task as a table of bounded size, and only
the other words of a text are joined with the full table, for their counts and classes, so no
frequent word is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.language import fold
from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

CLUSTERED_WORDS = 1000
#: Classes of the training texts' words, and classes by ending of unseen words.
WORD_CLASSES, ENDING_CLASSES = 32, 32
#: The end token's class comes first, then those by ending, then those of the training texts' words.
FIRST_CLASS = 1 + ENDING_CLASSES
ALL_CLASSES = FIRST_CLASS + WORD_CLASSES
#: Passes over all words that aren't clustered by exchange.
ASSIGN_PASSES = 4
#: Marks a word in a text whose class is yet to be looked up.
RARE = 255
FREQUENT_WORDS = 200_000
#: Passes of the exchange over all clustered words, at most.
EXCHANGE_PASSES = 12
#: Texts that are looked up together.
TEXTS_AT_ONCE = 2000
#: Words that a task remembers the symbol of.
MEMO_SIZE = 500_000

#: The end token. No word is empty.
END = b""


def words(text: str | None) -> list[bytes]:
    """Words between blanks, tabs and line breaks, with A to Z in lower case."""
    return (text or "").encode("utf-8").lower().split()


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def ending_class(word: bytes) -> int:
    return crc32(word[-3:]) % ENDING_CLASSES


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word and the end token occur: ``word`` (key), ``ending`` (class), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(words(text.as_py()))
            counts[END] = batch.num_rows
            found = [[word_key(w) for w in counts], [ending_class(w) for w in counts], list(counts.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, kind in zip(found, (pa.int64(), pa.int32(), pa.int64()))], names=["word", "ending", "n"]
            )

    return texts.mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, symbols: dict[int, int], size: int) -> np.ndarray:
    """How often each symbol follows each other one; a symbol is a clustered word or a class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Symbols(symbols)
        total = np.zeros(size * size, "i8")
        for batch in batches:
            for text in batch.column(0):
                found = lookup.sequence(words(text.as_py()))
                np.add.at(total, found[:-1] * size + found[1:], 1)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    matrix = np.zeros(size * size, "i8")
    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return matrix.reshape(size, size)


class _Symbols(dict):
    """Symbols of words: those given by word key, or else one by ending. 0 is the end token."""

    def __init__(self, by_key: dict[int, int]):
        super().__init__()
        self.by_key = by_key

    def __missing__(self, word: bytes) -> int:
        found = self[word] = self.by_key.get(word_key(word), 1 + ending_class(word))
        return found

    def sequence(self, text_words: list[bytes]) -> np.ndarray:
        """Symbols of a text between two end tokens."""
        if len(self) > MEMO_SIZE:
            self.clear()
        return np.array([0, *map(self.__getitem__, text_words), 0], "i8")


def exchange(pairs: np.ndarray, first: int, classes: int = WORD_CLASSES, passes: int = EXCHANGE_PASSES) -> np.ndarray:
    """A class for each symbol. Those below ``first`` keep a class each; the others are clustered.

    Each word in turn moves to the class that gives the highest likelihood of all pairs, until a
    pass moves none.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(float)
    size, count = len(pairs), first + classes
    of = np.concatenate([np.arange(first), first + np.arange(size - first) % classes])
    member = np.zeros((size, count))
    member[np.arange(size), of] = 1
    table = member.T @ pairs @ member
    for _ in range(passes):
        moved = 0
        for word in range(first, size):
            old, twice = of[word], pairs[word, word]
            member[word, old] = 0
            after, before = pairs[word] @ member, pairs[:, word] @ member  # without the word itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            own, now = table.diagonal(), f(table)
            gain = (f(table + after) - now).sum(1) + (f(table + before[:, None]) - now).sum(0)
            gain += f(own + after + before + twice) + f(own) - f(own + after) - f(own + before)
            for margin, new in ((table.sum(1), pairs[word].sum()), (table.sum(0), pairs[:, word].sum())):
                gain -= f(margin + new) - f(margin)
            best = first + int(gain[first:].argmax())
            best = old if gain[old] >= gain[best] - 1e-9 else best
            member[word, best], of[word] = 1, best
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            moved += best != old
        if not moved:
            break
    return of


def word_contexts(texts: DataFrame, classes: dict[int, int]) -> DataFrame:
    """Between which classes each word outside ``classes`` stands: ``word, around, n``, two lists.

    ``around`` is the class before times ``ALL_CLASSES`` plus the class after.
    """
    known = {word_key(END): 0, **classes}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Symbols(known)
        for batch in (whole.slice(at, 2000) for whole in batches for at in range(0, whole.num_rows, 2000)):
            line = [END]
            for text in batch.column(0):
                line += words(text.as_py())
                line.append(END)
            if len(lookup) > MEMO_SIZE:
                lookup.clear()
            number = {word: i for i, word in enumerate(dict.fromkeys(line))}
            keys = np.array([word_key(word) for word in number], "i8")
            symbols = np.array([lookup[word] for word in number], "i8")
            at = np.fromiter(map(number.__getitem__, line), "i8", len(line))
            of = symbols[at]
            found = at[1:-1] * ALL_CLASSES**2 + of[:-2] * ALL_CLASSES + of[2:]
            other = np.array([key not in known for key in keys.tolist()])
            found, n = np.unique(found[other[at[1:-1]]], return_counts=True)
            columns = [pa.array(keys[found // ALL_CLASSES**2]), pa.array((found % ALL_CLASSES**2).astype("i4")), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "around", "n"])

    counted = texts.mapInArrow(count, "word long, around int, n long").groupBy("word", "around").agg(F.sum("n").alias("n"))
    return counted.groupBy("word").agg(F.collect_list(F.struct("around", "n")).alias("c")).select("word", F.col("c.around").alias("around"), F.col("c.n").alias("n"))


def _likeliest(around: pa.Array, n: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The class of each word, counted from FIRST_CLASS, that its contexts make most likely."""
    best = [np.zeros(0, "i8")]
    for at in range(0, len(around), 256):
        part, times = around.slice(at, 256), n.slice(at, 256)
        lengths = part.value_lengths().to_numpy()
        gains = weights[part.flatten().to_numpy()] * times.flatten().to_numpy()[:, None]
        best.append(np.add.reduceat(gains, np.cumsum(lengths) - lengths).argmax(1))
    return np.concatenate(best)


def assign_classes(contexts: DataFrame, table: np.ndarray) -> DataFrame:
    """``word, class`` for all words of ``contexts``, given the clustered words' table of class pairs."""
    own_before, own_after = table[:, FIRST_CLASS:], table[FIRST_CLASS:].T

    def weigh(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        logs = [np.log(side + 0.5) - np.log(side.sum(0) + 0.5 * ALL_CLASSES) for side in (before, after)]
        return (logs[0][:, None] + logs[1]).reshape(-1, WORD_CLASSES)

    weights = weigh(own_before, own_after)
    for _ in range(ASSIGN_PASSES - 1):

        def count(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights) * WORD_CLASSES, "i8")
            for batch in batches:
                of = np.repeat(_likeliest(batch["around"], batch["n"], weights), batch["around"].value_lengths().to_numpy())
                np.add.at(total, batch["around"].flatten().to_numpy() * WORD_CLASSES + of, batch["n"].flatten().to_numpy())
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

        sums = np.zeros(len(weights) * WORD_CLASSES)
        counted = contexts.select("around", "n").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        sums[counted["place"].to_numpy()] = counted["n"].to_numpy()
        sums = sums.reshape(ALL_CLASSES, ALL_CLASSES, WORD_CLASSES)
        weights = weigh(own_before + sums.sum(1), own_after + sums.sum(0))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = FIRST_CLASS + _likeliest(batch["around"], batch["n"], weights)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(of.astype("i4"))], names=["word", "class"])

    return contexts.mapInArrow(choose, "word long, class int")


@dataclass
class ClassModel:
    """What scoring needs: the table of all words, and tables of bounded size for every task."""

    words: DataFrame  # word, n, class
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]  # keys of the most frequent words in order, their classes and counts
    ends: int  # count of the end token
    tokens: int
    distinct: int
    transitions: np.ndarray | None = None  # log10 P(class | class before)
    totals: np.ndarray | None = None  # log10 of each class's denominator for P(word | class)

    @property
    def base_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


def cluster(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """Give each word of ``texts``, a single column, its class. ``counts`` is their stored ``count_words``."""
    end = word_key(END)
    only_words = counts.filter(F.col("word") != end)
    chosen = [row.word for row in only_words.filter("n > 1").orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).collect()]
    symbols = {word: FIRST_CLASS + i for i, word in enumerate(chosen)}
    pairs = count_pairs(texts, symbols, FIRST_CLASS + len(chosen))
    of = exchange(pairs, FIRST_CLASS)
    member = np.zeros((len(of), ALL_CLASSES))
    member[np.arange(len(of)), of] = 1
    clustered = {word: int(of[symbol]) for word, symbol in symbols.items()}

    contexts = stored(word_contexts(texts, clustered).filter("n != array(1L)"), "word-contexts")
    known = counts.sparkSession.createDataFrame(list(clustered.items()), "word long, class int")
    classes = assign_classes(contexts, member.T @ pairs @ member).union(known)
    classed = only_words.join(classes, "word", "left").select("word", "n", F.coalesce("class", F.col("ending") + 1).alias("class"))
    classed = stored(classed, "word-classes")
    top = classed.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).orderBy("word").toArrow()
    frequent = tuple(top[name].to_numpy() for name in ("word", "class", "n"))
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = counts.filter(F.col("word") == end).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return ClassModel(classed, frequent, ends, tokens, distinct)


def fit(model: ClassModel, classified: DataFrame) -> None:
    """Set the model's probabilities, given what ``classify`` found in the training texts.

    A word with count ``c`` has a share of ``c + 0.5`` in its class, and all unseen words together 0.5.
    """
    table = _class_pairs(classified)
    model.transitions = np.log10((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * ALL_CLASSES))
    words_of, tokens_of = np.zeros(ALL_CLASSES), np.zeros(ALL_CLASSES)
    tokens_of[0] = model.ends
    for group, n_words, n in model.words.groupBy("class").agg(F.count("*"), F.sum("n")).collect():
        words_of[group], tokens_of[group] = n_words, n
    model.totals = np.log10(tokens_of + 0.5 * (words_of + 1))


def _class_pairs(classified: DataFrame) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALL_CLASSES**2, "i8")
        for batch in batches:
            of, starts = _filled(batch["classes"], batch["rare"])
            pairs = np.delete(of[:-1] * ALL_CLASSES + of[1:], starts[1:] - 1) if len(of) else of
            total += np.bincount(pairs, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["pair", "n"])

    table = np.zeros(ALL_CLASSES**2)
    counted = classified.select("classes", "rare").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return table.reshape(ALL_CLASSES, ALL_CLASSES)


def _filled(classes: pa.Array, rare: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts in a row, those of rare words put in, and where each text begins."""
    texts = classes.to_pylist()
    lengths = np.array([len(text) for text in texts], "i8")
    starts = np.cumsum(lengths) - lengths
    of = np.frombuffer(b"".join(texts), "u1").astype("i8")
    found = rare.flatten()
    places = found.field("at")
    times = places.value_lengths().to_numpy()
    begin = np.repeat(np.repeat(starts, rare.value_lengths().to_numpy()), times)
    of[begin + places.flatten().to_numpy()] = np.repeat(found.field("class").to_numpy(), times)
    return of, starts


def _look_up(texts: pa.Array, frequent: tuple[np.ndarray, ...], ends: int) -> tuple[list[pa.Array], list[pa.Array]]:
    """Sums and classes of each text, and where its words stand that aren't frequent ones.

    The first list has ``n_tokens, n_known, logs, classes``; the second the number of the text,
    ``word, ending, at``, with one entry for each text and rare word.
    """
    line: list[bytes] = []
    lengths = np.zeros(len(texts), "i8")
    for i, text in enumerate(texts):
        found = words(text.as_py())
        line += found
        line.append(END)
        lengths[i] = len(found) + 1
    number = {word: i for i, word in enumerate(dict.fromkeys(line))}
    at = np.fromiter(map(number.__getitem__, line), "i8", len(line))
    keys = np.array([word_key(word) for word in number], "i8")
    known_keys, known_classes, known_counts = (np.append(table, last) for table, last in zip(frequent, (2**63 - 1, RARE, 0)))
    place = np.searchsorted(known_keys[:-1], keys)
    hit = known_keys[place] == keys
    of, counted = np.where(hit, known_classes[place], RARE).astype("u1"), np.where(hit, known_counts[place], 0)
    of[number[END]], counted[number[END]] = 0, ends
    logs = np.where(of == RARE, 0, np.log10(counted + 0.5))

    starts = np.cumsum(lengths) - lengths
    classes = np.insert(of[at], starts, 0)  # each text stands between two end tokens
    offsets = np.append(0, np.cumsum(lengths + 1)).astype("i4")
    sequences = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(classes)])
    sums = [pa.array(lengths), pa.array(np.add.reduceat((counted > 0)[at].astype("i8"), starts)), pa.array(np.add.reduceat(logs[at], starts)), sequences]

    rare = np.flatnonzero(of[at] == RARE)
    text_of = np.repeat(np.arange(len(texts)), lengths)[rare]
    pair = text_of * len(number) + at[rare]
    order = np.argsort(pair, kind="stable")
    first = np.flatnonzero(np.diff(pair[order], prepend=-1))
    positions = pa.ListArray.from_arrays(np.append(first, len(rare)).astype("i4"), (rare - starts[text_of] + 1)[order].astype("i4"))
    text_of, word = np.divmod(pair[order][first], len(number))
    endings = np.array([ending_class(word) for word in number], "i4")
    return sums, [pa.array(text_of), pa.array(keys[word]), pa.array(endings[word]), positions]


def classify(docs: DataFrame, model: ClassModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Of every text ``doc_id, n_tokens, n_known, logs``, and its words' ``classes`` with the ``rare`` ones apart.

    ``logs`` sums the logarithms of all words' counts. Fit and score from the stored result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.frequent, model.ends))
    key_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"row long, doc_id {key_type}, word long, ending int, at array<int>, n_tokens long, n_known long, logs double, classes binary"
    names = [column.split()[0] for column in schema.split(", ")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            sums, (text_of, *rare) = _look_up(batch.column(1), *shared.value)
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            # One row with the sums of each text. It counts no word, and its key only spreads the rows.
            spread = (rows.astype("u8") * np.uint64(0x9E3779B97F4A7C15)).view("i8")
            none = [pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(0), pa.array(spread), *none, *sums], names=names)
            others = [pa.nulls(len(text_of), column.type) for column in sums]
            yield pa.RecordBatch.from_arrays([pa.array(rows[text_of.to_numpy()]), batch.column(0).take(text_of), *rare, *others], names=names)

    seen, times = F.coalesce("n", F.lit(0)), F.when(F.col("at").isNotNull(), F.size("at")).otherwise(0)
    parts = docs.select(doc_id, text).mapInArrow(look_up, schema).join(model.words, "word", "left")
    of = F.struct(F.coalesce("class", F.col("ending") + 1).alias("class"), "at")
    return parts.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.lit(0)) + F.when(seen > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce("logs", F.lit(0.0)) + times * F.log10(seen + 0.5)).alias("logs"),
        F.first("classes", ignorenulls=True).alias("classes"),
        F.collect_list(F.when(F.col("at").isNotNull(), of)).alias("rare"),
    )


def score(classified: DataFrame, model: ClassModel) -> DataFrame:
    """Scores of every text that ``classify`` read, as ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10 probability of the text and ``base_score`` that of a unigram
    model with the same smoothing; ``10 ** (-score / n_tokens)`` is the perplexity. A null or
    empty text is an end token alone. Repeated rows are scored each; other columns are left out.
    """
    weights = model.transitions - model.totals

    @F.arrow_udf("double")
    def fixed(classes: pa.Array, rare: pa.Array) -> pa.Array:
        of, starts = _filled(classes, rare)
        if not len(of):
            return pa.array([], pa.float64())
        steps = np.append(weights[of[:-1], of[1:]], 0.0)
        steps[starts[1:] - 1] = 0  # from one text to the next
        return pa.array(np.add.reduceat(steps, starts))

    unseen = F.col("n_tokens") - F.col("n_known")
    return classified.select(
        "doc_id", "n_tokens", "n_known",
        (F.col("logs") - F.col("n_tokens") * model.base_total).alias("base_score"),
        (F.col("logs") + fixed("classes", "rare") - unseen * float(np.log10(model.distinct + 1))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of four folds out of five; fold 1 is held out."""
    docs = scan_table(spark, tables_dir, "documents")
    training = docs.filter(fold("doc_id") != 1).select("text")
    model = cluster(training, stored(count_words(training), "word-counts"))
    classified = stored(classify(docs, model), "text-classes")
    fit(model, classified.filter(fold("doc_id") != 1))
    return score(classified, model).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
