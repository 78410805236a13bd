"""Join of texts whose sets of word n-grams (shingles) overlap, by Jaccard similarity.

1. Texts with equal sets are one *class*, and only its smallest id goes on.
2. Each class gets ``BANDS`` keys, each of four of its minimal hashes. Classes that share a key
   form a tile, sorted by set size, and only sets of fitting sizes meet in it.
3. A bitmap of hashed shingles bounds the overlap of two sets from above by counting bits. A
   tile passes on one chain of pairs that may be similar, not all of them.
4. The sorted sets of those pairs are intersected exactly. Then every pair that still may
   link two groups is passed on and intersected, so groups are whole.

Two sets at the threshold of 0.75 share no key with a probability of about one in a million, and
more similar ones less; a link is missed only if no other path joins the two texts. Each link
that is used was counted exactly, on 64-bit hashes. Large tiles are cut into blocks, and every
two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from scrubjay.llm.components import components
from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

SHINGLE_WORDS = 5
#: Sets are linked when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
MINIMA, BANDS, BAND_MINIMA = 96, 64, 4
BITMAP_BITS = 4096
#: Sets of a tile that meet in one task; larger tiles are cut into blocks of this size.
BLOCK_ROWS = 8192

_RANDOM = np.random.default_rng(20240607)
_FACTORS = _RANDOM.integers(1, 2**63, MINIMA, dtype="u8") * np.uint64(2) + np.uint64(1)
_CHOICE = np.array([_RANDOM.choice(MINIMA, BAND_MINIMA, replace=False) for _ in range(BANDS)])
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Shingler:
    """Sets of shingle hashes; remembers the hashes of words."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of all runs of SHINGLE_WORDS words, or of all words if fewer."""
        words = (text or "").encode("utf-8").lower().split()
        if not words:
            return np.zeros(0, "u8")
        if len(self.known) > 500_000:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.array([known[word] for word in words], "u8")
        size = min(SHINGLE_WORDS, len(words))
        total = np.full(len(words) - size + 1, size, "u8")
        for k in range(size):
            total = _mixed(total + hashes[k : k + len(total)])
        return np.unique(total)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set. Two sets share each with the probability of their similarity, to the 4th."""
    minima = np.full(MINIMA, 2**64 - 1, "u8")
    for at in range(0, len(shingles), 2048):
        np.minimum(minima, (shingles[at : at + 2048] * _FACTORS[:, None]).min(1), out=minima)
    keys = np.arange(BANDS, dtype="u8")
    for column in _CHOICE.T:
        keys = _mixed(keys + minima[column])
    return keys.view("i8")


def bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, "u1")
    bits[(shingles >> np.uint64(40)) % np.uint64(BITMAP_BITS)] = 1
    return np.packbits(bits)


def enough(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of two sizes that share so many elements are linked."""
    return 100 * shared >= MIN_PERCENT * (left + right - shared)


def shingle_sets(text: Column | str) -> Column:
    """A struct of the set's size, a digest of it, and its band keys (none for an empty set)."""

    @F.arrow_udf("size long, digest binary, bands array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler()
        for texts in batches:
            sets = (shingler.shingles(value.as_py()) for value in texts)
            rows = [(len(s), xxhash.xxh3_128_digest(s), band_keys(s) if len(s) else []) for s in sets]
            sizes, digests, bands = zip(*rows) if rows else ((), (), ())
            arrays = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(arrays, names=["size", "digest", "bands"])

    return sign(text)


def _contents(text: Column | str) -> Column:
    """A struct of a set's bitmap and its sorted elements."""

    @F.arrow_udf("bits binary, elements binary")
    def content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler()
        for texts in batches:
            sets = [shingler.shingles(value.as_py()) for value in texts]
            arrays = [pa.array((f(s).tobytes() for s in sets), pa.binary()) for f in (bitmap, np.asarray)]
            yield pa.StructArray.from_arrays(arrays, names=["bits", "elements"])

    return content(text)


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two sorted sets are linked, by their exact intersection."""

    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        at = np.searchsorted(b, a)
        return bool(enough((b[np.minimum(at, len(b) - 1)] == a).sum(), len(a), len(b)))

    pairs = zip(left, right)
    return pa.array((linked(*(np.frombuffer(x.as_py(), "u8") for x in pair)) for pair in pairs), pa.bool_())


class Tile:
    """Rows of whole tiles, sorted by tile and size, whose bitmaps are compared."""

    def __init__(self, batch: pa.Table):
        column = {name: batch[name].to_numpy() for name in ("tile", "id", "size", "component")}
        self.tile, self.id, self.size, self.component = column.values()
        self.bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), "u8").reshape(len(batch), -1)
        self.counts = np.bitwise_count(self.bits).sum(1, dtype="i8")

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of one tile that may be similar, by their distance in the order."""
        rows = np.arange(len(self.tile))
        for step in range(1, len(self.tile)):
            rows = rows[: np.searchsorted(rows, len(self.tile) - step)]
            # Sizes grow within a tile, so a row that is past its partners stays so.
            rows = rows[self.tile[rows] == self.tile[rows + step]]
            rows = rows[100 * self.size[rows] >= MIN_PERCENT * self.size[rows + step]]
            if not len(rows):
                return
            left = rows[self.component[rows] != self.component[rows + step]]
            for at in range(0, len(left), 4096):
                a, b = left[at : at + 4096], left[at : at + 4096] + step
                both = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype="i8")
                most = np.minimum(self.size[a] - (self.counts[a] - both), self.size[b] - (self.counts[b] - both))
                fits = enough(most, self.size[a], self.size[b])
                yield a[fits], b[fits]

    def candidates(self, every: bool) -> list[tuple[int, int]]:
        """Ids of possible links: every pair, or just so many that they join what may be joined."""
        group, found = np.arange(len(self.tile)), []

        def top(row: int) -> int:
            while group[row] != row:
                group[row] = group[group[row]]
                row = group[row]
            return row

        for left, right in self.pairs():
            if every:
                found += zip(self.id[left].tolist(), self.id[right].tolist())
                continue
            apart = group[left] != group[right]
            for a, b in zip(left[apart].tolist(), right[apart].tolist()):
                if (x := top(a)) != (y := top(b)):
                    group[max(x, y)] = min(x, y)
                    found.append((int(self.id[a]), int(self.id[b])))
            while (group != group[group]).any():
                group[:] = group[group]
        return found


def _possible_links(tiles: DataFrame, every: bool) -> DataFrame:
    """Distinct pairs ``a, b`` of ids in one tile but different components that may be similar."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            tile = batch["tile"].to_numpy()
            if not len(tile):
                continue
            begin = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on in the next batch
            if begin or tile[0] != last:
                held.append(batch.slice(0, begin))
                yield found(held)
                held = []
            held.append(batch.slice(begin))
            last = tile[-1]
        if held:
            yield found(held)

    def found(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        pairs = np.array(Tile(rows).candidates(every) if len(rows) else [], "i8").reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs.min(1)), pa.array(pairs.max(1))], names=["a", "b"])

    ordered = tiles.repartition("tile").sortWithinPartitions("tile", "size").select("tile", "id", "size", "component", "bits")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar by exact intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(_similar("left", "right")).select("a", "b")


def _tiles(classes: DataFrame) -> DataFrame:
    """Classes that share a band key, as ``tile, id, size``. Blocks of large tiles meet in pairs."""
    by_key = Window.partitionBy("key")
    keyed = classes.select("id", "size", F.explode("bands").alias("key"))
    shared = keyed.withColumn("members", F.count("*").over(by_key)).filter("members > 1")
    block = F.floor((F.row_number().over(by_key.orderBy("size", "id")) - 1) / BLOCK_ROWS)
    blocks = F.sequence(F.lit(0), F.ceil(F.col("members") / BLOCK_ROWS) - 1)
    dealt = shared.withColumn("block", block).withColumn("other", F.explode(blocks))
    pair = [F.least("block", "other"), F.greatest("block", "other")]
    # A block meets itself in its pairs with others; alone only where there is no other.
    return dealt.filter(f"block != other or members <= {BLOCK_ROWS}").select(F.xxhash64("key", *pair).alias("tile"), "id", "size")


def link_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of each text's shingle set and the component that its links put it in.

    Gives ``doc_id, n_shingles, component_id`` for every row. ``doc_id`` is a whole number; the
    component is the smallest one reachable, the text's own if it has no links. Null texts
    and texts without words have no shingles and no links. Rows that share an id are linked
    with what any of them is linked with; a null id stays null and links nothing.
    """
    signed = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), shingle_sets(text).alias("s")).select("doc_id", "s.*"), "shingle-signatures")
    classes = signed.filter("size > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    tiles = stored(_tiles(classes), "shingle-tiles")
    wanted = tiles.select(F.col("id").alias("wanted")).distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(wanted, F.col("id") == F.col("wanted"), "left_semi")
    sets = stored(texts.select("id", _contents("text").alias("c")).select("id", "c.*"), "shingle-sets")
    mapped = tiles.join(sets.select("id", "bits"), "id")

    links = _confirmed(_possible_links(mapped.withColumn("component", F.col("id")), every=False), sets)
    groups = stored(components(links), "shingle-groups")
    grouped = mapped.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = stored(_confirmed(_possible_links(grouped, every=True), sets), "shingle-links")
    groups = components(groups.toDF("a", "b").union(more)) if not more.isEmpty() else groups

    named = signed.filter("size > 0").groupBy("digest").agg(F.min("doc_id").alias("node")).join(groups, "node", "left")
    named = named.select(F.col("digest").alias("class"), F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, (F.col("digest") == F.col("class")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return link_texts(scan_table(spark, tables_dir, "documents"))
