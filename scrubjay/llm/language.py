"""Language identification by compression.

For every known language a zstandard dictionary of raw text is built from a bounded sample of
labelled documents. A text is compressed with each dictionary; the language whose dictionary
gives the smallest output wins, and a narrow lead is a rejection. Texts are compressed in short
blocks, so that a long text is measured against the dictionaries all along and not against
its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources.parquet import scan_table

#: Labelled documents that each dictionary is built from, at most about.
SAMPLE_DOCUMENTS = 400
#: Bytes taken from each of them, from a place that depends on the document.
EXCERPT_BYTES = 400
#: Bytes of text that are compressed at a time.
BLOCK_BYTES = 1024
#: Follows each block. Without something to save, zstandard stores a short text as it is, and all
#: dictionaries give the same size.
PADDING = b" " * 64
#: A lead over the second language below this share of the smallest size is a rejection.
MIN_MARGIN = 0.005
#: Predicted where a text has no letters.
UNDETERMINED = "und"

#: ASCII characters that aren't letters count as blanks.
_LETTERS = bytes(i if i > 127 or chr(i).isalpha() else 32 for i in range(256))


def letters(text: str) -> bytes:
    """Lower-cased words of a text with single blanks between them, without digits and signs."""
    return b" ".join(text.lower().encode("utf-8").translate(_LETTERS).split())


def sample_excerpts(docs: DataFrame, text: str, lang: str, key: str) -> dict[str, bytes]:
    """For each language, excerpts of a bounded random sample of its documents, joined.

    The sample is chosen by a hash of ``key``, so that the same rows give the same dictionaries.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1e6
    shares = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_DOCUMENTS / n))))
    chars = F.char_length(text)
    start = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("start")), F.greatest(chars - EXCERPT_BYTES, F.lit(1)))
    excerpt = F.substring(F.col(text), (start + 1).cast("int"), F.lit(EXCERPT_BYTES))
    rows = labelled.filter(draw < shares[F.col(lang)]).select(lang, draw, excerpt).collect()
    found: dict[str, list[bytes]] = {name: [] for name in counts}
    for name, _, part in sorted(rows):
        found[name].append(letters(part))
    return {name: b" ".join(parts) for name, parts in sorted(found.items())}


class CompressionClassifier:
    """Compresses text blocks with a dictionary for each language."""

    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...]):
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=3, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = {}
        for name, content in dictionaries:
            dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors[name] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its lead over the next one, as a share of the smallest size."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(block + PADDING)) for block in blocks), name) for name, c in self.compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[0][0]


@lru_cache(maxsize=2)
def _classifier(dictionaries: tuple[tuple[str, bytes], ...]) -> CompressionClassifier:
    return CompressionClassifier(dictionaries)


def language_of(text: Column | str, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang`` and ``margin`` for each text, from dictionaries by language."""
    content = tuple(dictionaries.items())

    @F.pandas_udf("lang string, margin double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = _classifier(content)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(text) for text in texts], columns=["lang", "margin"])

    return classify(text)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letters gets ``und`` and is rejected, and so is every text when
    there are no dictionaries. ``score`` is 1 from a margin of 10 % on. Equal sizes go to the
    first language by name. Other columns and repeated rows stay; columns with these three names
    are replaced.
    """
    found = docs.withColumn("language found", language_of(text, dictionaries))
    margin = F.col("language found.margin")
    return found.withColumns(
        {
            "lang_pred": F.col("language found.lang"),
            "score": F.least(F.lit(1.0), margin * 10),
            "rejected": (F.col("language found.lang") == UNDETERMINED) | (margin < MIN_MARGIN),
        }
    ).drop("language found")


def fold(key: Column | str, folds: int = 5) -> Column:
    """The fold of a row, 0 to ``folds - 1``, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32((F.col(key) if isinstance(key, str) else key).cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four folds out of five."""
    docs = scan_table(spark, tables_dir, "documents")
    dictionaries = sample_excerpts(docs.filter(fold("doc_id") != 0), "text", "lang", "doc_id")
    held_out = (fold("doc_id") == 0).alias("held_out")
    return identify_languages(docs.select("doc_id", "text", held_out), dictionaries).drop("text")
