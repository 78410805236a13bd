"""From raw documents to token ids for language-model training.

``STAGES`` are applied in order. Each takes the session, the documents and the folder of tables,
and returns documents with the columns it was given; the last one adds the token ids. A document
is a row with ``doc_id``, ``text``, ``lang`` and whatever other columns there are, which stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.bpe import default_rank_path, encode_documents
from scrubjay.llm.decontamination import find_copies
from scrubjay.llm.jaccard import link_texts
from scrubjay.llm.language import identify_languages, sample_excerpts
from scrubjay.llm.secrets import find_secrets, redact
from scrubjay.llm.tables import stored
from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language is a close call."""
    dictionaries = sample_excerpts(docs, "text", "lang", "doc_id")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return identify_languages(rows, dictionaries).filter("not rejected").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are linked by near-equal texts, keep the one with the smallest id."""
    copies = link_texts(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    copies = find_copies(docs, scan_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret in a text by a mark; ``n_chars``, where there is one, follows."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    clean = find_secrets(rows, run_dir(spark, "secret-ledger")).withColumn("text", redact("text", "secrets"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return clean.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``token_ids``, packed as 32-bit integers, and ``n_tokens``."""
    return encode_documents(docs, default_rank_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored for the next one."""
    docs = scan_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
