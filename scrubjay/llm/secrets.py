"""Secret scans over versioned texts with a ledger of what has been scanned.

Each version of a text is known by the digest of its content, its *blob*. The ledger is a
Parquet folder that records, for each blob and each version of a rule, what the rule found.
A scan reads each pair that the ledger lacks once, however many paths or versions hold the same
content, adds it to the ledger, and then joins the findings back to every path. After a change
of one rule only that rule runs again. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubjay.session import run_dir
from scrubjay.sources.parquet import scan_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what group ``group`` of ``pattern`` matches counts from ``min_chars`` on.

    Matches are the leftmost ones that do not overlap; those too short are dropped afterwards.
    Raise ``version`` with every change, so that texts are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign", 1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    # The length stands in the pattern too: every shorter run would be a match to drop.
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

LEDGER_COLUMNS = "blob string, rule string, start int, end int"


def blob_of(text: Column | str) -> Column:
    """The content address of a text. Null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a new one is started where there is none."""
    names = [column.split() for column in LEDGER_COLUMNS.split(", ")]
    empty = spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in names))
    empty.write.mode("ignore").parquet(path)
    return spark.read.schema(LEDGER_COLUMNS).parquet(path)


def _matches(text: str, rule: Rule) -> Column:
    """Each match with the text before it, in order, as an array of structs."""
    gaps = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sized = F.transform(
        F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value")),
        lambda x: F.struct(
            F.char_length(x["gap"]).alias("gap"),
            F.char_length(x["match"]).alias("match"),
            F.char_length(x["value"]).alias("value"),
        ),
    )
    return F.when(F.col(text).rlike(rule.pattern), F.filter(sized, lambda x: x["match"].isNotNull()))


def update_ledger(versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES, text: str = "text") -> None:
    """Scan each pair of content and rule version that the ledger lacks, and record it.

    Each scanned pair gets one row for each finding (code points, end exclusive), or one row
    without a position where nothing was found.
    """
    spark = versions.sparkSession
    keys = [rule.key for rule in rules]
    seen = (
        open_ledger(spark, ledger_path)
        .filter(F.col("rule").isin(keys))
        .groupBy("blob")
        .agg(F.collect_set("rule").alias("seen"))
    )
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(blob_of(F.col(text)).alias("blob"), content.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    unseen = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    scanned = F.array(
        *(
            F.when(
                ~F.array_contains("seen", rule.key),
                F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.min_chars).alias("least"), _matches("text", rule).alias("matches")),
            )
            for rule in rules
        )
    )
    pairs = unseen.select("blob", F.explode(scanned).alias("pair")).filter("pair is not null").select("blob", "pair.*")
    matches = pairs.select("blob", "rule", "least", F.posexplode_outer("matches").alias("at", "found"))
    so_far = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("found.gap") + F.col("found.match")).over(so_far).cast("int")
    counts = F.col("found.value") >= F.col("least")
    placed = matches.select(
        "blob", "rule", "at",
        F.when(counts, end - F.col("found.match")).alias("start"),
        F.when(counts, end).alias("end"),
    )
    # Too short matches stay out, but for the first, which then says that the pair was scanned.
    placed.filter("start is not null or coalesce(at, 0) = 0").drop("at").write.mode("append").parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``versions`` with ``secrets``: an array of (start, kind, end), by start and then rule order.

    The ledger at ``ledger_path`` is brought up to date first. All rows and columns stay (a column
    named ``secrets`` is replaced); a text without secrets, an empty or a null one has ``[]``.
    """
    update_ledger(versions, ledger_path, rules, text)
    order = F.create_map(*(x for i, rule in enumerate(rules) for x in (F.lit(rule.key), F.lit(i))))
    found = (
        open_ledger(versions.sparkSession, ledger_path)
        .filter(F.col("rule").isin([rule.key for rule in rules]) & F.col("start").isNotNull())
        .distinct()  # a task that was run twice, or two scans at once, may have recorded a pair twice
        .groupBy(F.col("blob").alias("found blob"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", order[F.col("rule")].alias("order"), F.substring_index("rule", "@", 1).alias("kind"), "end"))
            ).alias("found")
        )
    )
    spans = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return (
        versions.drop("secrets")
        .withColumn("own blob", blob_of(F.col(text)))  # a column of its own, so that an unused text isn't shuffled
        .join(found, F.col("own blob") == F.col("found blob"), "left")
        .withColumn("secrets", F.coalesce(spans, F.array().cast("array<struct<start:int,kind:string,end:int>>")))
        .drop("own blob", "found blob", "found")
    )


def redact(text: str, secrets: str, mark: str = "[secret]") -> Column:
    """The text with each span of ``secrets`` replaced by ``mark``; overlapping spans give one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] >= state["at"],
            F.struct(F.concat(state["done"], kept, F.lit(mark)).alias("done"), span["end"].alias("at")),
        ).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.char_length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(F.col(text))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: a count for each kind, and all spans as text.

    Without ``ledger_path`` the scan keeps a ledger of its own under the shared work folder.
    """
    docs = scan_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, ledger_path or run_dir(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.concat_ws(",", F.transform("secrets", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
    return found.select("doc_id", *(count(rule.kind) for rule in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
