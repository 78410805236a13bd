"""Quality rules: short lists of thresholds, learned from documents that people have rated.

Each rule is a conjunction such as ``symbol_share > 0.4 and repeat_share > 0.1`` that points to poor
documents. Rules are learned by sequential covering. A rule grows by the condition that gains most
on two thirds of the rated documents. It is pruned to the beginning that does best on the others,
and what it covers is set aside before the next one grows. The list becomes one conditional
expression, which Spark applies to any number of documents.

Statistics, learning and verdicts are Spark's own functions throughout. Learning never collects
documents: each step reads counts per statistic and interval.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.tables import stored
from scrubjay.sources.parquet import scan_table

#: What rules can test, as shares of counts that ``with_statistics`` gives.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
#: Intervals of each statistic, with equal numbers of rated documents.
INTERVALS = 32
MAX_RULES, MAX_CONDITIONS = 12, 4
#: A rule must be right for this share of the documents that it's pruned on, and for this many.
MIN_PRECISION, MIN_FOUND = 0.9, 3


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, if not ``above``, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of ``FEATURES`` meets, from 1 on; 0 for none."""
    result = F
    for number, rule in enumerate(rules, 1):
        result = result.when(_all([condition.column() for condition in rule]), number)
    return result.otherwise(0) if rules else F.lit(0)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, lines and signs in place of its text. Null counts as empty.

    ``n_repeat_words`` counts the words in windows of three words that the text holds at least twice.
    Windows are compared by 64-bit hashes. Other columns and repeated rows stay; columns with
    the names of the counts are replaced.
    """
    # Each step is a column of its own, so that no function over an array works it out for every element.
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"all words": F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), ""), "all lines": F.split(value, "\n")})
    full = F.filter("all lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    starts = F.when(F.size("all words") > 2, F.sequence(F.lit(0), F.size("all words") - 3)).otherwise(F.array().cast("array<int>"))
    window = F.transform(starts, lambda at: F.xxhash64(*(F.get("all words", at + i) for i in range(3))))
    hashed = split.withColumns({"all lines": full, "all windows": window})

    # Equal windows are neighbours once they are sorted. Most texts have none, and aren't sorted.
    repeats = F.size(F.array_distinct("all windows")) < F.size("all windows")
    in_order = F.sort_array(F.transform("all windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    ordered = hashed.withColumn("all windows", F.when(repeats, in_order))
    pairs = F.zip_with("all windows", F.slice("all windows", F.lit(2), F.size("all windows")), lambda one, other: F.when(
        one["value"] == other["value"], F.array(one["at"], other["at"])).otherwise(F.array().cast("array<int>")))
    placed = ordered.withColumn("all windows", F.sort_array(F.array_distinct(F.flatten(pairs))))
    gaps = F.zip_with("all windows", F.slice("all windows", F.lit(2), F.size("all windows")), lambda one, other: F.coalesce(F.least(other - one, F.lit(3)), F.lit(3)))

    counts = {
        "n_words": F.size("all words"),
        "word_chars": F.char_length(F.array_join("all words", "")),
        "n_symbols": F.char_length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("all lines") - F.size(F.array_distinct("all lines")),
        "n_repeat_words": F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)),
        "n_distinct_words": F.size(F.array_distinct("all words")),
        "n_capitals": F.char_length(F.regexp_replace(value, "[^A-Z]+", "")),
        "n_lines": F.size("all lines"),
    }
    counted = placed.withColumns({name: count.cast("long") for name, count in counts.items()})
    return counted.drop(text, "all words", "all lines", "all windows")


def with_features(counted: DataFrame) -> DataFrame:
    """Adds the shares that rules test; a share of nothing is 0."""
    return counted.withColumns({name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, (part, whole) in FEATURES.items()})


def learn_rules(rated: DataFrame, key: str = "doc_id") -> list[Rule]:
    """Rules for the rows of ``FEATURES`` whose ``poor`` is true. Rows with a null there are left out.

    All rated rows count. ``key`` alone decides which rows a rule is pruned on. Without poor rows,
    or without any that a rule tells apart, there are no rules.
    """
    names = list(FEATURES)
    rated = rated.filter(F.col("poor").isNotNull())
    shares = [i / INTERVALS for i in range(INTERVALS + 1)]
    found = rated.agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in names)).first()
    values = {name: sorted(set(found[name] or [])) for name in names}
    cuts = {name: [(a + b) / 2 for a, b in zip(values[name], values[name][1:])] for name in names}

    def interval(name: str) -> Column:
        """The number of cuts below a value."""
        return F.size(F.filter(F.lit(cuts[name]).cast("array<double>"), lambda cut: cut < F.col(name)))

    pruning = (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("pruning")
    rows = stored(rated.select("poor", pruning, F.array(*map(interval, names)).alias("places")), "rated-documents")

    def met(condition: Condition) -> Column:
        place = F.get("places", names.index(condition.feature))
        cut = cuts[condition.feature].index(condition.threshold)
        return place > cut if condition.above else place <= cut

    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _prune(rows, _grow(rows.filter("not pruning"), cuts, met), met)
        if not rule:
            break
        rules.append(rule)
        rows = rows.filter(~_all([met(condition) for condition in rule]))
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]], met) -> Rule:
    """Add the condition with the largest gain in information until only poor rows are left."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        here = rows.filter(_all([met(condition) for condition in rule]))
        counts = here.select("poor", F.posexplode("places").alias("feature", "place")).groupBy("feature", "place").agg(
            F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")
        )
        table = {(row.feature, row.place): (row.poor, row.good) for row in counts.collect()}
        options = []
        for i, name in enumerate(cuts):
            columns = [table.get((i, place), (0, 0)) for place in range(len(cuts[name]) + 1)]
            poor, good = (sum(side) for side in zip(*columns))
            below_poor = below_good = 0
            for cut, (p, g) in zip(cuts[name], columns):
                below_poor, below_good = below_poor + p, below_good + g
                for above, p_in, g_in in ((True, poor - below_poor, good - below_good), (False, below_poor, below_good)):
                    if p_in:
                        gain = p_in * (log2(p_in / (p_in + g_in)) - log2(poor / (poor + good)))
                        options.append((gain, name, above, cut))
        gain, *best = max(options, default=(0, None))
        if gain <= 1e-9:
            break
        rule += (Condition(*best),)
    return rule


def _prune(rows: DataFrame, rule: Rule, met) -> Rule:
    """The beginning of a rule that is right most often on the rows kept for this; empty if none is good."""
    if not rule:
        return rule
    starts = [_all([met(condition) for condition in rule[:size]]) for size in range(1, len(rule) + 1)]
    counts = rows.filter("pruning").agg(*(F.count_if(start & right) for start in starts for right in (F.col("poor"), ~F.col("poor")))).first()
    scored = [((p - g) / (p + g), -size) for size, (p, g) in enumerate(zip(counts[::2], counts[1::2]), 1) if p >= MIN_FOUND and p >= MIN_PRECISION * (p + g)]
    return rule[: -max(scored)[1]] if scored else ()


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, whether basic limits reject it, and the learned verdict.

    ``labels`` rates some documents: ``quality`` 0 is poor, 1 good. Where a document has several
    ratings, one of 1 is enough. ``rule`` is the number of the first rule that a document meets, or 0.
    ``kept`` is false for documents that meet one or that ``base_failed``: fewer than 50 words, or
    more than half of them in repeated windows.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(with_statistics(docs).withColumn("base_failed", failed), "document-statistics")
    featured = with_features(counted)
    ratings = labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("poor"))
    rules = learn_rules(featured.filter("not base_failed").join(ratings, "doc_id"))
    return featured.withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules learned from the rated ones."""
    docs, labels = (scan_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge_documents(docs.select("doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
