"""Quality rules: statistics against plain Python, and verdicts on documents that weren't learned from.

All texts and ratings are made up.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scrubjay.llm import quality

ODD = [None, "", " \n\t", "one", "a b c", "a b c a b c", "x " * 3000, "A|B#\n\nA|B#\n \nA|B#", "é😀 ü " * 40, "one two three four\nfive\none two three", "w" * 100_000]


def made_texts(kind: str, count: int, seed: int) -> list[str]:
    """Prose; or tables, which have bars; or shouting, which has capitals but so do short notices."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(draw.randint(60, 200))]
        if kind == "table":
            words = [word + " |" for word in words]
        if kind == "shout":
            words = [word.upper() for word in words]
        texts.append(" ".join(words))
    return texts


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {at + i for at, window in enumerate(windows) if times[window] > 1 for i in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts(spark):
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choices("a b c d e f g \n".split(" "), k=draw.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_lines string")
    got = quality.with_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {row[0]: tuple(row)[1:] for row in got} == {i: expected(text) for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(text, 1) for text in made_texts("prose", 300, 1)] + [(text, 0) for kind in ("table", "shout") for text in made_texts(kind, 60, 3)]
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(rows)] + [(900 + i, text, "x") for i, text in enumerate(ODD)], "doc_id long, text string, rule string")
    labels = [(i, good, 0) for i, (_, good) in enumerate(rows) if i % 3] + [(1, None, 0), (2, 1, 0), (2, 1, 0), (90_000, 0, 0), (900, 0, 0)]
    found = quality.judge_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return rows, {row.doc_id: row for row in found.select("doc_id", "kept", "rule", "base_failed").collect()}


def test_rules_tell_documents_apart_that_they_were_not_learned_from(judged):
    rows, found = judged
    held_out = [(found[i].kept, good == 1) for i, (_, good) in enumerate(rows) if i % 3 == 0]
    assert sum(kept == good for kept, good in held_out) >= 0.97 * len(held_out)
    assert {row.rule for row in found.values()} >= {0, 1, 2}  # no single threshold finds both kinds


def test_basic_limits_reject_whatever_the_rules_say(judged):
    for i, text in enumerate(ODD):
        words, *_, repeated = expected(text)
        row = judged[1][900 + i]
        assert row.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert not (row.kept and row.base_failed)


def test_rules_with_several_conditions_grow_where_one_is_not_enough(spark):
    draw = random.Random(4)
    rows = []
    for i in range(2000):
        a, b = draw.random(), draw.random()
        rows.append((i, a > 0.6 and b < 0.4, *(a if name == "symbol_share" else b if name == "repeat_share" else 0.0 for name in quality.FEATURES)))
    rated = spark.createDataFrame(rows, "doc_id long, poor boolean, " + ", ".join(f"{name} double" for name in quality.FEATURES))
    rules = quality.learn_rules(rated)
    assert {condition.feature for condition in rules[0]} == {"symbol_share", "repeat_share"}
    wrong = rated.filter((quality.verdict(rules) > 0) != F.col("poor")).count()
    assert wrong < 0.03 * len(rows)


def test_no_ratings_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 3 + " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [row.kept for row in quality.judge_documents(docs, labels).collect()] == [True]
    assert quality.judge_documents(docs.limit(0), labels).count() == 0
