"""Phrase mining against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from scrubjay.llm import phrases

PHRASES = ["new york city", "ice cream", "Ice  Cream", "of the", "é à", "a\tb", "one two three four", "x", "y z.", "q,r;s", "#!?", "   ", "😀 ok"]


def made_documents() -> list[tuple]:
    draw = random.Random(11)
    texts = ["".join(p + draw.choice([" ", " ", " ", ". ", "\n", ""]) for p in draw.choices(PHRASES, k=draw.randint(0, 60))) for _ in range(120)]
    rows = [(i, text, draw.choice(["en", "en", "fr", None])) for i, text in enumerate(texts)]
    odd = [None, "", " \t", "\n", "tick tock " * 20_000, "no" * 30_000]
    rows += [(1000 + i, text, "en") for i, text in enumerate(odd)]
    # Repeated rows, and two texts with one id.
    return rows + [rows[0], rows[0], (7, "ice cream of the night " * 12, "en"), (None, "null id " * 15, "xx")]


def expected(rows: list[tuple], top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for _, text, lang in rows:
        of = counts[lang or "und"]
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            of[""] += len(words)
            for size in (1, 2, 3):
                of.update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, of in counts.items():
        found = []
        for phrase, a in of.items():
            words = phrase.split(" ")
            around = max((n for other, n in of.items() if other.count(" ") == 2 and f" {phrase} " in f" {other} "), default=0)
            if len(words) == 1 or a < 10 or (len(words) == 2 and around >= 10 and 100 * around >= 50 * a):
                continue
            parts = [(of[" ".join(words[:k])], of[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
            found.append((-score, -a, phrase.encode(), (phrase, a, *parts[k], of[""], score)))
        result += [(lang, rank, *row[3]) for rank, row in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("bits, top", [(62, 2000), (62, 3), (9, 2000)])
def test_phrases_equal_a_plain_count_also_when_fingerprints_collide(spark, bits, top):
    rows = made_documents()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, lang string, n int, phrase string")
    found = phrases.score_phrases(phrases.frequent_phrases(docs.repartition(5), bits), top)
    assert sorted(map(tuple, found.collect())) == expected(rows, top)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    rows = [("en", 0, "", 10**13), ("en", 1, "u", l), ("en", 1, "v", r), ("en", 2, "u v", a)]
    found = phrases.score_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).collect()
    assert [tuple(row) for row in found] == [("en", 1, "u v", a, l, r, 10**13, 1_000_000 * a * a // (l * r))]


def test_long_texts_are_hashed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HASHED_BYTES", 50)
    import pyarrow as pa

    texts = ["one two. three four five, six\n", "seven " * 40 + "\n", "eight nine\n"]
    blocks = {size: list(phrases._runs(pa.array(["skipped", *texts])[1:], pa.array(["en"] * 3), 62, size)) for size in (1, 2, 3)}
    assert [len(found) for found in blocks.values()] == [2, 2, 2]
    keys = [key for found in blocks.values() for block in found for key in block.fingerprints.tolist()]
    for phrase, times in (("three four five", 1), ("seven seven", 39), ("eight", 1), ("two three", 0)):
        assert keys.count(phrases.fingerprint(phrase.encode(), phrase.count(" ") + 1, "en")[0]) == times


def test_no_documents_give_no_phrases(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.score_phrases(phrases.frequent_phrases(docs)).count() == 0
