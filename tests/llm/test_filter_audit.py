"""The filter audit against a plain count of every document in every order. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from scrubjay.llm.filter_audit import source_filter_audit

WORDS = ["Alpha", "beta", "GAMMA", "delta$", "eps|lon", "zeta", *(f"w{i}" for i in range(300))]


def made_documents() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for i in range(80):
        text = " ".join(draw.choices(WORDS[draw.choice([0, 6]):draw.choice([8, 306])], k=draw.choice([3, 199, 200, 260])))
        rows.append((i * 3, text, draw.choice(["web", "books", None]), i))
    texts = [rows[4][1], rows[4][1], None, "", None, " \t\n", "A" * 5000, "é " * 30_000]
    return rows + [(1000 + i, text, "web", 0) for i, text in enumerate(texts)] + [(5000, "only one", "tiny", 0)]


def expected(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    seen, failed = set(), []
    for doc_id, text, source, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), text in seen,
        )
        seen.add(text)
        failed.append((source or "", {x for x, fails in zip("ABCDE", tests) if fails}, *labels.get(doc_id, (0, 0))))
    result, removed = {}, Counter()
    for part in {row[0] for row in failed}:
        for order in map("".join, permutations("ABCDE")):
            for at, letter in enumerate(order):
                counts = [0] * 6
                for _, fails, quality, toxic in (row for row in failed if row[0] == part):
                    gone = bool(fails & set(order[:at]))
                    now = letter in fails and not gone
                    counts = [a + b for a, b in zip(counts, (
                        not gone and not now, now, letter in fails and gone, fails == {letter}, now and quality == 1, now and toxic == 1))]
                result[part, order, at + 1] = counts
                removed[part, letter] += counts[1]
    return {key: [*counts, removed[key[0], key[1][key[2] - 1]]] for key, counts in result.items()}


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows, labels):
        # "steps" and "mask" are names that the audit uses itself.
        docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, steps int, mask string")
        docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        marks = [(doc_id, *both) for doc_id, both in labels.items()]
        spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_counts_equal_those_of_every_order(spark, tables):
    rows = made_documents()
    labels = {row[0]: (i % 2, None if i % 5 == 0 else int(i % 3 == 0)) for i, row in enumerate(rows) if i % 4}
    got = source_filter_audit(spark, tables(rows, labels))
    assert {tuple(row)[:3]: list(row)[3:] for row in got.collect()} == expected(rows, labels)


def test_no_documents_give_no_rows(spark, tables):
    assert source_filter_audit(spark, tables([], {})).count() == 0
