"""Misspelt places against a comparison of all pairs. The places are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from scrubjay.operators.spelling import correct_spelling, find_misspellings
from scrubjay.plans.places import PLACES_CORRECTED_SQL, places_job
from scrubjay.sources.csv import scan_csv
from tests.helpers import assert_same_rows
from tests.test_plans import plan


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) != len(b):
        a, b = sorted((a, b), key=len)
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    places = [i for i in range(len(a)) if a[i] != b[i]]
    return len(places) == 1 or (len(places) == 2 and places[1] == places[0] + 1 and (a[places[0]], a[places[1]]) == (b[places[1]], b[places[0]]))


def made_rows() -> list[tuple]:
    draw = random.Random(9)
    rows, reader = [], 0
    for value, readers in (("Canada", 60), ("Canaan", 40), ("Chile", 30), ("Chili", 30), ("Mali", 50), ("Unknown", 90), ("Éire é", 20), ("aaaaa", 25)):
        typos = [value]
        for _ in range(25):
            at, kind = draw.randrange(len(value)), draw.randrange(4)
            if kind == 3:
                typos.append(value[:at] + value[at : at + 2][::-1] + value[at + 2 :])
            else:
                typos.append(value[:at] + ("" if kind == 0 else draw.choice("abé ")) + value[at + (kind != 1) :])
        for spelt in [value] * readers + typos:
            reader += 1
            rows += [(reader, spelt, draw.choice("xy"))] * draw.choice([1, 1, 2])
    return rows + [(0, None, "x"), (1, "", "x"), (2, "Canadb", None)]


def expected(rows: list[tuple], scoped: bool) -> list[tuple]:
    readers = defaultdict(set)
    for reader, value, scope in rows:
        readers[scope if scoped else 0, value].add(reader)

    def correct(value, scope):
        if value is None or len(value) < 5 or value == "Unknown" or (scoped and scope is None):
            return value
        count = len(readers[scope, value])
        near = [(-len(r), v) for (s, v), r in readers.items() if s == scope and v and v != "Unknown" and one_edit_apart(v, value) and len(r) >= 10 * count]
        return min(near)[1] if near else value

    return sorted((reader, correct(value, scope if scoped else 0) or "", scope or "") for reader, value, scope in rows)


def test_corrections_equal_those_from_comparing_all_pairs(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "reader long, value string, scope string")
    for scope in ((), ("scope",)):
        got = correct_spelling(df, "value", "reader", scope, "Unknown")
        assert sorted((r.reader, r.value or "", r.scope or "") for r in got.collect()) == expected(rows, bool(scope))


def test_planted_typos_are_resolved(spark):
    draw = random.Random(1)
    names = ["".join(draw.choices("bcdfgklmnprst", k=9)) for _ in range(40)]
    rows = [(i * 100 + reader, name, name) for i, name in enumerate(names) for reader in range(30)]
    for i, name in enumerate(names):
        at = draw.randrange(8)
        rows.append((10_000 + i, name[:at] + "a" + name[at + draw.randrange(2) :], name))
    got = correct_spelling(spark.createDataFrame(rows, "reader long, value string, right string"), "value", "reader")
    assert got.filter("value = right").count() >= 0.9 * 40 + 40 * 30
    assert got.filter("value = right").count() == len(rows)


def test_places_job_matches_sql_and_writes_what_it_returns(spark, data_root, tmp_path):
    for folder in ("odd", "sf0.01"):
        users = spark.read.parquet(f"{data_root}/{folder}/users_raw.parquet")
        source, target = str(tmp_path / folder), str(tmp_path / f"{folder}-out")
        users.write.option("header", True).option("quoteAll", True).option("escape", '"').options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(source)
        result = places_job(spark, source, target)
        assert_same_rows(result, f"{data_root}/{folder}", PLACES_CORRECTED_SQL)
        assert scan_csv(spark, target).count() == users.count()


def test_keys_of_values_are_not_collected_for_every_task(spark):
    found = find_misspellings(spark.createDataFrame([("Canada", 50), ("Canadb", 2), ("Chile", 9)], "value string, readers long"))
    assert [tuple(row) for row in found.collect()] == [("Canadb", "Canada")]
    assert "SortMergeJoin" in plan(found) and "Broadcast" not in plan(found)
