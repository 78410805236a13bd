"""Key search, value profiles and companions against brute force on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from scrubjay.operators import keys
from scrubjay.operators.keys import find_keys, main, smallest_covers
from scrubjay.operators.profile import value_profile
from scrubjay.plans.companions import companions, shared_readers
from tests.test_plans import plan


def keys_of(rows, names):
    rows = set(rows)
    for size in range(1, len(names) + 1):
        found = [c for c in combinations(range(len(names)), size) if len({tuple(r[i] for i in c) for r in rows}) == len(rows)]
        if found:
            return [", ".join(names[i] for i in c) for c in found]


@pytest.mark.parametrize("seed, values", [(1, 2), (2, 3), (3, 4), (4, 8), (5, 30)])
def test_keys_equal_those_of_every_set_of_columns(spark, seed, values):
    draw = random.Random(seed)
    rows = [tuple(draw.choice([None, *range(values)]) for _ in range(7)) for _ in range(60)] * 2
    names = ["a", "b.c", "row", "c0", "one", "set", "other"]
    found = find_keys(spark.createDataFrame(rows, ", ".join(f"`{n}` int" for n in names)), "t")
    assert [r[1] for r in found] == keys_of(rows, names)
    assert {(r[0], r[2], r[3]) for r in found} == {("t", found[0][1].count(",") + 1, len(set(rows)))}


def test_keys_of_odd_values_and_small_tables(spark, tmp_path, capsys):
    nan = float("nan")
    zeros = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (nan, "a"), (nan, "a "), (nan, "a ")], "x double, s string")
    assert [tuple(r) for r in find_keys(zeros, "t")] == [("t", "x, s", 2, 4)]
    assert find_keys(zeros.limit(0), "t") == find_keys(zeros.filter("s = 'a '"), "t") == []
    zeros.write.parquet(str(tmp_path / "t"))
    main([str(tmp_path / "t")])
    assert "x, s" in capsys.readouterr().out
    assert smallest_covers({frozenset({0, 1}), frozenset({1, 2}), frozenset({0, 2})}) == [(0, 1), (0, 2), (1, 2)]


def test_value_profile_stays_within_its_bounds(spark):
    draw = random.Random(6)
    values = [round(draw.paretovariate(0.6), 1) for _ in range(30_000)] + [7.5] * 9000 + [-0.0, 0.0] * 500 + [float("nan"), None] * 300
    table = spark.createDataFrame([(v, None, i) for i, v in enumerate(values)], "`a.b` double, none double, id long").repartition(16)
    row, empty = sorted(value_profile(table).collect(), key=lambda r: r["column"])
    good = sorted(v for v in values if v is not None and v == v)
    assert (row.filled, row.lowest, row.highest) == (len(good), good[0], good[-1])
    for percent in (1, 5, 25, 50, 75, 95, 99):
        value = row[f"p{percent:02d}"]
        below, upto = sum(v < value for v in good), sum(v <= value for v in good)
        assert value in good and below <= (percent + 0.1) / 100 * len(good) and upto >= (percent - 0.1) / 100 * len(good)
    common = Counter(good)
    assert row.common_value == 7.5 and abs(row.common_count - common[7.5]) <= len(good) / 1000
    assert tuple(empty) == ("none", 0, *[None] * 11)
    assert [r.filled for r in value_profile(table.limit(0)).collect()] == [0, 0]


def test_companions_equal_a_count_of_all_pairs(spark):
    draw = random.Random(7)
    readings = {(user, f"b{min(int(draw.expovariate(0.1)), 40)}") for user in range(60) for _ in range(draw.randint(1, 9))}
    readings |= {(99, f"b{i}") for i in range(45)}  # one reader has read everything
    rows = [(user, isbn, f"title {isbn}") for user, isbn in readings for _ in range(draw.randint(1, 2))]
    of = {}
    for user, isbn in readings:
        of.setdefault(isbn, set()).add(user)
    expected = []
    for isbn, mine in of.items():
        near = sorted((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)) for other, theirs in of.items() if other != isbn and len(mine & theirs) > 1)
        expected += [(isbn, i, other, f"title {other}", shared, -score) for i, (score, other, shared) in enumerate(near[:10], 1)]
    table = spark.createDataFrame(rows, "user_id long, isbn string, title string")
    assert sorted(map(tuple, companions(table).collect())) == sorted(expected)
    assert companions(table.limit(0)).count() == 0


def test_pairs_of_editions_travel_as_one_number(spark):
    readings = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (3, 7), (3, 5)], "user_id long, edition int").repartition(3)
    found = shared_readers(readings)
    assert sorted((*sorted(row[:2]), row[2]) for row in found.collect()) == [(5, 6, 2), (5, 7, 2)]
    assert "keys=[pair" in plan(found)


@pytest.mark.parametrize("one_digest", [False, True])
def test_keys_are_exact_when_searched_in_parts_or_with_equal_digests(spark, monkeypatch, one_digest):
    monkeypatch.setattr(keys, "PART_ROWS", 20)
    monkeypatch.setattr(keys, "TASK_ROWS", 100)
    if one_digest:
        monkeypatch.setattr(keys, "_digest", lambda *names: keys.F.lit(7).cast("long"))
    draw = random.Random(8)
    rows = [tuple(draw.choice([None, *range(5)]) for _ in range(5)) for _ in range(80)]
    found = find_keys(spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), "t")
    assert [r[1] for r in found] == keys_of(rows, "abcde")


def test_sets_that_share_a_column_share_a_shuffle(spark):
    rows = spark.range(100).selectExpr("id AS row", "id % 50 AS c0", "id % 3 AS c1", "id % 7 AS c2", "id % 2 AS c3")
    alike = keys._alike(rows, {0: (0, 1), 1: (0, 2), 2: (0, 3)}, 0, 3 * keys.TASK_ROWS)
    assert plan(alike).count("hashpartitioning(") == 1
    assert {row.set for row in alike.collect()} == {2}
