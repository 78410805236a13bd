"""Moved catalogue fields find their way back. The catalogue is made up and damaged on purpose."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from scrubjay.operators.realign import CHANGE_COST, best_alignments
from scrubjay.plans.books import CLEAN_BOOK_COLUMNS, realign_books

SCHEMA = ", ".join(f"{name} string" for name in CLEAN_BOOK_COLUMNS)


def made_book(draw: random.Random, number: int) -> list:
    title = " ".join(draw.choices("night salt bridge letters garden moon winter glass river".split(), k=draw.randint(2, 5)))
    author = f"{draw.choice(['Ada', 'Hugo', 'Zora', 'Bram'])} {draw.choice(['Reed', 'Marlow', 'Ruiz', 'Quenby'])}"
    house = f"{draw.choice(['Acme', 'Harrow', 'Kestrel'])} {draw.choice(['Press', 'Books', 'Media'])}"
    return [title, author, str(draw.randint(1950, 2005)), house, *(f"http://covers.test/{number}.{size}.jpg" for size in ("small", "medium", "large"))]


def test_fields_moved_either_way_return_and_sound_rows_stay(spark):
    draw = random.Random(5)
    damaged, right = [], []
    for number in range(1500):
        book = made_book(draw, number)
        fields, expected = list(book), list(book)
        if number % 5 == 0:  # up to three fields are missing, and later ones move left
            at = draw.randint(1, 3)
            gone = draw.randint(1, 4 - at)
            fields = fields[:at] + fields[at + gone :] + [None] * gone
            expected[at : at + gone] = [None] * gone
        elif number % 5 == 1:  # the title falls apart, and later fields move right
            pieces = book[0].split(" ", draw.randint(1, 4))
            fields = (pieces + book[1:])[:7]
            lost = len(pieces) - 1
            expected[7 - lost :] = [None] * lost
        elif number % 25 == 2:  # a sound row may lack a value
            at = draw.randrange(7)
            fields[at] = expected[at] = None
        damaged.append((str(number), *fields))
        right.append((str(number), *expected))
    got = {row.isbn: tuple(row) for row in realign_books(spark.createDataFrame(damaged, SCHEMA)).collect()}
    assert len(got) == len(right)
    moved = [got[row[0]] == row for row, before in zip(right, damaged) if row != before]
    sound = [got[row[0]] == row for row, before in zip(right, damaged) if row == before]
    assert sum(moved) >= 0.95 * len(moved) and all(sound)


def test_alignment_equals_the_best_of_all(spark):
    """Against every way to deal four fields to three columns, of which the first takes several."""
    draw = np.random.default_rng(2)
    fit, missing = -draw.exponential(6, (300, 4, 3)), draw.random((300, 4)) < 0.2
    first, count = best_alignments(fit, missing, 0)
    for row in range(300):

        def cost(counts: tuple[int, ...]) -> float:
            total, at = 0.0, 0
            for column, taken in enumerate(counts):
                if taken > 1 and missing[row, at : at + taken].any():
                    return -np.inf
                total += fit[row, at : at + taken, column].sum() - CHANGE_COST * max(taken - 1, 0)
                total -= CHANGE_COST if taken == 0 and at < 4 else 0
                at += taken
            return total if missing[row, at:].all() else -np.inf

        options = [counts for counts in product(range(5), range(2), range(2)) if sum(counts) <= 4]
        if max(map(cost, options)) == -np.inf:
            continue  # only as many columns as fields always fit
        assert np.isclose(cost(tuple(count[row].tolist())), max(map(cost, options)))
        assert first[row].tolist() == [0, count[row, 0], count[row, :2].sum()]


def test_an_empty_catalogue_stays_empty(spark):
    assert realign_books(spark.createDataFrame([], SCHEMA)).count() == 0
