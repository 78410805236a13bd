"""Shifted-row repair, strict-mode checks and lenient casts.

The catalogue rows are made up for the test; the shifted ones are deliberately damaged.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from scrubjay.functions.casts import cast_double_int, cast_string_int
from scrubjay.operators.repair import is_four_digit, repair_shifted_rows, strict_rejects
from scrubjay.plans.books import CLEAN_BOOK_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in CLEAN_BOOK_COLUMNS)
SHIFTED = ("000000001X", 'Night Train\\";Ada Reed"', "2001", "Acme Press", "s.jpg", "m.jpg", "l.jpg", None)


def _repair(spark, rows, corrected=False):
    df = spark.createDataFrame(rows, SCHEMA)
    return [tuple(r) for r in repair_shifted_rows(df, corrected=corrected).collect()]


def test_shifted_row_default_and_corrected(spark):
    assert _repair(spark, [SHIFTED]) == [
        ("000000001X", "Night Train\\", 'Ada Reed"', "2001", "Acme Press", "m.jpg", "l.jpg", "l.jpg")]
    assert _repair(spark, [SHIFTED], corrected=True) == [
        ("000000001X", "Night Train\\", "Ada Reed", "2001", "Acme Press", "s.jpg", "m.jpg", "l.jpg")]


def test_edge_cases_of_the_shift_test(spark):
    rows = [
        ("1", 'A";B', "Ann", "1999", "P", "s", "m", "l"),          # separator, ordinary author
        ("2", "No separator", "1984", "1999", "P", "s", "m", "l"),  # four digits, no separator
        ("3", None, "1984", "Pub", "s", "m", "l", None),            # four digits, NULL title
        ("4", 'A";B', None, "1999", "P", "s", "m", "l"),            # NULL author
        ("5", 'A";B', "198", "1999", "P", "s", "m", "l"),
        ("6", 'A";B', "19845", "1999", "P", "s", "m", "l"),
        ("7", 'T";A";C', "2001", "Pub", "s", "m", "l", None),       # two separators
        ("8", 'T";A', "1984\n\n", "Pub", "s", "m", "l", None),      # more than one line break
    ]
    got = {r[0]: r for r in _repair(spark, rows)}
    for key in ("1", "2", "4", "5", "6", "8"):
        assert got[key] == next(r for r in rows if r[0] == key)
    assert got["3"] == ("3", None, None, "1984", "Pub", "m", "l", "l")
    assert got["7"] == ("7", "T", "A", "2001", "Pub", "m", "l", "l")


def test_one_line_break_may_follow_the_year_of_a_shifted_row(spark):
    ends = ["\n", "\r", "\r\n", "\u0085", "\u2028", "\u2029"]
    rows = [(str(i), 'T";A', "1984" + end, "Pub", "s", "m", "l", None) for i, end in enumerate(ends)]
    assert _repair(spark, rows) == [(str(i), "T", "A", "1984" + end, "Pub", "m", "l", "l") for i, end in enumerate(ends)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert not df.filter(is_four_digit(F.col("author"))).count()
    assert {r.reason for r in strict_rejects(df.filter("isbn < '3'")).collect()} == set()


def test_strict_rejects(spark):
    rows = [
        SHIFTED,
        ("2", "No separator", "1984", "1999", "P", "s", "m", "l"),
        ("3", "Title", "Ann", "unknown", "P", "s", "m", "l"),
        ("4", 'T";A', "2001", "Pub", "s", "m", "l", None),
        ("5", "Title", "1984", "7.0", "P", "s", "m", "l"),
    ]
    got = sorted(tuple(r) for r in strict_rejects(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("2", "unsplit_shift", "1984"), ("3", "bad_year", "unknown"),
                   ("5", "bad_year", "7.0"), ("5", "unsplit_shift", "1984")]


def test_year_cast(spark):
    values = ["2001", " 1999 ", "+5", "-12", "0007", "0", "2050", "7.0", "1e3", "unknown", "", None,
              "2147483648", "\t12\n", "١٢", "-0", "\u20032001", "2001\x00"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, y string")
    got = [r.v for r in df.select("i", cast_string_int(F.col("y")).alias("v")).orderBy("i").collect()]
    assert got == [2001, 1999, 5, -12, 7, 0, 2050, None, None, None, None, None, None, 12, None, 0, None, None]


def test_age_cast(spark):
    values = [34.0, 34.9, -0.5, 0.0, 244.0, None, float("nan"), float("inf"), float("-inf"), 3e9, -2147483648.9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, a double")
    got = [r.v for r in df.select("i", cast_double_int(F.col("a")).alias("v")).orderBy("i").collect()]
    assert got == [34, 34, 0, 0, 244, None, None, None, None, None, -2147483648]
