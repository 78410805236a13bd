"""Golden cases for title cleaning, default and corrected order.

The titles are made up for the test, with deliberately mis-decoded accents.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scrubjay.functions.text import (
    CORRECTED_ORDER,
    MOJIBAKE_RULES,
    clean_title,
    collapse_whitespace,
    decode_ampersands,
    fix_mojibake,
    mojibake_rules,
    slashes_to_commas,
    strip_quotes,
)

# (input, default result, corrected result)
TITLES = [
    ("Plain Title", "Plain Title", "Plain Title"),
    ("CafÃ© Noir", "Café Noir", "Café Noir"),
    ("CanciÃ³n del NiÃ±o", "Canción del Niño", "Canción del Niño"),
    ("MÃ¡s DÃas", "Más Días", "Más Días"),
    ("L'Ã?Â©tÃ?Â©", "L'été", "L'été"),
    ("VoilÃ?Â", "Voilà", "Voilà"),
    ("PÃ?Â¨re", "Pà¨re", "Père"),
    ("Ã?Âª Ã?Â« Ã?Â´ Ã?Â® Ã?Â¯ Ã?Â¹ Ã?Â§", "àª à« à´ à® à¯ à¹ à§", "ê ë ô î ï ù ç"),
    ("PerÃ²", "Perí²", "Però"),
    ("Perí² caffí¨ cittí¡", "Però caffè città", "Però caffè città"),
    ("SÃO PAULO", "SíO PAULO", "SíO PAULO"),
    ("Salt &amp; Stone", "Salt & Stone", "Salt & Stone"),
    ("A &amp;amp; B &lt;", "A &amp; B &lt;", "A &amp; B &lt;"),
    ("Red/Blue", "Red, Blue", "Red, Blue"),
    ("Red / Blue", "Red , Blue", "Red , Blue"),
    ("Up/", "Up,", "Up,"),
    ('The \\"Best\\" Year', "The Best Year", "The Best Year"),
    (" two\t\nlines ", "two lines", "two lines"),
    ('\\"', "", ""),
    (None, None, None),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.out for r in df.select("i", fn(F.col("t")).alias("out")).orderBy("i").collect()]


def test_rule_tables():
    assert len(MOJIBAKE_RULES) == 18
    assert sorted(CORRECTED_ORDER) == list(range(1, 19))
    assert mojibake_rules(True)[0] == ("Ã?Â©", "é") and mojibake_rules(True)[-1] == ("í¡", "à")


@pytest.mark.parametrize("corrected", [False, True])
def test_clean_title_golden(spark, corrected):
    got = _apply(spark, [t[0] for t in TITLES], lambda c: clean_title(c, corrected=corrected))
    assert got == [t[2] if corrected else t[1] for t in TITLES]


def test_single_steps(spark):
    values = ['a\\b"c', "&amp;amp; &AMP;", "x/y /", "a  \x0b\fb\r", None]
    assert _apply(spark, values, strip_quotes) == ["abc", "&amp;amp; &AMP;", "x/y /", "a  \x0b\fb\r", None]
    assert _apply(spark, values, decode_ampersands)[1] == "&amp; &AMP;"
    assert _apply(spark, values, slashes_to_commas)[2] == "x, y , "
    assert _apply(spark, values, collapse_whitespace)[3] == "a  b"
    assert _apply(spark, ["Perí² PerÃ²"], fix_mojibake) == ["Però Perí²"]


def test_mojibake_twice_differs_from_once(spark):
    once = _apply(spark, ["PerÃ²"], fix_mojibake)
    twice = _apply(spark, once, fix_mojibake)
    assert once == ["Perí²"] and twice == ["Però"]
