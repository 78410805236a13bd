"""Properties of the cleaning rules on generated text (each example is one small table)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubjay.functions.text import clean_title, collapse_whitespace, strip_quotes
from scrubjay.plans.books import CLEAN_BOOK_COLUMNS, clean_books

# Text mixing ordinary letters with the characters the rules act on.
ALPHABET = st.sampled_from(list("ab Z/\\\"&amp;;\t\n\r\x0b\f ÃÂ©?í²,-") + ["Ã?Â", "&amp;", '";', ", "])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
TEXTS = st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r.out for r in df.select("i", fn(F.col("t")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(values=TEXTS)
def test_clean_title_laws(spark, values):
    for corrected in (False, True):
        for raw, title in zip(values, _column(spark, values, lambda c: clean_title(c, corrected=corrected))):
            assert (raw is None) == (title is None)
            if title is not None:
                assert not any(ch in title for ch in '\\"/\t\n\r\x0b\f')
                assert "  " not in title and title == title.strip(" ")


@SETTINGS
@given(values=TEXTS)
def test_idempotent_steps(spark, values):
    for step in (strip_quotes, collapse_whitespace):
        once = _column(spark, values, step)
        assert _column(spark, once, step) == once


@SETTINGS
@given(values=TEXTS)
def test_cleaning_keeps_every_row(spark, values):
    rows = [(str(i), v, v, v, v, "s", v, v) for i, v in enumerate(values)]
    books = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CLEAN_BOOK_COLUMNS))
    assert clean_books(books).count() == len(values) == clean_books(books, corrected=True).count()
