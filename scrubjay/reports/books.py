"""Reports over the book catalogue (``books_raw``): audits, title-cleaning steps, key
checks, profiles and rankings of the cleaned rows.

"Cleaned rows" are the books job's output computed from the raw table with empty strings
read as NULL, exactly as the job sees a landed CSV file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.casts import cast_string_int
from scrubjay.functions.letters import restore_letters
from scrubjay.functions.text import (
    clean_title,
    collapse_whitespace,
    decode_ampersands,
    fix_mojibake,
    slashes_to_commas,
    strip_quotes,
)
from scrubjay.operators.profile import approx_distinct, distinct_count, null_counts, profile_approx, profile_table
from scrubjay.operators.relational import filter_null, group_count, ranked_counts
from scrubjay.operators.repair import (
    fused_parts,
    filter_fused_rows,
    has_separator,
    is_four_digit,
    repair_shifted_rows,
    strict_rejects,
)
from scrubjay.plans.books import (
    AUTHOR_COUNTS,
    CLEAN_BOOK_COLUMNS,
    RAW_BOOK_COLUMNS,
    RECENT_BOOKS,
    author_counts,
    books_report as write_books_report,
    clean_books,
    empty_to_null,
    recent_books,
    rename_books,
)
from scrubjay.plans.delivery import delivery_job
from scrubjay.plans.works import works_job
from scrubjay.reports import sql
from scrubjay.session import run_dir
from scrubjay.sources.csv import scan_csv_exact, sink_csv_exact
from scrubjay.sources.parquet import scan_parquet, scan_table, sink_parquet, table_path

BOOKS = "books_raw"
DELIVERY = "books_delivery"


def raw_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, BOOKS)


def renamed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue under cleaned column names, values as stored."""
    return rename_books(raw_books(spark, tables_dir))


def input_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed catalogue with empty strings as NULL, as the books job reads its CSV."""
    return empty_to_null(renamed_books(spark, tables_dir))


def cleaned_books(spark: SparkSession, tables_dir: str, corrected: bool = False) -> DataFrame:
    """The books job's output rows."""
    return clean_books(input_books(spark, tables_dir), corrected=corrected)


# --- shifted rows -----------------------------------------------------------------------

FUSED_ROWS_AUDIT_SQL = """
SELECT isbn, book_title AS title, book_author AS author, string_split(book_title, '";') AS parts
FROM books_raw WHERE contains(book_title, '";')
"""


def fused_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose raw title holds the separator a shifted row leaves, with its parts."""
    raw = raw_books(spark, tables_dir)
    return filter_fused_rows(raw, "book_title").select(
        "isbn",
        F.col("book_title").alias("title"),
        F.col("book_author").alias("author"),
        fused_parts(F.col("book_title")).alias("parts"),
    )


FOUR_DIGIT_AUTHORS_SQL = f"""
SELECT isbn, book_author AS author, book_title AS title, {sql.has_separator_sql('book_title')} AS has_separator
FROM books_raw WHERE {sql.four_digit_sql('book_author')}
"""


def four_digit_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose author is exactly four ASCII digits, and whether the title can be split."""
    raw = raw_books(spark, tables_dir)
    return raw.filter(is_four_digit(F.col("book_author"))).select(
        "isbn",
        F.col("book_author").alias("author"),
        F.col("book_title").alias("title"),
        has_separator(F.col("book_title")).alias("has_separator"),
    )


SHIFTED_ROWS_REPAIR_SQL = sql.repaired_books_sql(sql.BOOKS_RENAMED_SQL)
SHIFTED_ROWS_REPAIR_CORRECTED_SQL = sql.repaired_books_sql(sql.BOOKS_RENAMED_SQL, corrected=True)


def shifted_rows_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifted rows moved back as the books job does; year stays text."""
    return repair_shifted_rows(renamed_books(spark, tables_dir)).select(*CLEAN_BOOK_COLUMNS)


def shifted_rows_repair_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifted rows moved back, both URLs included, author stripped of quotes."""
    return repair_shifted_rows(renamed_books(spark, tables_dir), corrected=True).select(*CLEAN_BOOK_COLUMNS)


BOOKS_STRICT_REJECTS_SQL = f"""
WITH b AS ({sql.BOOKS_INPUT_SQL}),
c AS (
  SELECT isbn, author, title,
         coalesce({sql.four_digit_sql('author')}, false) AS four,
         CASE WHEN coalesce({sql.shifted_year_sql('author')}, false)
                   AND (title IS NULL OR {sql.has_separator_sql('title')}) THEN author ELSE year END AS ryear
  FROM b
)
SELECT isbn, 'unsplit_shift' AS reason, author AS value FROM c
WHERE four AND title IS NOT NULL AND NOT {sql.has_separator_sql('title')}
UNION ALL
SELECT isbn, 'bad_year' AS reason, ryear AS value FROM c
WHERE ryear IS NOT NULL AND {sql.year_sql('ryear')} IS NULL
"""


def books_strict_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a strict books run refuses: ``isbn``, ``reason``, ``value``."""
    return strict_rejects(input_books(spark, tables_dir))


# --- title cleaning steps ---------------------------------------------------------------


def _title_step(spark: SparkSession, tables_dir: str, step) -> DataFrame:
    raw = raw_books(spark, tables_dir)
    return raw.select("isbn", F.col("book_title").alias("title_raw"), step(F.col("book_title")).alias("title"))


def _title_step_sql(expr) -> str:
    return f"SELECT isbn, book_title AS title_raw, {expr('book_title')} AS title FROM books_raw"


TITLE_MOJIBAKE_FIX_SQL = _title_step_sql(sql.mojibake_sql)
TITLE_MOJIBAKE_FIX_CORRECTED_SQL = _title_step_sql(lambda x: sql.mojibake_sql(x, corrected=True))
TITLE_STRIP_QUOTES_SQL = _title_step_sql(sql.strip_quotes_sql)
TITLE_DECODE_AMPERSANDS_SQL = _title_step_sql(sql.ampersands_sql)
TITLE_SLASHES_TO_COMMAS_SQL = _title_step_sql(sql.slashes_sql)
TITLE_COLLAPSE_WHITESPACE_SQL = _title_step_sql(sql.collapse_sql)
CLEAN_TITLES_SQL = _title_step_sql(sql.clean_title_sql)
CLEAN_TITLES_CORRECTED_SQL = _title_step_sql(lambda x: sql.clean_title_sql(x, corrected=True))


def title_mojibake_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, fix_mojibake)


def title_mojibake_fix_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, lambda c: fix_mojibake(c, corrected=True))


def title_strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, strip_quotes)


def title_decode_ampersands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, decode_ampersands)


def title_slashes_to_commas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, slashes_to_commas)


def title_collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, collapse_whitespace)


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, clean_title)


def clean_titles_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _title_step(spark, tables_dir, lambda c: clean_title(c, corrected=True))


TITLE_CHANGE_AUDIT_SQL = f"""
SELECT isbn, title_raw, title, CAST(abs(length(title_raw) - length(title)) AS INTEGER) AS changed_chars
FROM ({CLEAN_TITLES_SQL}) WHERE title IS DISTINCT FROM title_raw
"""


def title_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose title the cleaning changes, before and after, with the length change."""
    titles = clean_titles(spark, tables_dir)
    changed_chars: Column = F.abs(F.length("title_raw") - F.length("title")).cast("int")
    return titles.filter(~F.col("title").eqNullSafe(F.col("title_raw"))).withColumn("changed_chars", changed_chars)


YEAR_CAST_SQL = f"SELECT isbn, year_of_publication AS year_raw, {sql.year_sql('year_of_publication')} AS year FROM books_raw"


def year_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication years as int where the text is a whole number, else NULL."""
    raw = raw_books(spark, tables_dir)
    return raw.select(
        "isbn",
        F.col("year_of_publication").alias("year_raw"),
        cast_string_int(F.col("year_of_publication")).alias("year"),
    )


# --- key checks and profiles ------------------------------------------------------------

NULL_AUTHORS_SQL = "SELECT * FROM books_raw WHERE book_author IS NULL"


def null_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with no author (an empty author is not listed)."""
    return filter_null(raw_books(spark, tables_dir), "book_author")


BOOKS_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM books_raw"
    for c in RAW_BOOK_COLUMNS
)


def books_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per raw catalogue column."""
    return null_counts(raw_books(spark, tables_dir))


ISBN_UNIQUENESS_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT isbn) + coalesce(max(CASE WHEN isbn IS NULL THEN 1 ELSE 0 END), 0) AS distinct_isbn,
       count(*) - count(DISTINCT isbn) - coalesce(max(CASE WHEN isbn IS NULL THEN 1 ELSE 0 END), 0) AS extra_rows
FROM books_raw
"""


def isbn_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct ISBNs (NULL counted as a value); unique when extra_rows is 0."""
    checked = distinct_count(raw_books(spark, tables_dir), "isbn")
    return checked.select("row_count", F.col("distinct_count").alias("distinct_isbn"), "extra_rows")


def isbn_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the distinct non-NULL ISBNs."""
    return approx_distinct(raw_books(spark, tables_dir), ["isbn"], ["distinct_isbn_estimate"])


def books_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row and NULL counts with distinct-value estimates for every raw column."""
    return profile_approx(raw_books(spark, tables_dir))


BOOKS_PROFILE_SQL = sql.profile_sql(sql.BOOKS_RENAMED_SQL, [(c, "string") for c in CLEAN_BOOK_COLUMNS], key="isbn")


def books_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per renamed column: type, rows, NULLs, NULL percentage; distinct ISBNs."""
    return profile_table(renamed_books(spark, tables_dir), key="isbn")


# --- cleaned rows and reports on them ---------------------------------------------------

CLEAN_BOOKS_SQL = sql.clean_books_sql()
CLEAN_BOOKS_CORRECTED_SQL = sql.clean_books_sql(corrected=True)
PARQUET_EXPORT_SQL = CLEAN_BOOKS_SQL


def parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned catalogue as Parquet and return the rows read back from it."""
    target = run_dir(spark, "books-parquet")
    sink_parquet(cleaned_books(spark, tables_dir), target)
    return scan_parquet(spark, target)


BOOKS_RECENT_SQL = f"SELECT title, author, year FROM ({CLEAN_BOOKS_SQL}) WHERE year > 2000"
AUTHOR_BOOK_COUNTS_SQL = f'SELECT author, count(*) AS "count" FROM ({CLEAN_BOOKS_SQL}) GROUP BY author ORDER BY 2 DESC, author NULLS FIRST'
BOOKS_PER_PUBLISHER_SQL = f'SELECT publisher, count(*) AS "count" FROM ({CLEAN_BOOKS_SQL}) GROUP BY publisher ORDER BY 2 DESC, publisher NULLS FIRST'
BOOKS_PER_YEAR_SQL = f'SELECT year, count(*) AS "count" FROM ({CLEAN_BOOKS_SQL}) GROUP BY year ORDER BY year NULLS FIRST'
BOOKS_REPORT_SQL = f"""
SELECT 'recent_books' AS output, count(*) AS row_count FROM ({BOOKS_RECENT_SQL})
UNION ALL
SELECT 'author_counts' AS output, count(*) AS row_count FROM ({AUTHOR_BOOK_COUNTS_SQL})
"""


def books_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, author and year of cleaned books published after 2000; also written as CSV
    to ``recent_books`` under a fresh report root."""
    recent = recent_books(cleaned_books(spark, tables_dir))
    folder = f"{run_dir(spark, 'books-report')}/{RECENT_BOOKS}"
    sink_csv_exact(recent, folder)
    return scan_csv_exact(spark, folder, recent.schema)


def author_book_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned books per author, largest first; also written as CSV to ``author_counts``."""
    counts = author_counts(cleaned_books(spark, tables_dir))
    folder = f"{run_dir(spark, 'books-report')}/{AUTHOR_COUNTS}"
    sink_csv_exact(counts, folder)
    return scan_csv_exact(spark, folder, counts.schema).orderBy(F.desc("count"), F.asc_nulls_first("author"))


def books_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports written under one fresh root; rows written per output."""
    return write_books_report(spark, cleaned_books(spark, tables_dir), run_dir(spark, "books-report"))


BOOKS_CLEAN_PROFILE_SQL = sql.profile_sql(
    CLEAN_BOOKS_SQL, [(c, "int" if c == "year" else "string") for c in CLEAN_BOOK_COLUMNS], key="isbn"
)


def books_clean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the cleaned catalogue: types after the casts, rows, NULLs and NULL shares
    per column, and distinct ISBNs. Set beside ``books_profile`` it shows how many years
    the lenient cast turned into NULL and how many empty fields the CSV reading dropped."""
    return profile_table(cleaned_books(spark, tables_dir), key="isbn")


def books_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned books per exact publisher string, largest first."""
    return ranked_counts(cleaned_books(spark, tables_dir), "publisher", name="count")


def books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned books per publication year, NULL and implausible years included."""
    counts = group_count(cleaned_books(spark, tables_dir), "year", name="count")
    return counts.orderBy(F.col("year").asc_nulls_first())


# --- works and deliveries ---------------------------------------------------------------

CATALOG_WORKS_SQL = rf"""
WITH editions AS (
  SELECT isbn, title, author,
         regexp_replace(lower(title), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS title_key,
         regexp_replace(lower(CASE WHEN length(author) - length(replace(author, ',', '')) = 1
                                   THEN split_part(author, ',', 2) || split_part(author, ',', 1)
                                   ELSE author END), '[^\p{{L}}\p{{Nd}}]', '', 'g') AS author_key
  FROM (SELECT DISTINCT isbn, title, author FROM ({CLEAN_BOOKS_SQL}))
), keyed AS (
  SELECT *, CASE WHEN title_key != '' AND author_key != '' THEN '' ELSE isbn END AS own FROM editions
)
SELECT isbn, title, author,
       min(isbn) OVER same_work AS work, count(*) OVER same_work AS editions
FROM keyed
WINDOW same_work AS (PARTITION BY own, CASE WHEN own = '' THEN title_key END, CASE WHEN own = '' THEN author_key END)
"""


def catalog_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The works job end to end: each edition with its work, read from the job's output."""
    return works_job(spark, table_path(tables_dir, BOOKS), run_dir(spark, "works"))


_DELIVERED_SQL = CLEAN_BOOKS_SQL.replace(BOOKS, DELIVERY)
_REVISED_SQL = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in CLEAN_BOOK_COLUMNS)
CATALOG_APPLY_DELIVERY_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM ({CLEAN_BOOKS_SQL})), n AS (SELECT DISTINCT * FROM ({_DELIVERED_SQL}))
SELECT n.*, CASE WHEN o.isbn IS NULL THEN 'new' WHEN {_REVISED_SQL} THEN 'revised' ELSE 'unchanged' END AS change
FROM n LEFT JOIN o ON n.isbn = o.isbn
UNION ALL
SELECT o.*, 'kept' FROM o WHERE isbn NOT IN (SELECT isbn FROM n)
"""


def catalog_apply_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery job end to end: the catalogue after the later delivery, read from its output."""
    sources = (table_path(tables_dir, name) for name in (BOOKS, DELIVERY))
    return delivery_job(spark, *sources, run_dir(spark, "delivery"))


def catalog_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, authors and publishers of the repaired catalogue with mis-decoded letters restored."""
    books = shifted_rows_repair_corrected(spark, tables_dir)
    return books.select("isbn", *(restore_letters(F.col(name)).alias(name) for name in ("title", "author", "publisher")))
