"""DuckDB SQL fragments that state the cleaning rules independently of Spark.

They build the reference SQL texts of the reports. Each function takes a SQL expression
and returns a SQL expression.
"""

from __future__ import annotations

from scrubjay.functions.places import ABBREVIATIONS, PLACEHOLDERS
from scrubjay.functions.text import mojibake_rules

# Whitespace class of the cleaning and cast rules, in RE2 syntax.
SQL_WHITESPACE = r"[ \t\n\r\x0B\f]"

# The renamed catalogue, exactly as stored.
BOOKS_RENAMED_SQL = """
SELECT isbn, book_title AS title, book_author AS author, year_of_publication AS year,
       publisher, image_url_s AS image_url_small, image_url_m AS image_url_medium,
       image_url_l AS image_url_large
FROM books_raw
"""

# The renamed catalogue as a CSV reader delivers it: empty strings become NULL.
BOOKS_INPUT_SQL = """
SELECT nullif(isbn, '') AS isbn, nullif(book_title, '') AS title,
       nullif(book_author, '') AS author, nullif(year_of_publication, '') AS year,
       nullif(publisher, '') AS publisher, nullif(image_url_s, '') AS image_url_small,
       nullif(image_url_m, '') AS image_url_medium, nullif(image_url_l, '') AS image_url_large
FROM books_raw
"""


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def mojibake_sql(x: str, corrected: bool = False) -> str:
    out = x
    for find, repl in mojibake_rules(corrected):
        out = f"replace({out}, '{find}', '{repl}')"
    return out


def strip_quotes_sql(x: str) -> str:
    return f"""replace(replace({x}, '\\', ''), '"', '')"""


def ampersands_sql(x: str) -> str:
    return f"replace({x}, '&amp;', '&')"


def slashes_sql(x: str) -> str:
    return f"replace({x}, '/', ', ')"


def collapse_sql(x: str) -> str:
    return f"trim(regexp_replace({x}, '{SQL_WHITESPACE}+', ' ', 'g'), ' ')"


def clean_title_sql(x: str, corrected: bool = False) -> str:
    return collapse_sql(slashes_sql(ampersands_sql(strip_quotes_sql(mojibake_sql(x, corrected)))))


def year_sql(x: str) -> str:
    pattern = f"^{SQL_WHITESPACE}*([+-]?[0-9]+){SQL_WHITESPACE}*$"
    return f"TRY_CAST(regexp_extract({x}, '{pattern}', 1) AS INTEGER)"


def four_digit_sql(x: str) -> str:
    return f"regexp_full_match({x}, '[0-9]{{4}}')"


def shifted_year_sql(x: str) -> str:
    """Four digits and at most one line break."""
    return f"regexp_full_match({x}, '[0-9]{{4}}(\\r\\n|[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}])?')"


def has_separator_sql(x: str) -> str:
    return f"""coalesce(contains({x}, '";'), false)"""


def repaired_books_sql(source: str, corrected: bool = False) -> str:
    """Shifted rows moved back, over a renamed catalogue query ``source``."""
    author = "parts[2]" if not corrected else strip_quotes_sql("parts[2]")
    small = "image_url_small" if not corrected else "CASE WHEN shifted THEN publisher ELSE image_url_small END"
    medium = "image_url_medium" if not corrected else "CASE WHEN shifted THEN image_url_small ELSE image_url_medium END"
    return f"""
SELECT isbn,
       CASE WHEN shifted THEN parts[1] ELSE title END AS title,
       CASE WHEN shifted THEN {author} ELSE author END AS author,
       CASE WHEN shifted THEN author ELSE year END AS year,
       CASE WHEN shifted THEN year ELSE publisher END AS publisher,
       {small} AS image_url_small,
       {medium} AS image_url_medium,
       CASE WHEN shifted THEN image_url_medium ELSE image_url_large END AS image_url_large
FROM (
  SELECT *, coalesce({shifted_year_sql('author')}, false)
            AND (title IS NULL OR {has_separator_sql('title')}) AS shifted,
         string_split(title, '";') AS parts
  FROM ({source})
)
"""


def clean_books_sql(corrected: bool = False) -> str:
    """The cleaned catalogue: CSV-read input, repaired, titles cleaned, year cast."""
    return f"""
SELECT isbn, {clean_title_sql('title', corrected)} AS title, author, {year_sql('year')} AS year,
       publisher, image_url_small, image_url_medium, image_url_large
FROM ({repaired_books_sql(BOOKS_INPUT_SQL, corrected)})
"""


def initcap_sql(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")


def placeholder_sql(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({sql_list(PLACEHOLDERS)}))"


def normalize_place_sql(x: str) -> str:
    spaced = f"regexp_replace({x}, '[-/]', ' ', 'g')"
    return f"CASE WHEN {x} IN ({sql_list(ABBREVIATIONS)}) THEN upper({x}) ELSE {initcap_sql(spaced)} END"


def fill_unknown_sql(x: str) -> str:
    return f"CASE WHEN {placeholder_sql(x)} THEN 'Unknown' ELSE {x} END"


def clean_place_sql(x: str) -> str:
    return f"CASE WHEN {placeholder_sql(x)} THEN 'Unknown' ELSE {normalize_place_sql(x)} END"


def age_sql(x: str) -> str:
    """Double to int truncating toward zero; NULL for NaN, infinities and overflow."""
    return (f"CASE WHEN isfinite({x}) AND trunc({x}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({x}) AS INTEGER) END")


def pct_sql(nulls: str, rows: str) -> str:
    return f"CASE WHEN {rows} > 0 THEN CAST(({nulls} * 100) // {rows} AS INTEGER) END"


def profile_sql(source: str, columns, key: str | None = None, with_type: bool = True) -> str:
    """Per-column profile rows over ``source``; ``columns`` is a list of (name, type)."""
    aggs = ["count(*) AS n_rows"]
    for i, (name, _) in enumerate(columns):
        aggs.append(f'count(*) FILTER (WHERE "{name}" IS NULL) AS n{i}')
    if key is not None:
        aggs.append(f'count(DISTINCT "{key}") + coalesce(max(CASE WHEN "{key}" IS NULL THEN 1 ELSE 0 END), 0) AS d')
    parts = []
    for i, (name, dtype) in enumerate(columns):
        fields = [f"'{name}' AS \"column\""]
        if with_type:
            fields.append(f"'{dtype}' AS data_type")
        fields += ["n_rows AS row_count", f"n{i} AS null_count", f"{pct_sql(f'n{i}', 'n_rows')} AS null_pct"]
        if key is not None:
            fields.append(("d" if name == key else "CAST(NULL AS BIGINT)") + " AS distinct_count")
        parts.append("SELECT " + ", ".join(fields) + " FROM agg")
    return f"WITH agg AS (SELECT {', '.join(aggs)} FROM ({source}))\n" + "\nUNION ALL\n".join(parts)
