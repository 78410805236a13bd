"""Place-name rules for the parts of a free-text reader location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.strings import array_size, split_string, title_case, upper_case

# Location parts that mean "not given"; NULL (a missing part) counts as well.
PLACEHOLDERS: tuple[str, ...] = ("", "n/a", ",")

# Lower-case abbreviations that are written in upper case, in any position.
ABBREVIATIONS: tuple[str, ...] = ("ny", "nyc", "la", "dc", "sf", "usa", "uk", "uae", "eu", "u.a.e")

# Label for a missing or placeholder part.
UNKNOWN = "Unknown"

# Separator between the parts of a location, and the names of the first three parts.
LOCATION_SEPARATOR = ", "
PLACE_PARTS: tuple[str, ...] = ("city", "region", "country")


def in_list(col: Column, values) -> Column:
    """Case-sensitive membership in a literal list (NULL for a NULL value)."""
    return col.isin(list(values))


def is_placeholder(col: Column, tokens=PLACEHOLDERS) -> Column:
    """True for NULL or a value equal to one of the placeholder tokens."""
    return col.isNull() | in_list(col, tokens)


def fill_unknown(col: Column, tokens=PLACEHOLDERS, label: str = UNKNOWN) -> Column:
    """Replace NULL and placeholder tokens with ``label``; keep other values as typed."""
    return F.when(is_placeholder(col, tokens), F.lit(label)).otherwise(col)


def title_words(col: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest."""
    return title_case(col)


def normalize_place(col: Column, abbreviations=ABBREVIATIONS) -> Column:
    """Upper-case a listed abbreviation; otherwise hyphens and slashes become spaces and the
    words are title-cased. NULL stays NULL."""
    spaced = F.replace(F.replace(col, F.lit("-"), F.lit(" ")), F.lit("/"), F.lit(" "))
    return F.when(in_list(col, abbreviations), upper_case(col)).otherwise(title_words(spaced))


def clean_place(col: Column, tokens=PLACEHOLDERS, abbreviations=ABBREVIATIONS, label: str = UNKNOWN) -> Column:
    """First rule that applies: placeholder -> label, abbreviation -> upper, else title case."""
    return F.when(is_placeholder(col, tokens), F.lit(label)).otherwise(normalize_place(col, abbreviations))


def location_parts(col: Column, separator: str = LOCATION_SEPARATOR) -> Column:
    """Split a location at every separator, keeping empty parts (trailing ones too)."""
    return split_string(col, _literal_pattern(separator))


def part_count(col: Column, separator: str = LOCATION_SEPARATOR) -> Column:
    """Number of parts of a location; NULL for a NULL location."""
    return array_size(location_parts(col, separator))


def _literal_pattern(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "\\Q" + text + "\\E"
