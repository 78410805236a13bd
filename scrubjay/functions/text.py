"""Book-title cleaning: mis-decoded accents, stray quotes, HTML ampersands, slashes, blanks.

Each step is a ``Column -> Column`` function; ``clean_title`` chains them in the books job's
order. All replacements are literal (no regular expressions) except the whitespace collapse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubjay.functions.strings import contains_any, delete_chars, replace_regex, trim_spaces

# Literal find -> replace pairs that repair accented letters which were decoded twice.
# Numbered 1 to 18 in the order the books job applies them. The "?" is a real question mark.
# Rule 5 is a prefix of rules 6-13 and so pre-empts them, and rule 18 also turns a genuine
# "Ã" into "í"; both effects are part of the job's output and are kept.
MOJIBAKE_RULES: tuple[tuple[str, str], ...] = (
    ("í²", "ò"),
    ("í¨", "è"),
    ("í¡", "à"),
    ("Ã?Â©", "é"),
    ("Ã?Â", "à"),
    ("Ã?Â¨", "è"),
    ("Ã?Âª", "ê"),
    ("Ã?Â«", "ë"),
    ("Ã?Â´", "ô"),
    ("Ã?Â®", "î"),
    ("Ã?Â¯", "ï"),
    ("Ã?Â¹", "ù"),
    ("Ã?Â§", "ç"),
    ("Ã³", "ó"),
    ("Ã±", "ñ"),
    ("Ã¡", "á"),
    ("Ã©", "é"),
    ("Ã", "í"),
)

# Corrected order, by rule number: longer sequences before their prefix (rule 5), and the
# "í" pairs (rules 1-3) after rule 18, which is what produces their "í".
CORRECTED_ORDER: tuple[int, ...] = (4, 6, 7, 8, 9, 10, 11, 12, 13, 5, 14, 15, 16, 17, 18, 1, 2, 3)

# Characters the quote-stripping step deletes: backslash and double quote.
QUOTE_CHARS = '\\"'

# Whitespace collapsed into one space: space, tab, LF, CR, vertical tab and form feed.
# No-break and other Unicode spaces are not included and survive.
WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"
# The same characters other than the space, which alone never needs collapsing.
OTHER_WHITESPACE = ("\t", "\n", "\r", "\x0b", "\f")


def mojibake_rules(corrected: bool = False) -> tuple[tuple[str, str], ...]:
    """The replacement rules in application order."""
    if not corrected:
        return MOJIBAKE_RULES
    return tuple(MOJIBAKE_RULES[number - 1] for number in CORRECTED_ORDER)


def _leads(rules) -> list[str]:
    """The first characters of the rules' find strings; no rule fires without one."""
    return sorted({find[0] for find, _ in rules})


def replace_all(col: Column, find: str, repl: str) -> Column:
    """Replace every non-overlapping occurrence of the literal ``find``, left to right."""
    return F.replace(col, F.lit(find), F.lit(repl))


def _apply_rules(col: Column, rules) -> Column:
    return reduce(lambda acc, rule: replace_all(acc, rule[0], rule[1]), rules, col)


def _strip(col: Column) -> Column:
    return F.translate(col, QUOTE_CHARS, "")


def _collapse(col: Column) -> Column:
    return trim_spaces(replace_regex(col, WHITESPACE_RUN, " "))


def _needs_collapse(col: Column) -> Column:
    """Whether collapsing can change the value: another whitespace character than the
    space, a double space, or an outer space."""
    return contains_any(col, [*OTHER_WHITESPACE, "  "]) | col.startswith(" ") | col.endswith(" ")


def fix_mojibake(col: Column, rules=None, corrected: bool = False) -> Column:
    """Apply the replacement rules one after another, each to the previous result.

    A rule can only fire where one of its find strings occurs, so a value holding none of
    the characters that begin them is returned as is after a few substring tests.
    """
    ordered = mojibake_rules(corrected) if rules is None else rules
    return F.when(contains_any(col, _leads(ordered)), _apply_rules(col, ordered)).otherwise(col)


def strip_quotes(col: Column) -> Column:
    """Delete every backslash and double quote; other quote marks stay."""
    return delete_chars(col, QUOTE_CHARS)


def decode_ampersands(col: Column) -> Column:
    """Turn ``&amp;`` into ``&`` in one pass, so ``&amp;amp;`` becomes ``&amp;``."""
    return replace_all(col, "&amp;", "&")


def slashes_to_commas(col: Column) -> Column:
    """Turn each ``/`` into a comma and a space; surrounding spaces are kept."""
    return replace_all(col, "/", ", ")


def collapse_whitespace(col: Column) -> Column:
    """Reduce each whitespace run to one space, then drop a leading and trailing space.

    An already collapsed value skips the regular expression, which would decode and
    re-encode every string.
    """
    return F.when(_needs_collapse(col), _collapse(col)).otherwise(col)


def clean_title(col: Column, corrected: bool = False) -> Column:
    """The books job's title cleaning: mojibake, quotes, ampersands, slashes, whitespace.

    A title that holds nothing any step acts on (no mojibake lead character, backslash,
    double quote, ``&amp;``, slash, tab or line break, double or outer space) is returned
    as is after a few byte searches; the others go through all five steps. The test looks
    only at the raw title, so the expression stays linear in the number of steps.
    """
    rules = mojibake_rules(corrected)
    cleaned = _collapse(slashes_to_commas(decode_ampersands(_strip(_apply_rules(col, rules)))))
    acted_on = contains_any(col, [*_leads(rules), *QUOTE_CHARS, "&amp;", "/"]) | _needs_collapse(col)
    return F.when(acted_on, cleaned).otherwise(col)
