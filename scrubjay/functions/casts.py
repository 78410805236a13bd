"""Lenient casts: NULL instead of an error for text or numbers that do not convert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as text: optional sign and ASCII digits, with optional surrounding
# whitespace (space, tab, LF, CR, vertical tab, form feed). \z anchors at the very end.
WHOLE_NUMBER = r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)[ \t\n\r\x0B\f]*\z"

# A decimal number as text, also as Spark writes a double. Text such as '34d' or '0x1p3' is none.
DECIMAL_NUMBER = r"^[ \t\n\r\x0B\f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*\z"


def cast_string_int(col: Column, strict: bool = False) -> Column:
    """Text to int: the value of a whole number that fits in 32 bits, else NULL.

    ``'7.0'``, ``'1e3'``, ``'unknown'`` and ``''`` give NULL; ``'0'`` gives 0 and there is no
    range check. With ``strict=True`` a value that does not convert raises an error instead.
    """
    converted = F.regexp_extract(col, WHOLE_NUMBER, 1).try_cast("int")
    if strict:
        return _raise_unconverted(col, converted, "not a whole number in int range")
    return converted


def cast_double_int(col: Column, strict: bool = False) -> Column:
    """Number to int, truncating toward zero: 34.9 -> 34, -0.5 -> 0.

    NULL, NaN, infinities and values outside the 32-bit range give NULL; there is no
    plausibility range. Text input is read as a decimal number first. With ``strict=True``
    an unconvertible value raises an error instead.
    """
    number = F.when(col.cast("string").rlike(DECIMAL_NUMBER), col.try_cast("double"))
    converted = number.try_cast("int")
    if strict:
        return _raise_unconverted(col, converted, "not convertible to int")
    return converted


def _raise_unconverted(col: Column, converted: Column, reason: str) -> Column:
    """``converted``, raising a task error for a non-NULL input that did not convert."""
    failed = col.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"{reason}: "), col.cast("string"))
    return F.when(failed, F.raise_error(message).cast("int")).otherwise(converted)
