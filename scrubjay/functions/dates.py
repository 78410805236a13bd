"""Calendar parts of timestamps, taken from the stored wall-clock value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_year(ts: Column) -> Column:
    """Calendar year as int; NULL for NULL."""
    return F.year(ts)


def extract_month(ts: Column) -> Column:
    """Month 1 to 12 as int; NULL for NULL."""
    return F.month(ts)
