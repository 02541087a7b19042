"""Text expressions for filling and normalizing attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written into warehouse text columns whose source value is missing.
MISSING_TEXT = "N/A"
# All white space of Unicode; the last such character is U+3000.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def fill_missing(c: Column, value: str = MISSING_TEXT) -> Column:
    """NULL becomes ``value``; empty strings, padding and case are kept."""
    return F.coalesce(c, F.lit(value))


def stripped(c: Column) -> Column:
    """Text without white space of any kind at both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def normalized_key(c: Column) -> Column:
    """Stripped, upper-cased text for grouping values that differ only in case or padding."""
    return F.upper(stripped(c))
