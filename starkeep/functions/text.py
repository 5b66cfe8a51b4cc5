"""String truncation, padding and normalization.

Widths are measured in Unicode code points, and "space" means U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_width(text: Column | str, width: int) -> Column:
    """Truncate text to at most `width` characters."""
    return F.substring(text, 1, width)


def to_fixed_width(text: Column | str, width: int) -> Column:
    """Truncate text or right-pad it with spaces to exactly `width` characters."""
    return F.rpad(text, width, " ")


def truncated_suffix(text: Column | str, width: int) -> Column:
    """Return the suffix removed by `truncate_to_width` and `to_fixed_width`."""
    return F.substr(text, F.lit(width + 1))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def caseless(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces to emulate a case-insensitive collation."""
    return F.lower(F.rtrim(text))


def match_form(text: Column | str) -> Column:
    """Trim and lowercase text for record matching, returning null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))
