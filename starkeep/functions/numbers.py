"""Strict numeric parsing. Malformed or out-of-range input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a bigint."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as an int."""
    return _cast_if_matches(text, "-?[0-9]+", "int")


def parse_money(text: Column) -> Column:
    """Parse an amount with an optional minus sign and fractional part.

    The result is rounded half away from zero to four decimal places.
    """
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", MONEY_TYPE)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
