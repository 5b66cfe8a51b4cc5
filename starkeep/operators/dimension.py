"""Schema and versioning helpers for type 2 slowly changing dimensions (SCD).

A dimension has one row per version of a business key. A version is valid from `start_date`
(inclusive) to `end_date` (exclusive). Both are date keys, and an open version has a null end date.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.ordering import numbered

START = "start_date"
END = "end_date"
IS_CURRENT = "is_current"

MIN_DATE_KEY = -(2**31)


@dataclass(frozen=True)
class Dimension:
    """Column names for a dimension's surrogate key, business key and source attributes."""

    key: str
    ids: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (*self.ids, *self.attributes)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.source_columns, START, END, IS_CURRENT)

    def values(self) -> Column:
        """Return the attributes as a struct, which makes comparing them null-safe."""
        return F.struct(*self.attributes)


def is_current() -> Column:
    return F.col(IS_CURRENT) == 1


def current_rows(dim: DataFrame) -> DataFrame:
    """Return versions flagged as current. A corrupt dimension may have several per business key."""
    return dim.filter(is_current())


def max_surrogate_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0))).collect()[0][0]


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign deterministic, consecutive keys to new rows, starting after the existing maximum."""
    keyed = numbered(
        new_rows, order_by, key_col, after=max_surrogate_key(existing, key_col)
    )
    return keyed.select(key_col, *new_rows.columns)


def open_versions(
    source: DataFrame, spec: Dimension, date_key: int, after_key: int
) -> DataFrame:
    """Create current versions starting on `date_key` from source rows, one per business key.

    Surrogate keys are assigned in business key order.
    """
    keyed = numbered(source, spec.ids, spec.key, after_key)
    return keyed.withColumns(
        {START: F.lit(date_key), END: F.lit(None).cast("int"), IS_CURRENT: F.lit(1)}
    )
