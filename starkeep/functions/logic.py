"""Predicates, conditional labels and aggregates with explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def has_null(col_names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(F.isnull(name) for name in col_names)


def measures_differ(
    col_pairs: Iterable[tuple[str, str]], null_safe: bool = False
) -> Column:
    """Check whether any pair of columns differs.

    By default, comparisons with null are unknown, so the result is null if the only changes are to
    or from null. With `null_safe`, null equals null and differs from every non-null value.
    """
    if null_safe:
        return any_of(~F.equal_null(old, new) for old, new in col_pairs)
    return any_of(F.col(old) != F.col(new) for old, new in col_pairs)


def first_matching_label(
    conditions: Mapping[Any, Column], otherwise: Any = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def decode(code: Column | str, labels: Mapping[Any, Any]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(as_column(code) == key, label) for key, label in labels.items())
    )


def int_divide(dividend: Column | str, divisor: int) -> Column:
    """Return the quotient as an int, truncated towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor)).cast("int")


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))
