"""Shared utilities for embedding operators."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str, dimensions: int | None = None) -> Column:
    """Check that a vector is non-null, nonzero, finite and, if given, of length `dimensions`."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < F.lit(float("inf")))
    is_valid = is_finite & F.exists(vector_col, lambda x: x != 0)
    if dimensions is not None:
        is_valid &= F.size(vector_col) == dimensions
    return F.coalesce(is_valid, F.lit(False))


def hash128(*columns: str) -> Column:
    """Return a 128-bit hash, which is a much cheaper grouping or join key than a vector."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("low", "high"))
    )


def most_common_dimension(df: DataFrame, vector_col: str) -> int:
    """Return the most common length of valid vectors (smallest on ties), or 1 if there are none."""
    mode_df = df.filter(is_valid_vector(vector_col)).select(
        F.mode(F.size(vector_col), deterministic=True)
    )
    return mode_df.first()[0] or 1


def to_embedding_matrix(rows: Iterable[Any]) -> np.ndarray:
    """Stack the rows' `embedding` values into a float64 matrix."""
    return np.array([row.embedding for row in rows], np.float64)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding intermediate overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
