"""The three steps of an SCD Type 2 sync, for loads that need only some of them.

An incremental feed, for example, needs the first two but must not expire ids missing from the
feed. With one source row per id and at most one current version per id, running all three in
order is equivalent to `scd.sync`, which is cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkeep.functions.logic import has_null
from starkeep.operators.dimension import (
    IS_CURRENT,
    END,
    Dimension,
    current_rows,
    max_surrogate_key,
    is_current,
    open_versions,
)
from starkeep.operators.dml import insert_select, update_by_keys
from starkeep.operators.integrity import except_distinct


def find_added_or_changed(
    dim: DataFrame, source: DataFrame, spec: Dimension
) -> DataFrame:
    """Return the distinct source rows that have no identical current version."""
    return except_distinct(source, current_rows(dim), spec.source_columns)


def find_removed(dim: DataFrame, source: DataFrame, spec: Dimension) -> DataFrame:
    """Return the distinct ids and attributes of current versions with no identical source row."""
    return except_distinct(current_rows(dim), source, spec.source_columns)


def expire_changed(
    dim: DataFrame,
    source: DataFrame,
    spec: Dimension,
    load_date: int,
    restamp_history: bool = False,
) -> DataFrame:
    """Step 1: expire the versions of ids whose source row is new or has changed."""
    return _close(
        dim,
        find_added_or_changed(dim, source, spec).select(*spec.ids),
        load_date,
        restamp_history,
    )


def insert_versions(
    dim: DataFrame, source: DataFrame, spec: Dimension, load_date: int
) -> DataFrame:
    """Step 2: insert a version for each source row that has no identical current version."""
    upserts = find_added_or_changed(dim, source, spec).filter(~has_null(spec.ids))
    return insert_select(
        dim, open_versions(upserts, spec, load_date, max_surrogate_key(dim, spec.key))
    )


def expire_deleted(
    dim: DataFrame,
    source: DataFrame,
    spec: Dimension,
    load_date: int,
    restamp_history: bool = False,
) -> DataFrame:
    """Step 3: expire ids with a current version that is no longer in the source."""
    return _close(
        dim,
        find_removed(dim, source, spec).select(*spec.ids),
        load_date,
        restamp_history,
    )


def _close(
    dim: DataFrame, ids: DataFrame, end_date: int, restamp_history: bool
) -> DataFrame:
    condition = None if restamp_history else is_current()
    return update_by_keys(dim, ids, {END: end_date, IS_CURRENT: 0}, condition)
