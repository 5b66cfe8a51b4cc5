"""Sync a slowly changing dimension (SCD Type 2) with a full snapshot of its source.

`compare_snapshot` assigns an action to every id in one shuffle of both tables, and
`apply_changes` applies those actions to produce the updated dimension:

    source row     current versions       action      effect
    one            all equal to it        unchanged
    one            some differ            update      expire them, insert a version
    one            none                   insert      insert a version
    none           some                   delete      expire them
    several        any                    conflict    none
    null id        n/a                    null_key    none

Ids missing from the source are treated as deleted, so the snapshot must be complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import first_matching_label, has_null
from starkeep.functions.text import caseless
from starkeep.operators.actions import (
    ACTION,
    CONFLICT,
    DELETE,
    INSERT,
    NULL_KEY,
    UNCHANGED,
    UPDATE,
    ActionCounter,
    ActionCounts,
)
from starkeep.operators.dimension import (
    IS_CURRENT,
    END,
    Dimension,
    current_rows,
    max_surrogate_key,
    is_current,
    open_versions,
)
from starkeep.operators.dml import insert_select, update_where
from starkeep.operators.skew import spread_join
from starkeep.sources.scratch import materialize

_RAW_ID = "_spelling"


@dataclass(frozen=True)
class Policy:
    """Options for how a sync handles changes. By default, any difference creates a new version."""

    # Expiring an id also overwrites the end date of its previously expired versions.
    restamp_history: bool = False
    # Attributes overwritten in the current version instead of creating a new one.
    overwrite_current: Sequence[str] = ()
    # Attributes overwritten in all versions instead of creating a new one (SCD Type 1).
    overwrite_history: Sequence[str] = ()
    # String attributes compared ignoring case and trailing spaces.
    ignore_case: Sequence[str] = ()
    # Match string ids in lower case. A new version uses the raw source id that sorts first.
    caseless_ids: bool = False

    @property
    def overwritten(self) -> tuple[str, ...]:
        return (*self.overwrite_current, *self.overwrite_history)

    def matchable(self, df: DataFrame, spec: Dimension) -> DataFrame:
        """Normalize ids for matching. `as_spelled` restores the original values."""
        if not self.caseless_ids:
            return df
        string_ids = (
            name
            for name, data_type in df.dtypes
            if name in spec.ids and data_type == "string"
        )
        lowercase_ids = {name: F.lower(name) for name in string_ids}
        return df.withColumns({_RAW_ID: F.struct(*spec.ids), **lowercase_ids})

    def as_spelled(self, df: DataFrame, spec: Dimension) -> DataFrame:
        if not self.caseless_ids:
            return df
        return df.withColumns({name: F.col(_RAW_ID)[name] for name in spec.ids}).drop(
            _RAW_ID
        )


def compare_snapshot(
    dim: DataFrame, source: DataFrame, spec: Dimension, policy: Policy = Policy()
) -> DataFrame:
    """Return one row per id that is in the source or has a current version.

    Each row has the `matchable` id, its `action`, and `new`, the source attributes as a struct.
    """
    if unknown := {*policy.overwritten, *policy.ignore_case} - set(spec.attributes):
        raise ValueError(f"the dimension has no attribute {', '.join(sorted(unknown))}")
    incoming = policy.matchable(
        source.select(*spec.ids, spec.values().alias("given")), spec
    )
    tracked = _tracked_attributes(spec.values(), spec, policy)
    current = policy.matchable(current_rows(dim), spec).select(
        *spec.ids, tracked.alias("stored")
    )
    raw_id_cols = [_RAW_ID] if policy.caseless_ids else []
    # A side's rows are all equal if and only if its min equals its max. Unlike a join, these
    # aggregates reduce any number of rows per id before the shuffle.
    per_id = (
        incoming.unionByName(current, allowMissingColumns=True)
        .groupBy(*spec.ids)
        .agg(
            F.min("given").alias("new"),
            (F.min("given") != F.max("given")).alias("conflicting"),
            F.min("stored").alias("old"),
            (F.min("stored") != F.max("stored")).alias("mixed"),
            *(F.min(name).alias(name) for name in raw_id_cols),
        )
    )
    action = first_matching_label(
        {
            NULL_KEY: has_null(spec.ids),
            CONFLICT: F.col("conflicting"),
            INSERT: F.isnull("old"),
            DELETE: F.isnull("new"),
            UPDATE: F.col("mixed")
            | (F.col("old") != _tracked_attributes(F.col("new"), spec, policy)),
        },
        otherwise=UNCHANGED,
    )
    return per_id.select(*spec.ids, action.alias(ACTION), "new", *raw_id_cols)


def find_changes(
    dim: DataFrame, source: DataFrame, spec: Dimension, policy: Policy = Policy()
) -> tuple[DataFrame, ActionCounts]:
    """Run `compare_snapshot` once; return the rows `apply_changes` needs and counts per action."""
    counter = ActionCounter(compare_snapshot(dim, source, spec, policy))
    changes = (
        counter.rows
        if policy.overwritten
        else counter.rows.filter(F.col(ACTION) != UNCHANGED)
    )
    return materialize(changes, "dimension-changes"), counter.counts()


def apply_changes(
    dim: DataFrame,
    changes: DataFrame,
    spec: Dimension,
    load_date: int,
    after_key: int,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return the full dimension with `changes` applied. New keys follow `after_key` in id order."""
    action = F.col(ACTION)
    in_source = action.isin(INSERT, UPDATE, UNCHANGED)
    should_expire = action.isin(INSERT, UPDATE, DELETE) & (
        is_current() | F.lit(policy.restamp_history)
    )

    def get_new_values(columns: Sequence[str]) -> dict[str, Column]:
        return {name: F.col("new")[name] for name in columns}

    existing = spread_join(
        policy.matchable(dim, spec), changes.drop(_RAW_ID), spec.ids, "left"
    )
    existing = policy.as_spelled(existing, spec)
    existing = update_where(
        existing, in_source, get_new_values(policy.overwrite_history)
    )
    existing = update_where(
        existing, in_source & is_current(), get_new_values(policy.overwrite_current)
    )
    existing = update_where(existing, should_expire, {END: load_date, IS_CURRENT: 0})
    upserts = policy.as_spelled(changes.filter(action.isin(INSERT, UPDATE)), spec)
    new_versions = open_versions(
        upserts.select(*spec.ids, "new.*"), spec, load_date, after_key
    )
    return insert_select(existing.select(*dim.columns), new_versions)


def sync(
    dim: DataFrame,
    source: DataFrame,
    spec: Dimension,
    load_date: int,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return the dimension after syncing it with a full snapshot of its source."""
    changes, _ = find_changes(dim, source, spec, policy)
    return apply_changes(
        dim, changes, spec, load_date, max_surrogate_key(dim, spec.key), policy
    )


def _tracked_attributes(attributes: Column, spec: Dimension, policy: Policy) -> Column:
    """Return the attributes whose changes create a new version, normalized for comparison."""
    fields = [
        (
            caseless(attributes[name])
            if name in policy.ignore_case
            else attributes[name]
        ).alias(name)
        for name in spec.attributes
        if name not in policy.overwritten
    ]
    return F.struct(*fields) if fields else F.lit(True)
