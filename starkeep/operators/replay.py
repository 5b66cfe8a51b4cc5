"""Replay many snapshots or change log entries into an SCD Type 2 dimension in one batch.

The result equals running the syncs sequentially, but the work doesn't grow with their number.
Snapshots and logs are first converted to *states*: rows with a business id, the `start_date` on
which the state was observed, and `state`, the attributes as a struct or null if the id was absent.
Each id's consecutive states are then compared to detect changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.logic import has_null
from starkeep.operators.dimension import (
    MIN_DATE_KEY,
    IS_CURRENT,
    END,
    START,
    Dimension,
    current_rows,
    is_current,
)
from starkeep.operators.dml import insert_select, update_where
from starkeep.operators.integrity import CONFLICTING
from starkeep.operators.ordering import KeyedSequences, numbered
from starkeep.operators.skew import spread_join
from starkeep.sources.scratch import create_literal_df

STATE = "state"


@dataclass(frozen=True)
class ReplayResult:
    """The updated dimension, and the ids and dates that were skipped as conflicts."""

    dimension: DataFrame
    conflicts: DataFrame


def apply_states(
    dim: DataFrame,
    states: DataFrame,
    spec: Dimension,
    sequences: KeyedSequences,
    after_key: int,
    existing_keys: DataFrame | None = None,
) -> ReplayResult:
    """Expire and insert versions of `dim` wherever an id's state differs from the previous one.

    `sequences` orders each id's states by non-null columns. States flagged as `conflicting` are
    skipped. New surrogate keys follow `after_key` in that order. When history is rebuilt, a
    version reuses the key that `existing_keys` has for its id and start date.
    """
    changes = _find_state_changes(dim, states, spec, sequences)
    if existing_keys is None:
        changes = changes.withColumn(spec.key, F.lit(None).cast("long"))
    else:
        key_lookup = existing_keys.select(*spec.ids, START, spec.key)
        changes = changes.join(key_lookup, [*spec.ids, START], "left")
    is_new_version = F.isnotnull(START) & F.isnotnull(STATE) & ~F.col(CONFLICTING)
    needs_key = is_new_version & F.isnull(spec.key)
    changes = numbered(
        changes, [~needs_key, *sequences.order, *spec.ids], "_number", after_key
    )

    expirations = changes.filter(F.isnull(START)).select(
        *spec.ids, F.col(END).alias("_closed_on")
    )
    existing = spread_join(dim, expirations, spec.ids, "left")
    should_expire = is_current() & F.isnotnull("_closed_on")
    existing = update_where(
        existing, should_expire, {END: F.col("_closed_on"), IS_CURRENT: 0}
    )
    new_versions = changes.filter(is_new_version).select(
        F.coalesce(spec.key, "_number").alias(spec.key),
        *spec.ids,
        f"{STATE}.*",
        START,
        END,
        F.isnull(END).cast("int").alias(IS_CURRENT),
    )
    return ReplayResult(
        insert_select(existing.drop("_closed_on"), new_versions),
        changes.filter(CONFLICTING).select(*spec.ids, START),
    )


def apply_snapshots(
    dim: DataFrame,
    snapshots: DataFrame,
    snapshot_dates: Sequence[int],
    spec: Dimension,
    after_key: int,
    existing_keys: DataFrame | None = None,
) -> ReplayResult:
    """Sync `dim` with the full snapshots for the given dates, in chronological order.

    `snapshots` holds the rows for those dates, with the snapshot date as `start_date`. Null ids
    are ignored, and an id with conflicting rows in a snapshot keeps its previous state.
    """
    states = _snapshot_states(dim, snapshots, sorted(snapshot_dates), spec)
    # An id has at most one state per snapshot, so there are no hot keys.
    return apply_states(
        dim, states, spec, KeyedSequences(spec.ids, [START]), after_key, existing_keys
    )


def rewind(dim: DataFrame, base_dim: DataFrame, spec: Dimension, day: int) -> DataFrame:
    """Roll back changes on or after `day` in a dimension that was replayed on top of `base_dim`."""
    base_validity = F.col("_origin")
    base_versions = base_dim.select(
        spec.key, F.struct(END, IS_CURRENT).alias("_origin")
    )
    remaining = dim.join(base_versions, spec.key, "left").filter(
        base_validity.isNotNull() | (F.col(START) < day)
    )
    was_current = base_validity.isNull() | (base_validity[IS_CURRENT] == 1)
    should_reopen = was_current & ~is_current() & (F.col(END) >= day)
    restored = update_where(
        remaining, should_reopen, {END: base_validity[END], IS_CURRENT: 1}
    )
    return restored.select(*dim.columns)


def _find_state_changes(
    dim: DataFrame, states: DataFrame, spec: Dimension, sequences: KeyedSequences
) -> DataFrame:
    """Return states that differ from the previous one, with the next change's date as `end_date`.

    An id's current versions act as an initial state with no start date, kept only if it ends.
    Conflicts are included in the result to avoid a second pass to find them.
    """
    initial_states = (
        current_rows(dim)
        .groupBy(*spec.ids)
        .agg(
            F.min(spec.values()).alias(STATE),
            (F.min(spec.values()) != F.max(spec.values())).alias("_mixed"),
            F.lit(False).alias(CONFLICTING),
        )
    )
    all_states = states.unionByName(initial_states, allowMissingColumns=True)
    all_states = all_states.fillna(False, [CONFLICTING, "_mixed"])
    is_valid = ~F.col(CONFLICTING)
    previous = F.col("_previous")
    all_states = sequences.with_neighbours(
        all_states, before={"_previous": F.when(is_valid, F.struct(STATE, "_mixed"))}
    )
    has_changed = previous["_mixed"] | ~previous[STATE].eqNullSafe(F.col(STATE))
    changes = all_states.filter(has_changed | ~is_valid).drop("_previous", "_mixed")
    changes = sequences.with_neighbours(
        changes, after={END: F.when(is_valid, F.col(START))}
    )
    return changes.filter(F.isnotnull(START) | F.isnotnull(END))


def _snapshot_states(
    dim: DataFrame, snapshots: DataFrame, snapshot_dates: Sequence[int], spec: Dimension
) -> DataFrame:
    """Return each id's state in every snapshot containing it, and a null state when deleted."""
    source_states = snapshots.filter(~has_null(spec.ids))
    source_states = source_states.select(*spec.ids, START, spec.values().alias(STATE))
    current_ids = current_rows(dim).select(*spec.ids, F.lit(MIN_DATE_KEY).alias(START))
    observations = (
        source_states.unionByName(current_ids, allowMissingColumns=True)
        .groupBy(*spec.ids, START)
        .agg(
            F.min(STATE).alias(STATE), (F.min(STATE) != F.max(STATE)).alias(CONFLICTING)
        )
    )
    # Small enough to broadcast: one row per snapshot, and at most one snapshot per day.
    date_pairs = zip(
        [MIN_DATE_KEY, *snapshot_dates], [*snapshot_dates, None], strict=True
    )
    next_dates = create_literal_df(
        dim.sparkSession, date_pairs, f"{START} int, _following int"
    )
    next_seen_date = F.lead(START).over(Window.partitionBy(*spec.ids).orderBy(START))
    observations = observations.join(F.broadcast(next_dates), START).withColumn(
        "_seen_next", next_seen_date
    )

    observed_state = F.when(F.isnotnull(STATE), F.struct(START, STATE, CONFLICTING))
    tombstone = F.when(
        ~F.equal_null("_following", "_seen_next"),
        F.struct(
            F.col("_following").alias(START),
            F.lit(None).alias(STATE),
            F.lit(False).alias(CONFLICTING),
        ),
    )
    return observations.select(
        *spec.ids, F.inline(F.array(observed_state, tombstone))
    ).filter(F.isnotnull(START))
