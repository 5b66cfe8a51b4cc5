"""Change data capture (CDC) logs of inserts, updates and deletes.

Each entry has a `change_id`, `changed_at` and `arrived_at` timestamps, an `op` and the columns of
the changed row. Entries may arrive late or more than once; duplicates are always identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.ordering import latest_per_key
from starkeep.operators.skew import spread_join

# Order changes by event time, breaking ties by change id.
CHANGE_ORDER = ("changed_at", "change_id")
OPERATIONS = {"I": "insert", "U": "update", "D": "delete"}


def is_delete() -> Column:
    return F.col("op") == "D"


def arrival_delay() -> Column:
    """Return the interval between an entry's event time and its arrival time."""
    return F.col("arrived_at") - F.col("changed_at")


def get_latest_changes(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Also supports streaming in update mode."""
    return latest_per_key(changelog, keys, CHANGE_ORDER)


def apply_changelog(
    target: DataFrame, changelog: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the changelog to the target, setting `last_change_id` on upserted rows.

    The latest change for a key replaces all of its existing rows, or removes them if it's a delete.
    """
    unchanged = spread_join(
        target, changelog.select(*keys).distinct(), keys, "left_anti"
    )
    latest = get_latest_changes(
        changelog.select(*target.columns, *CHANGE_ORDER, "op"), keys
    ).filter(~is_delete())
    upserts = latest.select(*target.columns, F.col("change_id").alias("last_change_id"))
    return unchanged.unionByName(upserts, allowMissingColumns=True)
