"""Query, validate and repair the history of an SCD type 2 dimension.

The versions of each business key are ordered by start date, then by surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.operators.dimension import IS_CURRENT, END, START, Dimension, is_current
from starkeep.operators.dml import update_where
from starkeep.operators.ordering import KeyedSequences, latest_per_key

SURVIVING_KEY = "surviving_key"

_NEXT_START = "_next_start"


def get_versions_as_of(dim: DataFrame, spec: Dimension, date_key: int) -> DataFrame:
    """Return each business key's version valid on `date_key`, or the latest if several overlap."""
    valid = dim.filter(
        (F.col(START) <= date_key) & (F.isnull(END) | (F.col(END) > date_key))
    )
    return latest_per_key(valid, spec.ids, [START, spec.key])


def find_history_problems(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Return one row per version and `problem`: overlaps, gaps and inconsistent dates or flags."""
    current_flag = F.when(is_current(), True)
    versions = _version_sequences(dim, spec).with_neighbours(
        dim,
        before={"_current_before": current_flag},
        after={"_current_after": current_flag, _NEXT_START: F.col(START)},
    )
    end, next_start = F.col(END), F.col(_NEXT_START)
    checks = {
        "several_current": is_current()
        & (F.col("_current_before") | F.col("_current_after")),
        "flag_mismatch": is_current() == end.isNotNull(),
        "ends_before_start": end < F.col(START),
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return versions.select(spec.key, problem.alias("problem")).filter(
        F.isnotnull("problem")
    )


def repair_end_dates(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Close each version no later than the next version's start; `repaired` flags changed rows."""
    end = F.least(END, _NEXT_START)
    needs_repair = F.isnotnull(_NEXT_START) & (
        ~F.equal_null(end, END) | (F.col(IS_CURRENT) != 0)
    )
    versions = _with_next_start(dim, spec).withColumn("repaired", needs_repair)
    return update_where(versions, F.col("repaired"), {END: end, IS_CURRENT: 0}).drop(
        _NEXT_START
    )


def roll_back(dim: DataFrame, spec: Dimension, date_key: int) -> DataFrame:
    """Revert the effects of all loads after `date_key`.

    Versions that start later are dropped. A later end date is reset to the next version's start,
    or the version is reopened if it is now the latest for its business key.
    """
    versions = _with_next_start(dim.filter(F.col(START) <= date_key), spec)
    current_flag = F.when(F.isnull(_NEXT_START), 1).otherwise(F.col(IS_CURRENT))
    restored = update_where(
        versions,
        F.col(END) > date_key,
        {END: F.col(_NEXT_START), IS_CURRENT: current_flag},
    )
    return restored.drop(_NEXT_START)


def mark_redundant_versions(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Add `surviving_key`: the first key in each gapless run of versions with equal attributes."""
    sequences = _version_sequences(dim, spec)
    previous = F.col("_previous")
    versions = sequences.with_neighbours(
        dim, before={"_previous": F.struct(spec.values().alias("values"), END)}
    )
    is_contiguous = previous[END].isNull() | (previous[END] >= F.col(START))
    run_start_key = F.when(
        ~(previous["values"].eqNullSafe(spec.values()) & is_contiguous), F.col(spec.key)
    )
    versions = sequences.with_neighbours(
        versions.select(*dim.columns, run_start_key.alias(SURVIVING_KEY)),
        before={"_chain": F.col(SURVIVING_KEY)},
    )
    return versions.select(
        *dim.columns, F.coalesce(SURVIVING_KEY, "_chain").alias(SURVIVING_KEY)
    )


def collapse_redundant_versions(marked: DataFrame, spec: Dimension) -> DataFrame:
    """Merge each run identified by `mark_redundant_versions` into a single version.

    It spans the run's first start date to its last end date. `versions` counts the merged rows.
    """
    columns = [name for name in marked.columns if name != SURVIVING_KEY]
    value_cols = [name for name in columns if name not in (spec.key, START)]
    runs = marked.groupBy(SURVIVING_KEY).agg(
        F.min(START).alias(START),
        F.max_by(F.struct(*value_cols), F.struct(START, spec.key)).alias("_last"),
        F.count("*").alias("versions"),
    )
    collapsed = runs.select(
        F.col(SURVIVING_KEY).alias(spec.key), START, "_last.*", "versions"
    )
    return collapsed.select(*columns, "versions")


def find_unused_versions(
    dim: DataFrame, facts: DataFrame, spec: Dimension, closed_before: int
) -> DataFrame:
    """Return versions that ended before `closed_before` and are not referenced by any fact."""
    closed = dim.filter((F.col(IS_CURRENT) == 0) & (F.col(END) < closed_before))
    return closed.join(facts.select(spec.key).distinct(), spec.key, "left_anti")


def _version_sequences(dim: DataFrame, spec: Dimension) -> KeyedSequences:
    return KeyedSequences.of(dim, spec.ids, [START, spec.key])


def _with_next_start(dim: DataFrame, spec: Dimension) -> DataFrame:
    return _version_sequences(dim, spec).with_neighbours(
        dim, after={_NEXT_START: F.col(START)}
    )
