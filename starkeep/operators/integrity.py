"""Key integrity checks: orphaned foreign keys, and null, duplicate or conflicting business keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import any_of, first_matching_label, has_null
from starkeep.operators.actions import CONFLICT, NULL_KEY
from starkeep.operators.skew import is_small, with_size_stats, spread_join
from starkeep.sources.scratch import materialize

CONFLICTING = "conflicting"


def except_distinct(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply SQL EXCEPT to the given columns, returning distinct rows with null-safe comparison.

    Spark's `subtract` joins first and deduplicates afterwards, which sends all duplicates of
    a row to one task. This aggregation deduplicates before the shuffle.
    """
    combined = left.select(*columns, F.lit(False).alias("_excluded")).unionByName(
        right.select(*columns, F.lit(True).alias("_excluded"))
    )
    grouped = combined.groupBy(*columns).agg(F.bool_or("_excluded").alias("_excluded"))
    return grouped.filter(~F.col("_excluded")).drop("_excluded")


def find_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: Mapping[str, str]
) -> DataFrame:
    """Return child rows whose foreign key, given as {child column: parent column}, has no parent.

    As in SQL, keys containing a null are not checked.
    """
    return (
        flag_orphans(child, parent, foreign_key, "_orphan")
        .filter("_orphan")
        .drop("_orphan")
    )


def flag_orphans(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: Mapping[str, str],
    flag_col: str,
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`, true for orphaned rows, so that one pass can check several foreign keys.

    `base_df` is the child DataFrame before any other flags were added.
    """
    join_keys = list(foreign_key)
    base_df = child if base_df is None else base_df
    parent_keys = parent.select(
        *(F.col(pk).alias(fk) for fk, pk in foreign_key.items())
    )
    if is_small(parent_keys):
        lookup = parent_keys.distinct()
        is_orphan = F.isnull(flag_col) & ~has_null(join_keys)
    else:
        # Shuffle the distinct keys rather than the child rows. Usually only a few are missing.
        missing_keys = (
            base_df.select(*join_keys)
            .dropna()
            .distinct()
            .join(parent_keys, join_keys, "left_anti")
        )
        lookup = with_size_stats(missing_keys, "missing")
        is_orphan = F.isnotnull(flag_col)
    joined = spread_join(
        child, lookup.withColumn(flag_col, F.lit(True)), join_keys, "left", like=base_df
    )
    return joined.withColumn(flag_col, is_orphan)


def has_conflicting_values(value_cols: Sequence[str], row_count: Column) -> Column:
    """Build an aggregate that is true if a group's `row_count` rows differ in `value_cols`."""
    return any_of(
        F.count(name).between(1, row_count - 1)
        | ~F.equal_null(F.min(name), F.max(name))
        for name in value_cols
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key. Keys whose rows differ get null values and `conflicting` true."""
    has_conflict = has_conflicting_values(value_cols, F.count("*"))
    value_aggs = (F.when(~has_conflict, F.min(name)).alias(name) for name in value_cols)
    return df.groupBy(*keys).agg(*value_aggs, has_conflict.alias(CONFLICTING))


def find_key_violations(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return keys that contain a null or are duplicated, with `problem`, `row_count`, `variants`.

    `problem` is 'null_key', 'conflict' if the rows differ in `value_cols`, or otherwise 'repeat'.
    """
    # Nearly all keys are valid, so the first pass shuffles only their hashes.
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    hash_counts = hashed.groupBy("_key_hash").agg(F.count("*").alias("_rows"))
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("_rows") > 1), "repeated-keys"
    )
    joined = spread_join(hashed, duplicate_hashes, ["_key_hash"], "left")
    candidates = joined.filter(F.isnotnull("_rows") | has_null(keys))
    variants = candidates.groupBy(*keys, *value_cols).agg(F.count("*").alias("_copies"))
    key_counts = variants.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("variants")
    )
    problem = first_matching_label(
        {
            NULL_KEY: has_null(keys),
            CONFLICT: F.col("variants") > 1,
            "repeat": F.col("row_count") > 1,
        }
    )
    classified = key_counts.select(
        *keys, problem.alias("problem"), "row_count", "variants"
    )
    return classified.filter(F.isnotnull("problem"))


def find_invalid_rows(df: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return rows whose key contains a null or appears in `conflicts`, each with a `reason`."""
    keys = conflicts.columns
    conflict_keys = with_size_stats(conflicts, "conflicts").withColumn(
        CONFLICTING, F.lit(True)
    )
    reason = first_matching_label(
        {NULL_KEY: has_null(keys), CONFLICT: F.col(CONFLICTING)}
    )
    flagged = spread_join(df, conflict_keys, keys, "left").select(
        *df.columns, reason.alias("reason")
    )
    return flagged.filter(F.isnotnull("reason"))
