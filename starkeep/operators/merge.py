"""Merge a full source snapshot into a fact table: insert, update and delete in one pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.logic import first_matching_label, has_null, measures_differ
from starkeep.operators.actions import (
    ACTION,
    CONFLICT,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
)
from starkeep.operators.integrity import CONFLICTING, has_conflicting_values

STORED = "stored"
SIGN = "sign"


@dataclass(frozen=True)
class Fact:
    """A fact table's column roles: the merge keys, unique in the target, and the measures."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.measures)


def classify_changes(
    target: DataFrame, source: DataFrame, spec: Fact, null_safe: bool = False
) -> DataFrame:
    """Return one row per source or target key, with its `action` and a `stored` (in target) flag.

    Every measure appears as `old_<measure>` and `new_<measure>`.

    Identical source rows are deduplicated; differing rows for a key are a conflict. A matched key
    is updated if `measures_differ` is true (changes to or from null require `null_safe`), or if
    it is duplicated in the target, so that one row remains. Both sides go through a single
    aggregation, which needs no shuffle if they are already co-partitioned on some of the keys.
    """
    measure_pairs = [(f"old_{name}", f"new_{name}") for name in spec.measures]
    old_cols, new_cols = zip(*measure_pairs)
    old_df = target.select(*spec.columns, F.lit(1)).toDF(*spec.keys, *old_cols, "_held")
    new_df = source.select(*spec.columns, F.lit(1)).toDF(
        *spec.keys, *new_cols, "_given"
    )
    target_count = F.count("_held")
    source_count = F.count("_given")
    has_conflict = has_conflicting_values(new_cols, source_count)
    # As in a join, a target key containing a null never matches.
    is_null_target_key = has_null(spec.keys) & F.isnotnull("_held")
    per_key = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*spec.keys, is_null_target_key.alias("_unmatchable"))
        .agg(
            *(F.min(name).alias(name) for name in old_cols),
            *(F.when(~has_conflict, F.min(name)).alias(name) for name in new_cols),
            target_count.alias("_held"),
            source_count.alias("_given"),
            has_conflict.alias(CONFLICTING),
        )
    )
    action = first_matching_label(
        {
            CONFLICT: F.col(CONFLICTING),
            INSERT: F.col("_held") == 0,
            DELETE: F.col("_given") == 0,
            UPDATE: measures_differ(measure_pairs, null_safe) | (F.col("_held") > 1),
        },
        otherwise=UNCHANGED,
    )
    in_target = (F.col("_held") > 0).alias(STORED)
    return per_key.select(
        *spec.keys, in_target, *old_cols, *new_cols, action.alias(ACTION)
    )


def exists_after_merge() -> Column:
    """Return a predicate that is true if a classified key has a row after the merge."""
    return (F.col(ACTION) == INSERT) | (F.col(STORED) & (F.col(ACTION) != DELETE))


def merged_columns(spec: Fact) -> list[Column]:
    """Return the post-merge key and measure columns of a classified row."""
    is_upsert = F.col(ACTION).isin(INSERT, UPDATE)
    measures = [
        F.when(is_upsert, F.col(f"new_{name}"))
        .otherwise(F.col(f"old_{name}"))
        .alias(name)
        for name in spec.measures
    ]
    return [*map(F.col, spec.keys), *measures]


def sync(
    target: DataFrame, source: DataFrame, spec: Fact, null_safe: bool = False
) -> DataFrame:
    """Return the target with new keys inserted, changed keys updated and missing keys deleted."""
    return (
        classify_changes(target, source, spec, null_safe)
        .filter(exists_after_merge())
        .select(*merged_columns(spec))
    )


def insert_missing(target: DataFrame, source: DataFrame, spec: Fact) -> DataFrame:
    """Return the target with only the merge's inserts applied."""
    inserts = classify_changes(target, source, spec).filter(F.col(ACTION) == INSERT)
    return target.unionByName(inserts.select(*merged_columns(spec)))


def update_matched(
    target: DataFrame, source: DataFrame, spec: Fact, null_safe: bool = False
) -> DataFrame:
    """Return the target with only the merge's updates applied."""
    return (
        classify_changes(target, source, spec, null_safe)
        .filter(STORED)
        .select(*merged_columns(spec))
    )


def delete_unmatched(target: DataFrame, source: DataFrame, spec: Fact) -> DataFrame:
    """Return the target with only the merge's deletes applied.

    Unlike a join, the window needs no shuffle if both sides are co-partitioned on some of the keys.
    """
    source_keys = source.select(*spec.keys).distinct().withColumn("_given", F.lit(True))
    combined = target.unionByName(source_keys, allowMissingColumns=True).filter(
        ~has_null(spec.keys)
    )
    flagged = combined.withColumn(
        "_matched", F.max("_given").over(Window.partitionBy(*spec.keys))
    )
    matched = flagged.filter(F.col("_matched") & F.isnull("_given")).to(
        target.schema.toNullable()
    )
    return matched.select(
        *spec.keys, *(name for name in target.columns if name not in spec.keys)
    )


def postings(classified: DataFrame, spec: Fact) -> DataFrame:
    """Return merge changes as fact rows with a `sign`: -1 reverses a target row, 1 adds a row."""

    def build_posting(prefix: str, sign: int, *actions: str) -> Column:
        measures = (F.col(f"{prefix}_{name}").alias(name) for name in spec.measures)
        return F.when(
            F.col(ACTION).isin(*actions), F.struct(*measures, F.lit(sign).alias(SIGN))
        )

    posting_pair = F.array(
        build_posting("old", -1, DELETE, UPDATE),
        build_posting("new", 1, INSERT, UPDATE),
    )
    changed = classified.filter(F.col(ACTION).isin(INSERT, UPDATE, DELETE))
    return changed.select(*spec.keys, F.inline(posting_pair)).filter(F.isnotnull(SIGN))
