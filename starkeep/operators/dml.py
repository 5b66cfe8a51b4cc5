"""INSERT, UPDATE and DELETE as DataFrame transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.skew import spread_join
from starkeep.sources.scratch import create_literal_df


def insert_select(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append source rows by column name, cast to the target's types. Missing columns are null."""
    target_types = {field.name: field.dataType for field in target.schema}
    unknown_cols = [name for name in source.columns if name not in target_types]
    if unknown_cols:
        raise ValueError(f"the target has no column {', '.join(unknown_cols)}")
    converted = source.select(
        *(F.col(name).cast(target_types[name]) for name in source.columns)
    )
    return target.unionByName(converted, allowMissingColumns=True)


def insert_values(target: DataFrame, values: Iterable[Sequence[Any]]) -> DataFrame:
    """Append literal rows, each with one value per column."""
    return target.unionByName(
        create_literal_df(target.sparkSession, values, target.schema.toNullable())
    )


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Update columns where the condition is true. All expressions use the pre-update values."""
    schema = target.schema
    return target.withColumns(
        {
            name: F.when(condition, F.lit(value).cast(schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_by_keys(
    target: DataFrame,
    keys: DataFrame,
    assignments: Mapping[str, Any],
    where: Column | None = None,
) -> DataFrame:
    """Update rows that match `keys` and satisfy `where`, joining on all columns of `keys`."""
    distinct_keys = keys.distinct().withColumn("_listed", F.lit(True))
    condition = F.col("_listed") if where is None else F.col("_listed") & where
    joined = spread_join(target, distinct_keys, keys.columns, "left")
    return update_where(joined, condition, assignments).drop("_listed")


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept."""
    return target.filter(~condition.eqNullSafe(True))
