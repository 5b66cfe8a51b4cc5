"""Column profiling: null counts, distinct counts, frequent values and string lengths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import any_of, first_matching_label, total
from starkeep.functions.text import truncate_to_width, truncated_suffix
from starkeep.sources.scratch import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, computed in a single scan.

    `top_count` is the number of rows with the most frequent value and `max_length` is the length
    of the longest string.
    """
    columns = df.columns
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        first_matching_label({name: F.grouping(name) == 0 for name in columns}).alias(
            "column_name"
        ),
        F.count("*").alias("_rows"),
    )
    lengths = [F.length(name) for name, data_type in df.dtypes if data_type == "string"]
    value_stats = value_counts.select(
        "column_name",
        "_rows",
        any_of(F.isnotnull(name) for name in columns).alias("_filled"),
        F.coalesce(*lengths, F.lit(None).cast("int")).alias("_length"),
    )
    # An empty table produces no groups, but its columns must still be reported.
    columns_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    is_not_null = F.col("_filled")
    row_count = F.col("_rows")
    return (
        value_stats.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(~is_not_null, row_count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, row_count).otherwise(0)).alias("top_count"),
            F.max("_length").alias("max_length"),
        )
    )


def find_truncated_values(
    df: DataFrame, widths: Mapping[str, int], row_id: str
) -> DataFrame:
    """Return one row per value that exceeds its column's width, ignoring trailing spaces."""
    exceeds_width = {
        name: F.length(F.rtrim(name)) > width for name, width in widths.items()
    }
    truncations = [
        F.when(
            exceeds_width[name],
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(row_id).cast("string").alias("row_id"),
                F.length(name).alias("full_length"),
                truncate_to_width(name, width).alias("kept_text"),
                truncated_suffix(name, width).alias("lost_text"),
            ),
        )
        for name, width in widths.items()
    ]
    affected = df.filter(any_of(exceeds_width.values()))
    return affected.select(F.inline(F.array(*truncations))).filter(
        F.isnotnull("column_name")
    )


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values found in at least `min_fraction` of a column's non-null rows, with `row_count`.

    The first pass builds a fixed-size heavy-hitters sketch with no false negatives (Karp, Shenker
    and Papadimitriou, 2003). The second counts only those candidates, so the long tail of other
    values is never shuffled.
    """
    non_null = df.select(column).filter(F.isnotnull(column))
    candidates = non_null.freqItems([column], min_fraction / 2).collect()[0][0]
    candidate_col = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    counts_df = non_null.groupBy(candidate_col).agg(F.count("*").alias("row_count"))
    counts = dict(counts_df.collect())
    non_null_count = sum(counts.values())
    counts.pop(None, None)
    frequent = [
        (value, count)
        for value, count in counts.items()
        if count / non_null_count >= min_fraction
    ]
    return create_literal_df(df.sparkSession, frequent, counts_df.schema)
