"""Approximate statistics for sizing and scheduling loads, computed from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key, date_from_key, month_of
from starkeep.functions.logic import int_divide
from starkeep.operators import changelog, profile
from starkeep.operators.calendar import Calendar
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import DEFAULT_CALENDAR, Tables
from starkeep.plans.reports import CATEGORY, DAY, get_facts_in_calendar, with_category
from starkeep.session import run_concurrently
from starkeep.sources.scratch import materialize

# Base-2 logarithms of the sketch sizes: standard errors of about 1.2% and 0.4%.
HLL_PRECISION = 13
THETA_PRECISION = 16
SKETCH_MERGE_BUCKETS = 256
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_distinct_buyers(
    warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count facts and estimate distinct customers per category by month, by year and overall.

    HLL sketches are built once per month and merged for the longer periods.
    """
    facts = get_facts_in_calendar(warehouse, calendar).select(
        "product_key", "customer_key", month_of(DAY).alias("month")
    )
    customer_hash = F.xxhash64("customer_id").alias("buyer")
    customers = warehouse["dim_customers"].select("customer_key", customer_hash)
    monthly_sketches = (
        spread_join(
            with_category(facts, warehouse), customers, ["customer_key"], like=facts
        )
        .groupBy(CATEGORY, "month")
        .agg(
            F.count("*").alias("facts"),
            F.hll_sketch_agg("buyer", HLL_PRECISION).alias("sketch"),
        )
    )
    levels = {
        "month": F.col("month"),
        "year": int_divide("month", 100),
        "all": F.lit(0),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), key.alias("period_key"))
        for level, key in levels.items()
    ]
    return (
        monthly_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy(CATEGORY, "level", "period_key")
        .agg(
            F.sum("facts").alias("facts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_change_delays(
    source: Tables, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles, in seconds, per change log and day of change."""

    def get_change_timestamps(feed: str) -> DataFrame:
        timestamps = source[feed].select("change_id", "changed_at", "arrived_at")
        return timestamps.distinct().withColumn("feed", F.lit(feed))

    delay_seconds = changelog.arrival_delay().cast("decimal(20,6)").cast("double")
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        get_change_timestamps("order_detail_changes")
        .union(get_change_timestamps("product_changes"))
        .groupBy("feed", F.col("changed_at").cast("date").alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx(delay_seconds, fractions, PERCENTILE_ACCURACY).alias(
                "delay_seconds"
            ),
        )
    )
    estimates = F.inline(F.arrays_zip("percentile", "delay_seconds"))
    exploded = daily_stats.select("feed", "change_day", "changes", estimates)
    return exploded.select(
        "feed", "change_day", "percentile", "changes", "delay_seconds"
    )


def find_hot_source_keys(source: Tables, min_share: float = 0.01) -> DataFrame:
    """Find the products and customers with at least `min_share` of the order lines or orders."""

    def find_frequent_keys(df: DataFrame, column: str) -> DataFrame:
        return profile.find_frequent_values(df, column, min_share).select(
            F.lit(column).alias("key_column"),
            F.col(column).cast("string").alias("key_value"),
            F.col("row_count").alias("estimated_rows"),
        )

    customer_ids = source["src_orders"].select(extracts.customer_id())
    hot_products, hot_customers = run_concurrently(
        customer_ids.sparkSession,
        lambda: find_frequent_keys(source["src_order_details"], "product_id"),
        lambda: find_frequent_keys(customer_ids, "customer_id"),
    )
    return hot_products.union(hot_customers)


def snapshot_churn(snapshots: DataFrame) -> DataFrame:
    """Estimate the number of rows added and removed between each pair of customer snapshots.

    Each snapshot is read once into a theta sketch, and only the sketches are joined.
    """
    columns = extracts.customer_columns()
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    sketch = F.theta_sketch_agg(
        F.when(F.isnotnull("customer_id"), row_hash), THETA_PRECISION
    )
    # Merge in two stages so that no single task receives the sketches of all of a day's files.
    sketches = (
        snapshots.withColumn("lane", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy(date_key("snapshot_date").alias("day"), "lane")
        .agg(sketch.alias("sketch"))
        .groupBy("day")
        .agg(F.theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
    )
    sketches = materialize(sketches, "snapshot-sketches")

    days = F.lit([day for (day,) in sketches.select("day").collect()]).cast(
        "array<int>"
    )
    later_days = F.explode(F.filter(days, lambda day: day > F.col("day")))
    pairs = sketches.withColumn("later_day", later_days).join(
        sketches.toDF("later_day", "later_sketch"), "later_day"
    )

    def estimate_difference(left: str, right: str) -> Column:
        return F.theta_sketch_estimate(F.theta_difference(left, right))

    return pairs.select(
        date_from_key("day").alias("from_date"),
        date_from_key("later_day").alias("to_date"),
        estimate_difference("later_sketch", "sketch").alias("rows_added"),
        estimate_difference("sketch", "later_sketch").alias("rows_removed"),
    )
