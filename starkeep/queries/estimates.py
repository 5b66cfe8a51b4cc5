"""Approximate aggregations, forecasting, anomaly detection and customer entity resolution.

These queries have no SQL equivalent, so tests validate them against brute-force results or held-out data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators.calendar import Calendar
from starkeep.plans import duplicates, estimates, expectations, identities
from starkeep.queries.trial import EXTRACT_DATE, create_scratch_environment
from starkeep.sources.source import Source

# The month that the extract adds to the stored warehouse.
NEW_MONTH = Calendar.parse("11/01/1999", "11/30/1999")


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall."""
    return estimates.estimate_distinct_buyers(Source(spark, data_dir))


def approx_change_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the arrival delay of change events."""
    return estimates.estimate_change_delays(Source(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers that account for at least 1% of order lines or orders."""
    return estimates.find_hot_source_keys(Source(spark, data_dir))


def estimate_snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows added and removed between each pair of customer snapshots."""
    return estimates.snapshot_churn(Source(spark, data_dir)["customer_snapshots"])


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers in the same city whose names are within an edit distance of two."""
    return duplicates.find_similar_customers(Source(spark, data_dir)["src_customers"])


def link_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer ID to a master ID, linking IDs transitively through shared attributes."""
    return duplicates.link_customer_ids(Source(spark, data_dir)["src_customers"])


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use history to resolve every known customer ID to a company and that company's record."""
    return identities.resolve_identities(
        *create_scratch_environment(spark, data_dir, ["dim_customers"]), EXTRACT_DATE
    )


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast order counts for each day of the new month."""
    return expectations.forecast_daily_orders(
        Source(spark, data_dir)["src_orders"], NEW_MONTH
    )


def flag_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new order lines with their expected price, flagging likely data entry errors."""
    return expectations.flag_price_errors(
        Source(spark, data_dir), since=NEW_MONTH.first
    )
