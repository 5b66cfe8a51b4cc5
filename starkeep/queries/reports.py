"""Reports over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.plans import reports
from starkeep.sources.source import Source


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, quantity and revenue per category at each level of the date hierarchy."""
    return reports.revenue_calendar_rollup(Source(spark, data_dir))


def top_products_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and quarter."""
    return reports.top_products_per_quarter(Source(spark, data_dir))


def revenue_country_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by the customer's country as of the order date and current country."""
    return reports.revenue_country_then_and_now(Source(spark, data_dir))


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per category, with trailing and year-to-date totals."""
    return reports.daily_revenue_series(Source(spark, data_dir))


def month_end_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country as of each month end."""
    return reports.month_end_customer_counts(Source(spark, data_dir))
