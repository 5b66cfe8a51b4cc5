"""Streaming jobs, each run until it has processed all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.queries.trial import create_scratch_environment
from starkeep.streaming import dimensions, orders


def stream_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the accepted order-file lines, deduplicating across deliveries."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    orders.start_order_file_ingest(
        source.stream("order_exports"), warehouse
    ).awaitTermination()
    return warehouse["distinct_lines"]


def stream_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored customer dimension with each snapshot and return the result."""
    source, warehouse = create_scratch_environment(spark, data_dir, ["dim_customers"])
    snapshots_df = source.stream("customer_snapshots")
    dimensions.start_customer_sync(snapshots_df, warehouse).awaitTermination()
    return warehouse["dim_customers"]


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product history at daily grain from the product change log alone."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    changes_df = source.stream("product_changes")
    categories_df = source["src_categories"]
    dimensions.start_product_history(
        changes_df, categories_df, warehouse
    ).awaitTermination()
    return warehouse["product_history"]


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order-line change log into the stored fact table and return the result."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    changes_df = source.stream("order_detail_changes")
    orders.start_fact_merge(changes_df, source, warehouse).awaitTermination()
    return warehouse["fact_orders"]


def stream_join_orders_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order-line and order-header streams to add each line's customer and date."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    headers_df = source.stream("src_orders")
    lines_df = source.stream("src_order_details")
    orders.start_order_join(headers_df, lines_df, warehouse).awaitTermination()
    return warehouse["staged_lines"]


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes and late arrivals per hour in the order-line change log."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    orders.start_change_counts(
        source.stream("order_detail_changes"), warehouse
    ).awaitTermination()
    return warehouse["change_counts"]
