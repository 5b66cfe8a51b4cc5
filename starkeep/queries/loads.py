"""End-to-end warehouse loads and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.operators.scd import Policy
from starkeep.plans import audits, change_logs, exports, reports
from starkeep.plans.load import resume_load, run_load
from starkeep.plans.model import CUSTOMERS, DEFAULT_CALENDAR, PRODUCTS, Load
from starkeep.plans.warehouse import Warehouse
from starkeep.queries.trial import (
    AFTER_FEEDS_DATE,
    EXTRACT_DATE,
    create_scratch_environment,
)
from starkeep.session import run_concurrently
from starkeep.sources.scratch import scratch_path
from starkeep.sources.source import Source


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables from the extract and return each fact with its dimension versions."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    run_load(source, warehouse, Load(EXTRACT_DATE)).require("fact_orders")
    return _facts_with_versions(warehouse)


def load_empty_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and return each fact with its customer, product and category names."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    run_load(source, warehouse, Load(EXTRACT_DATE)).require("fact_orders")
    return exports.flat_facts(
        warehouse,
        customer=["customer_id", "customer_name"],
        product=["product_id", "product_name", "product_category_name"],
    )


def load_caseless_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables with case-insensitive customer ID matching and return the facts."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    load = Load(EXTRACT_DATE, customers=Policy(restamp_history=True, caseless_ids=True))
    run_load(source, warehouse, load).require("fact_orders")
    return _facts_with_versions(warehouse)


def query_warehouse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query quarterly sales through the star schema's SQL views before and after a load."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    warehouse.table("dim_dates").replace(DEFAULT_CALENDAR.table(spark))
    warehouse.publish_views()
    query = reports.quarterly_sales_sql(warehouse)
    sales_before = spark.sql(query).select(F.lit("before").alias("stage"), "*")
    run_load(source, warehouse, Load(EXTRACT_DATE)).require("fact_orders")
    return sales_before.union(spark.sql(query).select(F.lit("after"), "*"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables and return the status and change counts for each."""
    log = run_load(*create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)).log
    return log.select(
        "object",
        "step",
        "status",
        "inserted",
        "updated",
        "deleted",
        "unchanged",
        "quarantined",
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load before the fact step, resume it from persisted state and return control totals."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    run_load(source, warehouse, Load(EXTRACT_DATE), stop_before_facts=True)
    reopened_warehouse = Warehouse(spark, warehouse.root)
    resume_load(source, reopened_warehouse).require("fact_orders")
    return audits.compute_control_totals(reopened_warehouse, EXTRACT_DATE)


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, then run a second load from the source with a month of feeds applied."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    first_result, updated_source = run_concurrently(
        spark,
        lambda: run_load(source, warehouse, Load(EXTRACT_DATE)),
        lambda: change_logs.extract_after_feeds(source),
    )
    first_result.require("fact_orders")
    run_load(updated_source, warehouse, Load(AFTER_FEEDS_DATE)).require("fact_orders")
    return _facts_with_versions(warehouse)


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four tables to directories, read them back and return the denormalized facts."""
    tables = Source(spark, data_dir).with_tables(
        dim_dates=DEFAULT_CALENDAR.table(spark)
    )
    exported = exports.export_tables(tables, scratch_path(spark, "export"))
    return exports.flat_facts(
        exported, CUSTOMERS.source_columns, PRODUCTS.source_columns, ["usa_date_name"]
    )


def _facts_with_versions(warehouse: Warehouse) -> DataFrame:
    return exports.flat_facts(
        warehouse,
        customer=["customer_id", F.col("start_date").alias("customer_start_date")],
        product=["product_id", F.col("start_date").alias("product_start_date")],
    )
