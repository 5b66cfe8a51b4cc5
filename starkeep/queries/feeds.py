"""Batch jobs for the feeds: customer snapshots, change logs and order export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key
from starkeep.operators.skew import with_size_stats, spread_join
from starkeep.plans import (
    audits,
    change_logs,
    deliveries,
    dimensions,
    exports,
    fact_history,
    fact_layout,
    line_updates,
    snapshots,
)
from starkeep.plans.load import run_load
from starkeep.plans.model import DIMENSIONS, FACTS, Load
from starkeep.plans.warehouse import Warehouse
from starkeep.queries.trial import (
    AFTER_FEEDS_DATE,
    EXTRACT_DATE,
    create_scratch_environment,
)
from starkeep.sources.source import Source
from starkeep.streaming.orders import start_fact_merge


def replay_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from scratch by replaying the archived snapshots."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    return snapshots.replay_snapshots(source["customer_snapshots"], warehouse)


def splice_late_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots, backfilling the second-latest last, and report its effect on each version."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    customer_snapshots = source["customer_snapshots"]
    snapshot_dates = snapshots.list_snapshot_dates(customer_snapshots)
    if len(snapshot_dates) < 2:
        return snapshots.replay_snapshots(customer_snapshots, warehouse).withColumn(
            "effect", F.lit("kept")
        )
    snapshots.replay_snapshots(
        customer_snapshots.filter(date_key("snapshot_date") != snapshot_dates[-2]),
        warehouse,
    )
    return snapshots.backfill_snapshot(
        customer_snapshots, warehouse, snapshot_dates[-2]
    )


def guard_partial_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots that pass the completeness check and report which were accepted or rejected."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    return snapshots.ingest_complete_snapshots(source["customer_snapshots"], warehouse)


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each change log event to the product dimension as an SCD Type 2 change."""
    return change_logs.apply_product_changes(
        *create_scratch_environment(spark, data_dir, ["dim_products"])
    )


def apply_order_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to a copy of the order lines."""
    return change_logs.apply_line_changes(
        *create_scratch_environment(spark, data_dir, stored=())
    )


def ingest_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order files into typed rows, with a reject reason for each invalid line."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    return deliveries.ingest_lines(source["order_exports"], warehouse)


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped, rejected, duplicate and new lines in each order file."""
    return deliveries.build_file_report(Source(spark, data_dir)["order_exports"])


def upsert_export_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting lines from the order files."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    deliveries.upsert_facts(source["order_exports"], warehouse, Load(AFTER_FEEDS_DATE))
    return warehouse["fact_orders"]


def keep_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log by arrival date and return every fact version with its system-time range."""
    return fact_history.keep_fact_history(
        *create_scratch_environment(spark, data_dir), Load(AFTER_FEEDS_DATE)
    )


def load_facts_stored_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension, then load facts from the extract, change log and order files."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    load = Load(EXTRACT_DATE)
    dim_dates = dimensions.extend_calendar(source, warehouse, load)
    run_load(source, warehouse, load, ["fact_orders"]).require("fact_orders")
    _apply_line_feeds(source, warehouse)
    # Compact first to avoid reapplying the changes on each subsequent read.
    if (fact_table := warehouse.table("fact_orders")).has_many_changes():
        fact_layout.compact(fact_table)
    audits.check_foreign_keys(warehouse)
    date_names = dim_dates.select(
        F.col("date_key").alias("order_date_key"), "usa_date_name"
    )
    return spread_join(warehouse["fact_orders"], date_names, ["order_date_key"], "left")


def retry_unkeyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry feed records with failed key lookups after two dimension syncs and return the facts."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    _apply_line_feeds(source, warehouse)
    extracts = {
        EXTRACT_DATE: source,
        AFTER_FEEDS_DATE: change_logs.extract_after_feeds(source),
    }
    for load_date, extract in extracts.items():
        result = run_load(extract, warehouse, Load(load_date), DIMENSIONS)
        for name in DIMENSIONS:
            result.require(name)
    retried = line_updates.retry_pending_lines(
        source, warehouse, Load(AFTER_FEEDS_DATE)
    )
    retry_flags = with_size_stats(
        retried.select(*FACTS.keys, F.lit(True).alias("retried")), "retried"
    )
    flagged_facts = warehouse["fact_orders"].join(retry_flags, list(FACTS.keys), "left")
    tables = {
        "fact_orders": flagged_facts,
        **{name: warehouse[name] for name in DIMENSIONS},
    }
    denormalized = exports.flat_facts(
        tables, customer=["customer_id"], product=["product_id"]
    )
    denormalized = denormalized.select(
        *FACTS.columns, "customer_id", "product_id", "retried"
    )
    return denormalized.fillna(False, "retried")


def _apply_line_feeds(source: Source, warehouse: Warehouse) -> None:
    start_fact_merge(
        source.stream("order_detail_changes"), source, warehouse
    ).awaitTermination()
    deliveries.upsert_facts(source["order_exports"], warehouse, Load(AFTER_FEEDS_DATE))
