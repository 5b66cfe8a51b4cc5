"""Fact table queries: surrogate key lookups, merges and derived tables.

All queries use the stored dimensions without syncing them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators import lookups, merge
from starkeep.operators.actions import ACTION
from starkeep.plans import extracts, facts, upkeep
from starkeep.plans.model import (
    DEFAULT_CALENDAR,
    FACTS,
    PRICE,
    PRODUCTS,
    QUANTITY,
    Load,
)
from starkeep.queries.trial import (
    EXTRACT_DATE,
    create_scratch_environment,
    run_scratch_load_step,
)
from starkeep.sources.source import Source, publish_view


def extract_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `extract_fact_orders` view: order lines with customer, date and product keys."""
    tables = Source(spark, data_dir)
    return publish_view(extracts.facts(tables, keys_from=tables), "extract_fact_orders")


def lookup_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current product surrogate key to order lines, dropping unmatched lines."""
    tables = Source(spark, data_dir)
    return lookups.lookup_key(
        tables["src_order_details"], tables["dim_products"], PRODUCTS
    )


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date key to orders, dropping those with no match in the date dimension."""
    orders = Source(spark, data_dir)["src_orders"]
    dim_dates = DEFAULT_CALENDAR.table(spark)
    return lookups.lookup_date_key(orders, dim_dates, "order_date", "order_date_key")


def lookup_surrogate_key_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line once per combination of its customer and product versions."""
    tables = Source(spark, data_dir)
    return extracts.facts(tables, keys_from=tables, all_versions=True)


def lookup_keys_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each order line's customer and product keys as of the order date."""
    tables = Source(spark, data_dir)
    return extracts.lines_as_of_order_date(tables, keys_from=tables)


def lookup_keys_unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up keys for every order line, defaulting to the unknown member (-1) when unmatched."""
    tables = Source(spark, data_dir)
    return extracts.lines_with_unknown_members(tables, keys_from=tables)


def sync_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging inserts, updates and deletes from the source."""
    return run_scratch_load_step(spark, data_dir, "fact_orders")["fact_orders"]


def sync_fact_orders_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a null-safe merge, which also applies changes to and from null."""
    return facts.facts_with_last_action(
        run_scratch_load_step(spark, data_dir, "fact_orders", null_safe=True)
    )


def sync_fact_orders_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge facts using keys as of the order date, so new dimension versions don't rekey them."""
    return run_scratch_load_step(
        spark, data_dir, "fact_orders", keys_at_order_date=True
    )["fact_orders"]


def merge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact key with its planned merge action and its old and new measures."""
    measure_aliases = {
        f"{prefix}_{measure}": f"{prefix}_{alias}"
        for prefix in ("old", "new")
        for measure, alias in ((PRICE, "unit_price"), (QUANTITY, "quantity"))
    }
    classified = facts.classify_facts(
        *create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)
    )
    return classified.select(*FACTS.keys, ACTION, *measure_aliases).withColumnsRenamed(
        measure_aliases
    )


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an insert-only merge."""
    return merge.insert_missing(*_get_stored_and_source_facts(spark, data_dir), FACTS)


def merge_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after an update-only merge."""
    return merge.update_matched(*_get_stored_and_source_facts(spark, data_dir), FACTS)


def merge_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a delete-only merge."""
    return merge.delete_unmatched(*_get_stored_and_source_facts(spark, data_dir), FACTS)


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after appending order lines that have not been loaded yet."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    facts.append_new_facts(source, warehouse, Load(EXTRACT_DATE))
    return warehouse["fact_orders"]


def sync_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge into a fact table partitioned by month and return change counts per partition."""
    return facts.sync_changed_months(
        *create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the monthly product summary from a merge's changes."""
    return facts.sync_facts_and_summary(
        *create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)
    )


def fact_correction_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a merge's changes as reversals and new postings for append-only consumers."""
    return facts.post_corrections(
        *create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)
    )


def rekey_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey facts from expired dimension versions to current ones, quarantining key collisions."""
    _, warehouse = create_scratch_environment(spark, data_dir)
    return upkeep.rekey_stale_facts(warehouse)


def _get_stored_and_source_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Source(spark, data_dir)
    return facts.prepare_merge_inputs(tables, tables)
