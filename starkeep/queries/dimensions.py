"""Extracts, syncs and dry runs for the product, customer and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators import dimension, scd_steps
from starkeep.operators.scd import Policy
from starkeep.plans import dimensions, extracts, previews
from starkeep.plans.model import CUSTOMERS, DEFAULT_CALENDAR, PRODUCTS, Load
from starkeep.queries.trial import (
    EXTRACT_DATE,
    create_scratch_environment,
    run_scratch_load_step,
)
from starkeep.sources.source import Source, publish_view


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `extract_products` view: products with category names, truncated to fit."""
    return publish_view(extracts.products(Source(spark, data_dir)), "extract_products")


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the `extract_customers` view: all source rows, with columns renamed and truncated."""
    return publish_view(
        extracts.customers(Source(spark, data_dir)), "extract_customers"
    )


def sync_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the product dimension, expiring all existing versions of each changed id."""
    return run_scratch_load_step(spark, data_dir, "dim_products")["dim_products"]


def sync_dim_products_keep_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the product dimension, leaving already expired versions unchanged."""
    return run_scratch_load_step(spark, data_dir, "dim_products", products=Policy())[
        "dim_products"
    ]


def sync_dim_products_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the product dimension, updating current versions in place so facts keep their keys."""
    policy = Policy(overwrite_current=PRODUCTS.attributes)
    return run_scratch_load_step(spark, data_dir, "dim_products", products=policy)[
        "dim_products"
    ]


def sync_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the customer dimension, expiring all existing versions of each changed id."""
    return run_scratch_load_step(spark, data_dir, "dim_customers")["dim_customers"]


def sync_dim_customers_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the customer dimension, ignoring case and trailing spaces in change detection."""
    policy = Policy(ignore_case=CUSTOMERS.attributes)
    return run_scratch_load_step(spark, data_dir, "dim_customers", customers=policy)[
        "dim_customers"
    ]


def sync_dim_customers_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the customer dimension: SCD Type 1 for names (all versions), Type 2 for location."""
    policy = Policy(overwrite_history=["customer_name"])
    return run_scratch_load_step(spark, data_dir, "dim_customers", customers=policy)[
        "dim_customers"
    ]


def add_customer_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `customer_contact` column to the customer dimension without creating new versions."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    return dimensions.add_customer_attribute(
        source, warehouse, "contact_name", "customer_contact"
    )


def infer_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return inferred members for customers that appear only in orders."""
    return dimensions.infer_missing_customers(
        *create_scratch_environment(spark, data_dir), Load(EXTRACT_DATE)
    )


def fill_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension and validate it against the stored facts."""
    return run_scratch_load_step(spark, data_dir, "dim_dates")["dim_dates"]


def extend_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover every order date."""
    return dimensions.extend_calendar(
        *create_scratch_environment(spark, data_dir, stored=()), Load(EXTRACT_DATE)
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day, covering the default calendar and the order date range."""
    orders = Source(spark, data_dir)["src_orders"]
    return DEFAULT_CALENDAR.widened_to(orders, "order_date").days(spark)


def product_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values of products a sync would insert, reactivate, update or expire."""
    tables = Source(spark, data_dir)
    return previews.product_change_set(tables, tables)


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff between source customers and their current versions."""
    tables = Source(spark, data_dir)
    return previews.customer_column_changes(tables, tables)


def product_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts and revenue that pending product changes would rekey or delete."""
    tables = Source(spark, data_dir)
    return previews.product_change_impact(tables, tables)


def except_added_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source products that have no identical current version."""
    return scd_steps.find_added_or_changed(
        *_get_stored_and_source_products(spark, data_dir), PRODUCTS
    )


def except_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current product versions that have no identical source product."""
    return scd_steps.find_removed(
        *_get_stored_and_source_products(spark, data_dir), PRODUCTS
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential keys to new and changed products, starting after the max stored key."""
    dim, products = _get_stored_and_source_products(spark, data_dir)
    new_rows = scd_steps.find_added_or_changed(dim, products, PRODUCTS)
    return dimension.assign_surrogate_keys(new_rows, dim, PRODUCTS.key, PRODUCTS.ids)


def scd2_expire_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first SCD2 step on the product dimension: expire changed products."""
    dim, products = _get_stored_and_source_products(spark, data_dir)
    return scd_steps.expire_changed(
        dim, products, PRODUCTS, EXTRACT_DATE, restamp_history=True
    )


def scd2_insert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second SCD2 step on the product dimension: insert new versions."""
    dim, products = _get_stored_and_source_products(spark, data_dir)
    return scd_steps.insert_versions(dim, products, PRODUCTS, EXTRACT_DATE)


def scd2_expire_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third SCD2 step on the product dimension: expire rows not in the source."""
    dim, products = _get_stored_and_source_products(spark, data_dir)
    return scd_steps.expire_deleted(
        dim, products, PRODUCTS, EXTRACT_DATE, restamp_history=True
    )


def _get_stored_and_source_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Source(spark, data_dir)
    return tables["dim_products"], extracts.products(tables)
