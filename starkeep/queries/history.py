"""Queries and maintenance jobs for the SCD Type 2 history in the stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators import history
from starkeep.operators.ordering import sort_with_row_numbers
from starkeep.plans import upkeep
from starkeep.plans.model import CUSTOMERS, PRODUCTS
from starkeep.queries.trial import create_scratch_environment
from starkeep.sources.source import Source


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions sorted by business key and surrogate key, with row numbers."""
    dim = Source(spark, data_dir)["dim_products"]
    sorted_dim = sort_with_row_numbers(
        dim, [*PRODUCTS.ids, PRODUCTS.key], "row_position"
    )
    return sorted_dim.select("row_position", *dim.columns)


def customers_as_of_date(
    spark: SparkSession, data_dir: str, as_of_date: int = 19980630
) -> DataFrame:
    """Return the customer dimension as of the given date."""
    return history.get_versions_as_of(
        Source(spark, data_dir)["dim_customers"], CUSTOMERS, as_of_date
    )


def repair_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair overwritten end dates in the product history so versions no longer overlap."""
    _, warehouse = create_scratch_environment(spark, data_dir, ["dim_products"])
    return upkeep.repair_end_dates(warehouse, "dim_products")


def collapse_repeated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive product versions with identical attributes into a single version."""
    _, warehouse = create_scratch_environment(spark, data_dir, ["dim_products"])
    return upkeep.collapse_repeated_versions(warehouse, "dim_products")


def rekey_collapsed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated product versions and rekey the facts to the retained versions."""
    _, warehouse = create_scratch_environment(spark, data_dir)
    upkeep.collapse_repeated_versions(warehouse, "dim_products")
    return upkeep.apply_key_map(warehouse, "dim_products")


def roll_back_dimension(
    spark: SparkSession, data_dir: str, as_of_date: int = 19990630
) -> DataFrame:
    """Roll back all customer dimension loads after the given date."""
    _, warehouse = create_scratch_environment(spark, data_dir, ["dim_customers"])
    return upkeep.roll_back_dimension(warehouse, "dim_customers", as_of_date)


def archive_unused_versions(
    spark: SparkSession, data_dir: str, closed_before: int = 19990101
) -> DataFrame:
    """Archive and return product versions that closed before the cutoff and that no fact references."""
    _, warehouse = create_scratch_environment(spark, data_dir)
    return upkeep.archive_unused_versions(warehouse, "dim_products", closed_before)
