"""Basic statements used to build loads, each demonstrated on the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions import logic
from starkeep.functions.dates import to_date_key
from starkeep.operators import changelog, dimension, dml
from starkeep.operators.dimension import IS_CURRENT, END
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts, snapshots
from starkeep.plans.model import DEFAULT_CALENDAR, LINE_COLUMNS, LINE_KEY, UNKNOWN_KEY
from starkeep.queries.trial import AFTER_FEEDS_DATE, create_scratch_environment
from starkeep.sources import order_files
from starkeep.sources.source import Source, publish_view


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines by table name, using the declared schema."""
    return Source(spark, data_dir)["src_order_details"]


def table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table to a new warehouse and read it back."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    return warehouse.table("fact_orders").replace(source["fact_orders"])


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the extract's customers, then overwrite the table with the latest snapshot."""
    source, warehouse = create_scratch_environment(spark, data_dir, stored=())
    staging_table = warehouse.table("staged_customers")
    staging_table.replace(extracts.customers(source))
    latest_df = snapshots.get_latest_snapshot(source["customer_snapshots"])
    return staging_table.replace(latest_df.select(*extracts.customer_columns()))


def named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register orders in the calendar range as the `dated_orders` view and query it with SQL."""
    orders_df = Source(spark, data_dir)["src_orders"]
    publish_view(extracts.dated_orders(orders_df, DEFAULT_CALENDAR), "dated_orders")
    return spark.sql("SELECT order_id, customer_id, order_date_key FROM dated_orders")


def named_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a CTE to find source products that have no version in the dimension."""
    source = Source(spark, data_dir)
    return spark.sql(
        """
        WITH known AS (SELECT DISTINCT product_id FROM {versions})
        SELECT * FROM {products} LEFT ANTI JOIN known USING (product_id)
        """,
        versions=source["dim_products"],
        products=source["src_products"],
    )


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted order-file lines to the source order lines."""
    source = Source(spark, data_dir)
    accepted_df = order_files.accepted(order_files.parse_lines(source["order_exports"]))
    return dml.insert_select(
        source["src_order_details"], accepted_df.select(*LINE_COLUMNS)
    )


def insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the unknown member to the customer dimension as a fallback for failed lookups."""
    unknown_member = (
        UNKNOWN_KEY,
        "?????",
        "Unknown",
        None,
        None,
        to_date_key(DEFAULT_CALENDAR.first),
        None,
        1,
    )
    return dml.insert_values(Source(spark, data_dir)["dim_customers"], [unknown_member])


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the current flag on every product dimension version that has an end date."""
    dim_df = Source(spark, data_dir)["dim_products"]
    return dml.update_where(dim_df, F.isnotnull(END), {IS_CURRENT: 0})


def update_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the current dimension versions of products that have a delete in the change log."""
    source = Source(spark, data_dir)
    deleted_ids_df = (
        source["product_changes"].filter(changelog.is_delete()).select("product_id")
    )
    assignments = {END: AFTER_FEEDS_DATE, IS_CURRENT: 0}
    return dml.update_by_keys(
        source["dim_products"], deleted_ids_df, assignments, dimension.is_current()
    )


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove order lines with zero or negative quantity, keeping those with a null quantity."""
    return dml.delete_where(
        Source(spark, data_dir)["src_order_details"], F.col("quantity") <= 0
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customers using the warehouse's column names, without truncating values."""
    return Source(spark, data_dir)["src_customers"].select(
        "customer_id",
        F.col("company_name").alias("customer_name"),
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
    )


def project_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null end date and a current flag of 1 to the source products."""
    products_df = Source(spark, data_dir)["src_products"]
    return products_df.withColumns({END: F.lit(None).cast("int"), IS_CURRENT: F.lit(1)})


def filter_equals(spark: SparkSession, data_dir: str, op: str = "D") -> DataFrame:
    """Filter the order-line change log by operation, selecting deletes by default."""
    return Source(spark, data_dir)["order_detail_changes"].filter(F.col("op") == op)


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions in the product dimension."""
    return dimension.current_rows(Source(spark, data_dir)["dim_products"])


def measures_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order lines' measures with their latest change, with and without null safety."""
    source = Source(spark, data_dir)
    column_mapping = {"unit_price": "new_unit_price", "quantity": "new_quantity"}
    latest_df = changelog.get_latest_changes(
        source["order_detail_changes"].drop("arrived_at"), LINE_KEY
    )
    matched_df = spread_join(
        source["src_order_details"],
        latest_df.withColumnsRenamed(column_mapping),
        LINE_KEY,
    )
    return matched_df.select(
        *LINE_KEY,
        logic.measures_differ(column_mapping.items()).alias("differs"),
        logic.measures_differ(column_mapping.items(), null_safe=True).alias(
            "differs_null_safe"
        ),
    )


def case_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operation code in the order-line change log to its name, or null if unknown."""
    changes_df = Source(spark, data_dir)["order_detail_changes"]
    operation = logic.decode("op", changelog.OPERATIONS)
    return changes_df.select("change_id", "op", operation.alias("operation"))


def join_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join products to categories to add the category name."""
    source = Source(spark, data_dir)
    return spread_join(
        source["src_products"], source["src_categories"], ["category_id"]
    )


def join_header_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their headers to add the customer and order date."""
    source = Source(spark, data_dir)
    return spread_join(source["src_order_details"], source["src_orders"], ["order_id"])


def semi_join_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose product appears in the product change log."""
    source = Source(spark, data_dir)
    changed_ids_df = source["product_changes"].select("product_id").distinct()
    return spread_join(
        source["src_order_details"], changed_ids_df, ["product_id"], "left_semi"
    )
