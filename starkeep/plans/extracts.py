"""Transformations that conform the source tables to the warehouse schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.numbers import MONEY_TYPE
from starkeep.functions.text import truncate_to_width, to_fixed_width
from starkeep.operators.calendar import Calendar
from starkeep.operators.lookups import (
    lookup_in_timeline,
    lookup_key,
    materialize_timeline,
    with_first_key_as_fallback,
)
from starkeep.operators.skew import repartition_by_key, spread_join
from starkeep.plans.model import (
    CUSTOMER_ID_WIDTH,
    CUSTOMERS,
    DEFAULT_CALENDAR,
    FACTS,
    LINE_COLUMNS,
    NAME_WIDTH,
    PRICE,
    PRODUCTS,
    QUANTITY,
    UNKNOWN_KEY,
    Tables,
)
from starkeep.session import run_concurrently

LOOKUP_KEY_COLUMNS = ("customer_key", "order_date_key", "product_key")


def customer_id() -> Column:
    """Return the source customer id in the warehouse's fixed-width format."""
    return to_fixed_width("customer_id", CUSTOMER_ID_WIDTH).alias("customer_id")


def customer_columns() -> list[Column]:
    """Return the dimension's id and attribute columns from a customer table or snapshot."""
    return [
        customer_id(),
        truncate_to_width("company_name", NAME_WIDTH).alias("customer_name"),
        truncate_to_width("city", NAME_WIDTH).alias("customer_city"),
        truncate_to_width("country", NAME_WIDTH).alias("customer_country"),
    ]


def fact_columns() -> list[Column]:
    """Return the fact table columns from an order line with resolved dimension keys."""
    measures = [
        F.col("unit_price").cast(MONEY_TYPE).alias(PRICE),
        F.col("quantity").cast("int").alias(QUANTITY),
    ]
    return [*map(F.col, FACTS.keys), *measures]


def customers(source: Tables) -> DataFrame:
    """Return all source customer rows, conformed to the dimension's column names and widths."""
    return source["src_customers"].select(*customer_columns())


def with_product_attributes(
    df: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product dimension's attributes to product rows.

    With `how="left"`, rows with an unknown category are kept with a null `product_category_id`.
    """
    category_lookup = categories.select(
        "category_id",
        F.col("category_id").alias("product_category_id"),
        truncate_to_width("category_name", NAME_WIDTH).alias("product_category_name"),
    )
    truncated = df.withColumn(
        "product_name", truncate_to_width("product_name", NAME_WIDTH)
    )
    return spread_join(truncated, category_lookup, ["category_id"], how).drop(
        "category_id"
    )


def products(source: Tables) -> DataFrame:
    """Return the source products that have a category, conformed to the dimension schema."""
    enriched = with_product_attributes(source["src_products"], source["src_categories"])
    return enriched.select(*PRODUCTS.source_columns)


def dated_orders(
    orders: DataFrame, calendar: Calendar, how: str = "inner"
) -> DataFrame:
    """Return the order headers within the calendar, with their customer id and date key.

    With `how="left"`, orders outside the calendar are kept with a null date key.
    """
    with_date_keys = calendar.with_keys(orders, "order_date", "order_date_key", how)
    return with_date_keys.select("order_id", customer_id(), "order_date_key")


def normalize_customer_id(df: DataFrame, caseless_ids: bool) -> DataFrame:
    """Lowercase `customer_id` if lookups are case-insensitive."""
    return df.withColumn("customer_id", F.lower("customer_id")) if caseless_ids else df


def keyed_lines(
    lines: DataFrame,
    orders: DataFrame,
    keys_from: Tables,
    calendar: Calendar = DEFAULT_CALENDAR,
    all_versions: bool = False,
    *,
    caseless_ids: bool = False,
    how: str = "inner",
    order_tasks: int | None = None,
) -> DataFrame:
    """Add dimension keys to lines that match an order in the calendar, a customer and a product.

    Uses the current keys from the dimensions in `keys_from`. With `how="left"`, all lines are
    kept and unmatched keys are null. Customers are looked up once per order, before orders are
    joined to their lines. If `order_id` has no hot keys, callers can repartition the lines by
    order into `order_tasks` partitions, so that their shuffle overlaps with the order key lookups.
    """
    headers = normalize_customer_id(dated_orders(orders, calendar, how), caseless_ids)
    customer_dim = normalize_customer_id(keys_from["dim_customers"], caseless_ids)
    headers = lookup_key(
        headers, customer_dim, CUSTOMERS, how, all_versions=all_versions
    )
    keyed = lookup_key(
        lines, keys_from["dim_products"], PRODUCTS, how, all_versions=all_versions
    )
    if by_order := bool(order_tasks):
        keyed = repartition_by_key(keyed, "order_id", order_tasks)
    headers = headers.drop("customer_id")
    joined = spread_join(
        keyed, headers, ["order_id"], how, like=lines, balanced=by_order
    )
    return joined.select(*lines.columns, *LOOKUP_KEY_COLUMNS)


def facts(
    source: Tables,
    keys_from: Tables,
    calendar: Calendar = DEFAULT_CALENDAR,
    all_versions: bool = False,
    *,
    caseless_ids: bool = False,
    order_tasks: int | None = None,
) -> DataFrame:
    """Return the source's `keyed_lines` as fact rows, including duplicates and conflicts."""
    lines = source["src_order_details"]
    orders = source["src_orders"]
    options = {"caseless_ids": caseless_ids, "order_tasks": order_tasks}
    keyed = keyed_lines(lines, orders, keys_from, calendar, all_versions, **options)
    return keyed.select(*fact_columns())


def lines_with_unknown_members(
    source: Tables, keys_from: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Add the three dimension keys to every line, using the unknown member for failed lookups."""
    lines = source["src_order_details"]
    orders = source["src_orders"]
    keyed = keyed_lines(lines, orders, keys_from, calendar, how="left")
    return keyed.fillna(UNKNOWN_KEY, LOOKUP_KEY_COLUMNS)


def lines_as_of_order_date(
    source: Tables,
    keys_from: Tables,
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    caseless_ids: bool = False,
) -> DataFrame:
    """Return the order lines within the calendar, with dimension keys as of the order date."""
    lines = source["src_order_details"]
    date_col = "order_date_key"
    headers = normalize_customer_id(
        dated_orders(source["src_orders"], calendar), caseless_ids
    )
    customer_dim = normalize_customer_id(keys_from["dim_customers"], caseless_ids)
    customer_timeline, product_timeline = run_concurrently(
        lines.sparkSession,
        lambda: materialize_timeline(customer_dim, CUSTOMERS, calendar),
        lambda: materialize_timeline(keys_from["dim_products"], PRODUCTS, calendar),
    )
    headers = lookup_in_timeline(headers, customer_timeline, CUSTOMERS, date_col)
    dated_lines = spread_join(lines, headers.drop("customer_id"), ["order_id"])
    keyed = lookup_in_timeline(
        dated_lines, product_timeline, PRODUCTS, date_col, like=lines
    )
    return keyed.select(*LINE_COLUMNS, date_col, "customer_key", "product_key")


def facts_as_of_order_date(
    source: Tables,
    keys_from: Tables,
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    caseless_ids: bool = False,
) -> DataFrame:
    """Build fact rows with dimension keys as of the order date, unaffected by later versions.

    If no version was valid on that date, e.g. for orders that predate the warehouse, the id's first
    version is used. Lines are dropped only if their customer or product has no version at all.
    """
    customer_dim = normalize_customer_id(keys_from["dim_customers"], caseless_ids)
    dims = {
        "dim_customers": with_first_key_as_fallback(customer_dim, CUSTOMERS),
        "dim_products": with_first_key_as_fallback(keys_from["dim_products"], PRODUCTS),
    }
    keyed = lines_as_of_order_date(source, dims, calendar, caseless_ids=caseless_ids)
    return keyed.dropna(subset=LOOKUP_KEY_COLUMNS).select(*fact_columns())
