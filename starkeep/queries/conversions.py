"""String, numeric and date conversions used by the loads, each applied to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions import dates, text
from starkeep.plans.model import CUSTOMER_ID_WIDTH, NAME_WIDTH
from starkeep.queries.trial import EXTRACT_DATE
from starkeep.sources import order_files
from starkeep.sources.source import Source


def cast_bounded_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each product name to the warehouse column width."""
    name = text.truncate_to_width("product_name", NAME_WIDTH)
    return Source(spark, data_dir)["src_products"].select(
        "product_id", name.alias("product_name")
    )


def cast_fixed_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each order's customer id to the warehouse column width."""
    return _select_order_columns(
        spark,
        data_dir,
        customer_id=text.to_fixed_width("customer_id", CUSTOMER_ID_WIDTH),
    )


def cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order line's quantity as an int, or null if invalid."""
    return _parse_delivered_field(spark, data_dir, "quantity")


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order line's price to four decimal places, or null if invalid."""
    return _parse_delivered_field(spark, data_dir, "unit_price")


def date_parse_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order line's date as MM/dd/yyyy, or null if invalid."""
    return _parse_delivered_field(spark, data_dir, "order_date")


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's year to a string."""
    return _select_order_columns(
        spark, data_dir, year_name=F.year("order_date").cast("string")
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order date to an integer yyyyMMdd date key."""
    return _select_order_columns(
        spark, data_dir, order_date_key=dates.date_key("order_date")
    )


def date_us_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order date as MM-dd-yyyy."""
    return _select_order_columns(
        spark, data_dir, us_date=dates.format_us_date("order_date")
    )


def date_part_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, month, quarter and year names of each order date."""
    return _select_order_columns(
        spark,
        data_dir,
        weekday_name=dates.weekday_name("order_date"),
        month_name=dates.month_name("order_date"),
        quarter_name=F.quarter("order_date").cast("string"),
        year_name=F.year("order_date").cast("string"),
    )


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each order date."""
    return _select_order_columns(spark, data_dir, year_key=F.year("order_date"))


def date_add_days(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Add the given number of days to each order date."""
    return _select_order_columns(
        spark, data_dir, later_day=F.date_add("order_date", days)
    )


def string_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each order's month as the first six characters of its yyyyMMdd date."""
    date_str = F.lpad(dates.date_key("order_date").cast("string"), 8, "0")
    return _select_order_columns(spark, data_dir, month_text=F.left(date_str, F.lit(6)))


def string_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each customer's location as 'city, country', or null if either is null."""
    location = F.concat("city", F.lit(", "), "country")
    return Source(spark, data_dir)["src_customers"].select(
        "customer_id", location.alias("place")
    )


def load_date_stamp(
    spark: SparkSession, data_dir: str, load_date: int = EXTRACT_DATE
) -> DataFrame:
    """Add the load's date key to the source products as a constant `start_date` column."""
    return Source(spark, data_dir)["src_products"].withColumn(
        "start_date", F.lit(load_date)
    )


def _select_order_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return Source(spark, data_dir)["src_orders"].select("order_id", *aliased_columns)


def _parse_delivered_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    field = order_files.get_trimmed_field(order_files.split_fields("raw_line"), name)
    lines = Source(spark, data_dir)["order_exports"].select(
        "line_id", field.alias("field")
    )
    return lines.withColumn(name, order_files.FIELD_PARSERS[name](F.col("field")))
