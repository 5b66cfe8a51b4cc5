"""Warehouse exports for downstream consumers: plain files and denormalized fact rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.skew import is_small, ensure_rescannable, star_join
from starkeep.plans.model import Tables
from starkeep.session import run_concurrently
from starkeep.sources.schemas import WAREHOUSE_SCHEMAS
from starkeep.sources.scratch import COMPRESSION

# Formats that round-trip every value. CSV can't distinguish null from an empty string.
FORMATS = ("parquet", "orc", "json")


def export_tables(
    warehouse: Tables, output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the four tables to `<output_dir>/<name>.<format>` and return them as read back.

    An existing export is never overwritten.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    tables = {name: warehouse[name] for name in WAREHOUSE_SCHEMAS}
    spark = tables["fact_orders"].sparkSession
    options = {} if file_format == "json" else {"compression": COMPRESSION}

    def export_table(name: str) -> tuple[str, DataFrame]:
        path = f"{output_dir}/{name}.{file_format}"
        tables[name].write.format(file_format).options(**options).save(path)
        return name, spark.read.format(file_format).schema(tables[name].schema).load(
            path
        )

    return dict(
        run_concurrently(spark, *(partial(export_table, name) for name in tables))
    )


def flat_facts(
    warehouse: Tables,
    customer: Sequence[Column | str],
    product: Sequence[Column | str],
    date: Sequence[Column | str] = (),
) -> DataFrame:
    """Left-join the given customer, product and date dimension columns onto every fact."""
    lookups = {
        "customer_key": warehouse["dim_customers"].select("customer_key", *customer),
        "product_key": warehouse["dim_products"].select("product_key", *product),
    }
    if date:
        order_date_key = F.col("date_key").alias("order_date_key")
        lookups["order_date_key"] = warehouse["dim_dates"].select(order_date_key, *date)
    facts = warehouse["fact_orders"]
    if not all(map(is_small, lookups.values())):
        facts = ensure_rescannable(facts, "facts")
    return star_join(facts, lookups, "left")
