"""Row-level updates, partitioning and compaction for the fact table.

Jobs write only the facts they change, and `compact` merges those changes into the table. A table
partitioned by month has one folder per month, and compaction rewrites only the changed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import is_real_day, month_of
from starkeep.operators.skew import (
    build_pushdown_filter,
    with_size_stats,
    narrowed,
    spread_join,
)
from starkeep.plans.model import FACTS, LINE_KEY
from starkeep.plans.warehouse import Warehouse
from starkeep.sources.table import TableVersion, Table


def is_partitioned_by_month(table: Table) -> bool:
    return bool(_get_month_partitions(table.state()))


def partition_by_month(table: Table) -> None:
    """Merge all pending changes and unpartitioned rows into their month partitions."""
    version = table.state()
    months = _get_month_partitions(version)
    affected = set(version.parts) - months
    if not affected and not version.changes:
        return
    if months:
        unpartitioned = table.read_folders(
            map(version.parts.get, affected), version.schema
        )
        month_keys = unpartitioned.select(_month_partition_column()).union(
            table.read_changes(version).select(_month_partition_column())
        )
        affected |= {
            str(month) for (month,) in month_keys.distinct().collect()
        } & months
    table.replace_parts(
        affected,
        table.read_parts(version, affected),
        _month_partition_column(),
        version.label,
    )


def compact(table: Table) -> None:
    """Merge pending changes into the fact table, preserving any monthly partitioning."""
    if is_partitioned_by_month(table):
        partition_by_month(table)
    else:
        table.compact()


def get_facts_for_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the facts for the given order lines across all product versions, with `product_id`.

    Facts are filtered to the lines' orders before the product id lookup, so a small batch avoids
    shuffling unrelated facts and skips files with no matching rows.
    """
    table = warehouse.table("fact_orders")
    pushdown_filter = build_pushdown_filter(lines, "order_id")
    version = table.state()
    stored = table.read_written().filter(pushdown_filter)
    order_ids = with_size_stats(lines.select("order_id").distinct(), "orders-of-lines")

    def filter_to_orders(df: DataFrame) -> DataFrame:
        return spread_join(
            df.filter(pushdown_filter), order_ids, ["order_id"], "left_semi"
        )

    order_facts = table.read_parts(version, version.parts, filter_to_orders)
    product_ids = warehouse["dim_products"].select("product_key", "product_id")
    product_ids = narrowed(product_ids, lines.select("product_id"))
    joined = spread_join(order_facts, product_ids, ["product_key"], like=stored)
    return spread_join(
        joined, lines.select(*LINE_KEY), LINE_KEY, "left_semi", like=stored
    )


def replace_facts_for_lines(
    warehouse: Warehouse, lines: DataFrame, new_facts: DataFrame, label: str
) -> None:
    """Atomically replace the facts matched by `get_facts_for_lines` with `new_facts`."""
    table = warehouse.table("fact_orders")
    table.change(get_facts_for_lines(warehouse, lines), new_facts, FACTS.keys, label)


def _month_partition_column() -> Column:
    # Invalid date keys all go to month 0, so bad data can't create millions of partitions.
    return F.when(is_real_day("order_date_key"), month_of("order_date_key")).otherwise(
        0
    )


def _get_month_partitions(version: TableVersion) -> set[str]:
    return {name for name in version.parts if name.isdigit()}
