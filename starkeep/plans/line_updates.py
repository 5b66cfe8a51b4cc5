"""Incremental updates to order line facts, from a change log or from delivered files.

Entries that fail a dimension key lookup are quarantined, one per order line, until a later entry
supersedes them or `retry_pending_lines` resolves their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import has_null
from starkeep.operators.changelog import is_delete
from starkeep.operators.lookups import lookup_key
from starkeep.operators.skew import build_pushdown_filter, narrowed
from starkeep.plans import extracts, fact_layout
from starkeep.plans.extracts import LOOKUP_KEY_COLUMNS, normalize_customer_id
from starkeep.plans.model import (
    CUSTOMERS,
    LINE_COLUMNS,
    LINE_KEY,
    PRODUCTS,
    Load,
    Tables,
)
from starkeep.plans.warehouse import Warehouse
from starkeep.sources.scratch import materialize
from starkeep.sources.table import Table


def apply_changes(
    latest_changes: DataFrame,
    source: Tables,
    warehouse: Warehouse,
    load: Load,
    label: str,
) -> None:
    """Apply change log entries, one per order line, to the facts; `source` provides the orders.

    A line's existing facts are deleted even if its entry fails the key lookup.
    """
    keyed_df = keyed_changes(
        latest_changes.filter(~is_delete()), source, warehouse, load
    )
    _update_pending_entries(
        warehouse.quarantine("unkeyed_changes"), latest_changes, keyed_df, label
    )
    fact_layout.replace_facts_for_lines(
        warehouse, latest_changes, _to_fact_rows(keyed_df), label
    )


def apply_file_lines(latest_lines: DataFrame, warehouse: Warehouse, load: Load) -> None:
    """Upsert facts from the delivered lines, one per order line, whose keys can be resolved."""
    keyed_df = _lookup_file_line_keys(latest_lines, warehouse, load)
    label = f"deliveries-{load.id}"
    _update_pending_entries(
        warehouse.quarantine("unkeyed_lines"), latest_lines, keyed_df
    )
    _record_loaded_lines(warehouse, keyed_df)
    fact_layout.replace_facts_for_lines(
        warehouse, keyed_df.filter(has_all_keys()), _to_fact_rows(keyed_df), label
    )


def retry_pending_lines(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Atomically load the quarantined entries whose keys now resolve, and return their facts.

    Files take precedence: a change is discarded once its line has been loaded from a file.
    """
    pending_changes, pending_lines = map(
        warehouse.quarantine, ["unkeyed_changes", "unkeyed_lines"]
    )
    lines = _lookup_file_line_keys(
        pending_lines.read().drop(*LOOKUP_KEY_COLUMNS), warehouse, load
    )
    _record_loaded_lines(warehouse, lines)
    changes = pending_changes.read().drop(*LOOKUP_KEY_COLUMNS)
    loaded_file_lines = warehouse["lines_from_files"].filter(
        build_pushdown_filter(changes, "order_id")
    )
    changes = materialize(
        changes.join(loaded_file_lines, list(LINE_KEY), "left_anti"), "open-changes"
    )
    changes = keyed_changes(changes, source, warehouse, load)

    combined = changes.select(*LINE_COLUMNS, *LOOKUP_KEY_COLUMNS).union(
        lines.select(*LINE_COLUMNS, *LOOKUP_KEY_COLUMNS)
    )
    fact_layout.replace_facts_for_lines(
        warehouse,
        combined.filter(has_all_keys()),
        _to_fact_rows(combined),
        f"retry-{load.id}",
    )
    # If the job is interrupted here, the next retry rewrites the same facts.
    pending_changes.replace(changes.filter(~has_all_keys()))
    pending_lines.replace(lines.filter(~has_all_keys()))
    return _to_fact_rows(combined)


def keyed_changes(
    changes: DataFrame, source: Tables, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Add dimension keys to change log entries, with null for each failed lookup."""
    ignore_case = load.customers.caseless_ids
    orders = source["src_orders"].filter(build_pushdown_filter(changes, "order_id"))
    orders = narrowed(orders, changes.select("order_id"))
    customer_ids = normalize_customer_id(
        orders.select(extracts.customer_id()), ignore_case
    )
    dimensions = {
        "dim_products": narrowed(
            warehouse["dim_products"], changes.select("product_id")
        ),
        "dim_customers": narrowed(
            normalize_customer_id(warehouse["dim_customers"], ignore_case), customer_ids
        ),
    }
    calendar = warehouse.calendar(load.calendar)
    keyed_df = extracts.keyed_lines(
        changes, orders, dimensions, calendar, caseless_ids=ignore_case, how="left"
    )
    return materialize(keyed_df, "keyed-changes")


def has_all_keys() -> Column:
    return ~has_null(LOOKUP_KEY_COLUMNS)


def _lookup_file_line_keys(
    lines: DataFrame, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Add dimension keys, or nulls, to delivered lines, which carry their own customer and date."""
    ignore_case = load.customers.caseless_ids
    calendar = warehouse.calendar(load.calendar)
    normalized_lines = normalize_customer_id(
        lines.withColumn("_spelling", F.col("customer_id")), ignore_case
    )
    keyed_df = calendar.with_keys(
        normalized_lines, "order_date", "order_date_key", "left"
    )
    customers = normalize_customer_id(warehouse["dim_customers"], ignore_case)
    keyed_df = lookup_key(keyed_df, customers, CUSTOMERS, "left", like=normalized_lines)
    keyed_df = lookup_key(
        keyed_df, warehouse["dim_products"], PRODUCTS, "left", like=normalized_lines
    )
    with_original_ids = keyed_df.withColumn("customer_id", F.col("_spelling"))
    return materialize(
        with_original_ids.select(*lines.columns, *LOOKUP_KEY_COLUMNS), "keyed-lines"
    )


def _to_fact_rows(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.filter(has_all_keys()).select(*extracts.fact_columns())


def _update_pending_entries(
    quarantine: Table,
    latest_entries: DataFrame,
    keyed_df: DataFrame,
    label: str | None = None,
) -> None:
    """Delete quarantined entries superseded by `latest_entries` and add new ones missing a key."""
    if label is None or quarantine.state().label != label:
        superseded = quarantine.read().join(latest_entries, list(LINE_KEY), "left_semi")
        quarantine.change(superseded, keyed_df.filter(~has_all_keys()), LINE_KEY, label)


def _record_loaded_lines(warehouse: Warehouse, keyed_df: DataFrame) -> None:
    """Record the delivered lines whose keys were all resolved in `lines_from_files`."""
    table = warehouse.table("lines_from_files")
    loaded_lines = keyed_df.filter(has_all_keys()).select(*LINE_KEY)
    if version := table.state().number:
        existing_lines = table.read(version).filter(
            build_pushdown_filter(loaded_lines, "order_id")
        )
        loaded_lines = loaded_lines.join(existing_lines, list(LINE_KEY), "left_anti")
    table.append(loaded_lines, f"lines-{version + 1}")
