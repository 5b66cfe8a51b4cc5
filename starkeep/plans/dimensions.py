"""Jobs that load the product, customer and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import truncate_to_width
from starkeep.operators import scd
from starkeep.operators.actions import ACTION, CONFLICT, ActionCounts
from starkeep.operators.dimension import is_current, open_versions
from starkeep.operators.dml import insert_select
from starkeep.operators.integrity import find_orphans, find_invalid_rows
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import (
    CUSTOMERS,
    DIMENSIONS,
    NAME_WIDTH,
    VERSIONED_UNTIL,
    Load,
    Tables,
)
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently


def sync_products(source: Tables, warehouse: Warehouse, load: Load) -> None:
    """Sync `dim_products` with the source products and categories."""
    _sync_dimension(
        warehouse, "dim_products", extracts.products(source), load.products, load
    )


def sync_customers(source: Tables, warehouse: Warehouse, load: Load) -> None:
    """Sync `dim_customers` with the source customers."""
    _sync_dimension(
        warehouse, "dim_customers", extracts.customers(source), load.customers, load
    )


def fill_calendar(warehouse: Warehouse, load: Load) -> None:
    """Rebuild `dim_dates` from the load's calendar and record a problem if facts fall outside it."""
    calendar = load.calendar or warehouse.calendar()
    dates = calendar.table(warehouse.spark)
    orphan_count = find_orphans(
        warehouse["fact_orders"], dates, {"order_date_key": "date_key"}
    ).count()
    problem = (
        f"{orphan_count} stored facts are dated outside the calendar"
        if orphan_count
        else None
    )
    metadata = load.notes(ActionCounts(inserted=calendar.size), problem=problem)
    warehouse.table("dim_dates").replace(dates, load.id, metadata)


def extend_calendar(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Extend `dim_dates` to cover all order dates. Later loads keep this range for key lookups."""
    calendar = load.calendar or warehouse.calendar()
    extended = calendar.widened_to(source["src_orders"], "order_date")
    return warehouse.table("dim_dates").replace(extended.table(warehouse.spark))


def add_customer_attribute(
    source: Tables, warehouse: Warehouse, source_column: str, target_column: str
) -> DataFrame:
    """Add a source string column to `dim_customers` without creating new versions.

    Only current versions are backfilled, and only if the id's source rows agree on the value.
    """
    value = truncate_to_width(source_column, NAME_WIDTH)
    unique_value = F.when(F.min(value) == F.max(value), F.min(value)).alias("_value")
    values = source["src_customers"].groupBy(extracts.customer_id()).agg(unique_value)
    table = warehouse.table("dim_customers")
    joined = spread_join(table.read(), values, CUSTOMERS.ids, "left")
    backfilled = joined.withColumn(
        target_column, F.when(is_current(), F.col("_value"))
    ).drop("_value")
    return table.replace(backfilled)


def infer_missing_customers(
    source: Tables, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Append an inferred member for each customer id that has orders but no dimension row.

    Returns the placeholder rows, each with its order count in `waiting_orders`.
    """
    table = warehouse.table("dim_customers")
    dim = table.read()
    customer_ids = source["src_orders"].select(extracts.customer_id()).dropna()
    order_counts = customer_ids.groupBy("customer_id").agg(
        F.count("*").alias("waiting_orders")
    )
    missing = order_counts.join(
        dim.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    template = dim.limit(0).withColumn("waiting_orders", F.lit(None).cast("long"))
    last_key = warehouse.last_key("dim_customers", CUSTOMERS.key)
    placeholders = insert_select(
        template, open_versions(missing, CUSTOMERS, load.date, last_key)
    )
    return table.append(placeholders, f"placeholders-{table.state().number}")


def _sync_dimension(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    policy: scd.Policy,
    load: Load,
) -> None:
    table = warehouse.table(name)
    spec = DIMENSIONS[name]
    state = table.state()
    if load.date < (watermark := state.notes.get(VERSIONED_UNTIL, load.date)):
        raise ValueError(
            f"{name} has history up to {watermark}, so a load of {load.date} is too late"
        )
    dim = table.read(state.number)
    (changes, counts), last_key = run_concurrently(
        warehouse.spark,
        lambda: scd.find_changes(dim, source_df, spec, policy),
        lambda: warehouse.last_key(name, spec.key),
    )
    load.check_loss(counts)

    def write_dimension() -> dict[str, str]:
        if not (
            counts.inserted or counts.updated or counts.deleted or policy.overwritten
        ):
            return dict(state.parts)
        synced = scd.apply_changes(dim, changes, spec, load.date, last_key, policy)
        return {"all": table.write(synced)}

    def write_quarantine() -> None:
        if counts.conflicts or counts.null_keys:
            conflicts = changes.filter(F.col(ACTION) == CONFLICT).select(*spec.ids)
            invalid_rows = find_invalid_rows(
                policy.matchable(source_df, spec), conflicts
            )
            rejected = policy.as_spelled(invalid_rows, spec).withColumn(
                "load_date", F.lit(load.date)
            )
            warehouse.quarantine(name).append(rejected, load.id)

    parts, _ = run_concurrently(warehouse.spark, write_dimension, write_quarantine)
    table.publish(
        parts, state.schema, load.id, {**load.notes(counts), VERSIONED_UNTIL: load.date}
    )
