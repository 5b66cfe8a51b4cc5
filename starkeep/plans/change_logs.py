"""Batch jobs that apply the source's change data capture (CDC) logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key
from starkeep.operators import replay
from starkeep.operators.changelog import CHANGE_ORDER, apply_changelog, is_delete
from starkeep.operators.dimension import START
from starkeep.operators.ordering import KeyedSequences
from starkeep.operators.skew import build_pushdown_filter, spread_join
from starkeep.plans import extracts, snapshots
from starkeep.plans.model import LINE_KEY, PRODUCTS, VERSIONED_UNTIL, Tables
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import materialize
from starkeep.sources.source import Source


def product_states(changelog: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the product state after each change; null for deletes and unknown categories."""
    enriched = extracts.with_product_attributes(
        changelog.drop("arrived_at"), categories, "left"
    )
    is_present = ~is_delete() & F.isnotnull("product_category_id")
    return enriched.select(
        *PRODUCTS.ids,
        *CHANGE_ORDER,
        date_key("changed_at").alias(START),
        F.when(is_present, PRODUCTS.values()).alias(replay.STATE),
    )


def apply_product_changes(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Replay `product_changes` into `dim_products` as if a sync had run after every change.

    The job is idempotent: each change is applied once. A change that arrives after a newer change
    to the same product was applied, or after a later load, is quarantined instead.
    """
    changelog = source["product_changes"]
    table = warehouse.table("dim_products")
    metadata = table.state().notes
    # The dimension's metadata points to a version of this table, so both commit atomically.
    applied_table = warehouse.table("applied_product_changes")
    checkpoint = applied_table.state(metadata.get("applied_changes", 0))
    # Changes undone by a rollback are treated as new again.
    watermark = metadata.get(VERSIONED_UNTIL, 0)
    applied, pending = (
        applied_table.read(checkpoint.number).filter(
            date_key("changed_at") <= watermark
        ),
        changelog,
    )
    if checkpoint.number:
        applied_ids = applied.select("change_id").filter(
            build_pushdown_filter(changelog, "change_id")
        )
        pending = materialize(
            spread_join(changelog, applied_ids, ["change_id"], "left_anti"),
            "unseen-changes",
        )
        if pending.isEmpty():
            return table.read()
    to_apply, last_load_date = pending, metadata.get("load", {}).get("date")
    if checkpoint.number or last_load_date:
        to_apply = _quarantine_stale_changes(
            pending, applied, last_load_date, warehouse
        )

    def write_dimension() -> str:
        states = product_states(to_apply, source["src_categories"]).distinct()
        sequences = KeyedSequences.of(changelog, PRODUCTS.ids, CHANGE_ORDER)
        last_key = warehouse.last_key("dim_products", PRODUCTS.key)
        replayed = replay.apply_states(
            table.read(), states, PRODUCTS, sequences, last_key
        )
        return table.write(replayed.dimension)

    dim_dir, applied_dir, (max_change_date,) = run_concurrently(
        warehouse.spark,
        write_dimension,
        lambda: applied_table.write(
            pending.select(*PRODUCTS.ids, *CHANGE_ORDER).distinct()
        ),
        lambda: pending.agg(date_key(F.max("changed_at"))).collect()[0],
    )
    applied_table.publish(
        {**checkpoint.parts, f"after-{checkpoint.number}": applied_dir},
        applied_table.schema,
    )
    progress = {VERSIONED_UNTIL: max(max_change_date or 0, watermark)}
    progress["applied_changes"] = applied_table.state().number
    table.publish({"all": dim_dir}, table.state().schema, None, progress)
    return table.read()


def apply_line_changes(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Store the source's order lines after `order_detail_changes` as `order_details`."""
    lines = apply_changelog(
        source["src_order_details"], source["order_detail_changes"], LINE_KEY
    )
    return warehouse.table("order_details").replace(lines)


def extract_after_feeds(source: Source) -> Source:
    """Return the full extract with both change logs and the latest customer snapshot applied."""
    changed_products = apply_changelog(
        source["src_products"], source["product_changes"], PRODUCTS.ids
    )
    changed_lines = apply_changelog(
        source["src_order_details"], source["order_detail_changes"], LINE_KEY
    )
    # Materialize because a load reads its tables more than once.
    products, lines, customers = run_concurrently(
        source.spark,
        lambda: materialize(changed_products.drop("last_change_id"), "products"),
        lambda: materialize(changed_lines.drop("last_change_id"), "order-details"),
        lambda: snapshots.get_latest_snapshot(source["customer_snapshots"]),
    )
    return source.with_tables(
        src_products=products, src_order_details=lines, src_customers=customers
    )


def _quarantine_stale_changes(
    changelog: DataFrame,
    applied: DataFrame,
    last_load_date: int | None,
    warehouse: Warehouse,
) -> DataFrame:
    """Quarantine changes that are older than the dimension's current state and return the rest."""
    sort_key = F.struct(*CHANGE_ORDER)
    latest = applied.groupBy(*PRODUCTS.ids).agg(F.max(sort_key).alias("_latest"))
    is_stale = (sort_key < F.col("_latest")) | (
        date_key("changed_at") < F.lit(last_load_date)
    )
    flagged = spread_join(changelog, latest, PRODUCTS.ids, "left").select(
        *changelog.columns, F.coalesce(is_stale, F.lit(False)).alias("_overtaken")
    )
    flagged = materialize(flagged, "judged-changes")
    label = f"from-state-{warehouse.table('dim_products').state().number}"
    stale_changes = flagged.filter("_overtaken").select(*changelog.columns)
    warehouse.quarantine("product_changes").append(stale_changes, label)
    return flagged.filter("NOT _overtaken").select(*changelog.columns)
