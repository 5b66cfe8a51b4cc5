"""Jobs that ingest the order files delivered by branch offices.

`lines` has one row per text line: `line_id` (in arrival order), `file_name` and `raw_line`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import total
from starkeep.operators.ordering import latest_per_key
from starkeep.operators.skew import build_pushdown_filter
from starkeep.plans import extracts, line_updates
from starkeep.plans.model import LINE_KEY, Load, revenue
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources import order_files
from starkeep.sources.order_files import FIELDS, REJECT_REASON_COLUMN, SKIPPED_REASON
from starkeep.sources.scratch import materialize
from starkeep.sources.table import Table


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse lines, append the accepted ones to `delivered_lines` and quarantine the rejected ones.

    Lines may arrive out of order or more than once; each `line_id` is stored once. Returns all
    input lines except skipped ones. Rejected lines have a `reject_reason` and no parsed values.
    """
    parsed = _parse_and_materialize(lines)
    run_concurrently(
        warehouse.spark,
        lambda: _append_new(
            warehouse.table("delivered_lines"), order_files.accepted(parsed)
        ),
        lambda: _append_new(
            warehouse.quarantine("order_exports"), order_files.rejected(parsed)
        ),
    )
    return parsed.filter(~F.col(REJECT_REASON_COLUMN).eqNullSafe(SKIPPED_REASON)).drop(
        "raw_line"
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count each file's skipped, rejected, resent (already seen in any file) and fresh lines."""
    parsed = _parse_and_materialize(lines)
    reason = F.col(REJECT_REASON_COLUMN)
    file_counts = parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(reason == SKIPPED_REASON).alias("skipped"),
        F.count_if(reason != SKIPPED_REASON).alias("rejected"),
        F.count_if(reason.isNull()).alias("accepted"),
    )
    first_seen_totals = (
        order_files.accepted(parsed)
        .groupBy(*FIELDS)
        .agg(F.min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("fresh"),
            total(revenue("unit_price", "quantity")).alias("revenue"),
        )
    )
    fresh_count = F.coalesce("fresh", F.lit(0))
    return file_counts.join(first_seen_totals, "file_name", "left").select(
        "file_name",
        "line_count",
        "skipped",
        "rejected",
        (F.col("accepted") - fresh_count).alias("resent"),
        fresh_count.alias("fresh"),
        F.coalesce("revenue", F.lit(0)).alias("fresh_revenue"),
    )


def upsert_facts(lines: DataFrame, warehouse: Warehouse, load: Load) -> None:
    """Upsert facts from the latest delivered line for each order and product.

    The files are not a full extract, so facts missing from them are kept. Rejected lines and lines
    that fail a key lookup are quarantined, the latter for `line_updates.retry_pending_lines`.
    """
    parsed = _parse_and_materialize(lines)
    accepted = order_files.accepted(parsed).withColumn(
        "customer_id", extracts.customer_id()
    )
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            latest_per_key(accepted, LINE_KEY, ["line_id"]), "latest-lines"
        ),
        lambda: _append_new(
            warehouse.quarantine("order_exports"), order_files.rejected(parsed)
        ),
    )
    line_updates.apply_file_lines(latest, warehouse, load)


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse lines and write them to scratch storage, with `raw_line` nulled for accepted lines."""
    raw_line = F.when(F.isnotnull(REJECT_REASON_COLUMN), F.col("raw_line"))
    return materialize(
        order_files.parse_lines(lines).withColumn("raw_line", raw_line), "parsed"
    )


def _append_new(table: Table, lines: DataFrame) -> None:
    """Append the lines whose `line_id` isn't already in the table."""
    if version := table.state().number:
        existing_ids = (
            table.read(version)
            .select("line_id")
            .filter(build_pushdown_filter(lines, "line_id"))
        )
        lines = lines.join(existing_ids, "line_id", "left_anti")
    table.append(lines, f"lines-{version + 1}")
