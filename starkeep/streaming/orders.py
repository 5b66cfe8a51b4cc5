"""Streaming jobs that load orders and order lines into the warehouse."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.dates import date_key, hour_start
from starkeep.operators import changelog
from starkeep.operators.skew import build_pushdown_filter, narrowed, spread_join
from starkeep.plans import extracts, line_updates
from starkeep.plans.model import LINE_COLUMNS, LINE_KEY, Load, Tables
from starkeep.plans.warehouse import Warehouse
from starkeep.sources import order_files
from starkeep.streaming.batches import (
    MicroBatchOptions,
    deduplicate_stream,
    start_micro_batches,
)


def start_fact_merge(
    changes: DataFrame,
    source: Tables,
    warehouse: Warehouse,
    load: Load | None = None,
    **options: Unpack[MicroBatchOptions],
) -> StreamingQuery:
    """Merge an order-line change log into `fact_orders`, looking up orders in `source`.

    The state store holds each line's latest change, including deletes, so a late-arriving older
    record can't overwrite it. Each batch writes only the changed facts, resolving keys according to
    `load`. If a key lookup fails, the line's facts are deleted and the change is quarantined.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if warehouse.table("fact_orders").state().label != label:
            line_updates.apply_changes(
                batch_df, source, warehouse, load or Load(), label
            )

    latest_df = changelog.get_latest_changes(changes.drop("arrived_at"), LINE_KEY)
    output_tables = ["fact_orders", "quarantine/unkeyed_changes"]
    return start_micro_batches(
        latest_df,
        warehouse,
        "fact-merge",
        process_batch,
        growing=output_tables,
        **options,
    )


def start_order_join(
    headers_df: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    **options: Unpack[MicroBatchOptions],
) -> StreamingQuery:
    """Enrich each order line with its header's customer and date, and append it to `staged_lines`.

    Without a watermark, Spark's stream-stream join would retain every line indefinitely and send
    all lines of an order to one task. Instead, lines are buffered in `waiting_lines` only until
    their header is in `known_orders`. Each batch writes only its own rows and newly matched lines.
    """
    output_tables = ["known_orders", "waiting_lines", "staged_lines"]
    header = F.struct(
        extracts.customer_id(), date_key("order_date").alias("order_date_key")
    )
    has_header = F.isnotnull("header")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        orders_table, pending_table, staged_table = map(warehouse.table, output_tables)
        if pending_table.state().label == label:
            return
        new_headers_df = orders_table.append(
            batch_df.filter(has_header).select("order_id", "header"), label
        )
        new_lines_df = batch_df.filter(~has_header).select(*LINE_COLUMNS)
        batch_filter = build_pushdown_filter(batch_df, "order_id")
        orders_df = narrowed(
            orders_table.read().filter(batch_filter), new_lines_df.select("order_id")
        )
        resolved_df = spread_join(
            pending_table.read().filter(batch_filter), new_headers_df, ["order_id"]
        )
        matched_df = spread_join(new_lines_df, orders_df, ["order_id"]).union(
            resolved_df
        )
        staged_table.append(matched_df.select(*LINE_COLUMNS, "header.*"), label)
        pending_table.append(
            spread_join(new_lines_df, orders_df, ["order_id"], "left_anti"),
            f"{label}-new",
        )
        resolved_ids_df = resolved_df.select("order_id").distinct()
        pending_table.change(
            resolved_ids_df, new_lines_df.limit(0), ["order_id"], label
        )

    # Drop lines with a null join key, which would otherwise stay buffered indefinitely.
    combined_df = lines.filter(F.isnotnull("order_id")).unionByName(
        headers_df.select("order_id", header.alias("header")), allowMissingColumns=True
    )
    return start_micro_batches(
        combined_df,
        warehouse,
        "order-join",
        process_batch,
        growing=output_tables,
        **options,
    )


def start_order_file_ingest(
    lines: DataFrame, warehouse: Warehouse, **options: Unpack[MicroBatchOptions]
) -> StreamingQuery:
    """Parse and deduplicate order file lines, and append the valid ones to `distinct_lines`.

    Rejected lines are quarantined with their raw text and rejection reason.
    """
    parsed_df = order_files.parse_lines(lines)
    reason = F.col(order_files.REJECT_REASON_COLUMN)
    rejection = F.when(reason.isNotNull(), F.struct(*lines.columns, reason)).alias(
        "rejection"
    )
    filtered_df = parsed_df.filter(~reason.eqNullSafe(order_files.SKIPPED_REASON))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        rejected_df = batch_df.filter(F.isnotnull("rejection")).select("rejection.*")
        warehouse.quarantine("order_exports").append(rejected_df, label)
        valid_df = batch_df.filter(F.isnull("rejection")).drop("rejection")
        warehouse.table("distinct_lines").append(valid_df, label)

    deduplicated_df = deduplicate_stream(
        filtered_df.select(*order_files.FIELDS, rejection)
    )
    output_tables = ["distinct_lines"]
    return start_micro_batches(
        deduplicated_df,
        warehouse,
        "order-files",
        process_batch,
        growing=output_tables,
        **options,
    )


def start_change_counts(
    changes: DataFrame,
    warehouse: Warehouse,
    late_hours: int = 1,
    **options: Unpack[MicroBatchOptions],
) -> StreamingQuery:
    """Maintain hourly total, per-operation and late-arriving change counts in `change_counts`."""
    counts_table = warehouse.table("change_counts")
    metrics = {
        "changes": F.lit(True),
        **{
            f"{name}s": F.col("op") == code
            for code, name in changelog.OPERATIONS.items()
        },
        "late_changes": changelog.arrival_delay()
        > F.make_dt_interval(hours=F.lit(late_hours)),
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if counts_table.state().label == label:
            return
        indicators = (
            condition.cast("long").alias(name) for name, condition in metrics.items()
        )
        counts_df = batch_df.select(
            hour_start("changed_at").alias("hour_start"), *indicators
        )
        sums = (F.sum(name).alias(name) for name in metrics)
        counts_table.replace(
            counts_table.read().unionByName(counts_df).groupBy("hour_start").agg(*sums),
            label,
        )

    deduplicated_df = deduplicate_stream(
        changes.select("change_id", "changed_at", "arrived_at", "op")
    )
    return start_micro_batches(
        deduplicated_df, warehouse, "change-counts", process_batch, **options
    )
