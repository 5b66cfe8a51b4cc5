"""Streaming jobs that maintain slowly changing dimensions (SCD Type 2)."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.dates import date_key
from starkeep.operators import replay
from starkeep.operators.changelog import get_latest_changes
from starkeep.operators.dimension import START
from starkeep.operators.ordering import KeyedSequences
from starkeep.operators.skew import build_pushdown_filter, spread_join
from starkeep.plans.change_logs import product_states
from starkeep.plans.model import PRODUCTS
from starkeep.plans.snapshots import replay_snapshots
from starkeep.plans.warehouse import Warehouse
from starkeep.streaming.batches import MicroBatchOptions, start_micro_batches


def start_customer_sync(
    snapshots: DataFrame, warehouse: Warehouse, **options: Unpack[MicroBatchOptions]
) -> StreamingQuery:
    """Sync `dim_customers` from full snapshots whose rows may arrive out of order across batches.

    Rows are stored in `snapshot_archive`. Each batch replays all snapshots from its earliest date
    onward, so customers expired by a partial snapshot are reopened when the remaining rows arrive.
    """
    output_tables = ["snapshot_archive"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        archive_table = warehouse.table("snapshot_archive")
        archive_table.append(batch_df, label)
        min_date_key = batch_df.agg(date_key(F.min("snapshot_date"))).collect()[0][0]
        if (
            min_date_key is not None
            and warehouse.table("dim_customers").state().label != label
        ):
            replay_snapshots(archive_table.read(), warehouse, min_date_key, label)

    return start_micro_batches(
        snapshots,
        warehouse,
        "customer-sync",
        process_batch,
        growing=output_tables,
        **options,
    )


def start_product_history(
    changes: DataFrame,
    categories_df: DataFrame,
    warehouse: Warehouse,
    **options: Unpack[MicroBatchOptions],
) -> StreamingQuery:
    """Maintain `product_history` from a change log, with at most one version per product per day.

    `product_days` stores each day's final state even if it is a no-op, because a late-arriving
    record could turn it into a change. Each batch rebuilds and writes history only for the products
    it contains. A version whose start date is unchanged keeps its surrogate key.
    """
    output_tables = ["product_days", "product_history"]
    product_day_key = [*PRODUCTS.ids, START]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_table, history_table = map(warehouse.table, output_tables)
        new_states_df = get_latest_changes(
            product_states(batch_df, categories_df), product_day_key
        )
        affected_ids_df = (
            daily_table.append(new_states_df, label).select("product_id").distinct()
        )
        if history_table.state().label == label:
            return
        last_key = warehouse.retire_keys("product_history", PRODUCTS.key)
        batch_filter = build_pushdown_filter(batch_df, "product_id")
        history_df, daily_df = (
            spread_join(
                table.read().filter(batch_filter),
                affected_ids_df,
                PRODUCTS.ids,
                "left_semi",
            )
            for table in (history_table, daily_table)
        )
        states_df = get_latest_changes(daily_df, product_day_key)
        replay_result = replay.apply_states(
            history_df.limit(0),
            states_df,
            PRODUCTS,
            KeyedSequences(PRODUCTS.ids, [START]),
            last_key,
            history_df,
        )
        history_table.change(
            history_df, replay_result.dimension, [*PRODUCTS.ids, PRODUCTS.key], label
        )

    return start_micro_batches(
        changes,
        warehouse,
        "product-history",
        process_batch,
        growing=output_tables,
        **options,
    )
