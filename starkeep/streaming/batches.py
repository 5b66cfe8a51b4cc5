"""Shared streaming utilities: exactly-once micro-batch processing and deduplication."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.plans.upkeep import compact_table
from starkeep.plans.warehouse import Warehouse
from starkeep.session import temporary_settings
from starkeep.sources.scratch import materialize, scratch_scope

# State is never evicted, so store it on disk, not on the heap. Session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_STREAM_START_LOCK = threading.Lock()


class MicroBatchOptions(TypedDict, total=False):
    """Options that every streaming job forwards to `start_micro_batches`."""

    interval: str | None
    before_batch: Callable[[], None] | None
    compact_every: int | None


def start_micro_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    before_batch: Callable[[], None] | None = None,
    compact_every: int | None = None,
    growing: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, label)` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same rows and label. For exactly-once
    processing, the handler must commit each table with the label and skip tables that have it.

    Without an `interval`, the query processes all available data and terminates. `before_batch`,
    usually `Source.check_streams`, can fail the query before a batch updates its state or any table.

    `growing` lists the tables that gain a folder with each batch; no other job may write to them
    concurrently. If `compact_every` is set, they are compacted every `compact_every` batches.
    """
    if compact_every is not None and compact_every < 1:
        raise ValueError("compact_every must be a positive number of batches")
    spark = warehouse.spark

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if before_batch:
            before_batch()
        # Materialize the batch so it can be reread without accessing the state store again.
        with scratch_scope(spark):
            process_batch(materialize(batch_df, name, spark), f"{name}-{batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            for table_name in growing:
                compact_table(warehouse, table_name)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
    )
    # A query copies the session's settings when it starts.
    with _STREAM_START_LOCK:
        defaults = {
            key: value
            for key, value in STATE_STORE_CONFIG.items()
            if not spark.conf.get(key, None)
        }
        with temporary_settings(spark, defaults):
            return writer.start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send every duplicate of a row to the same task, whereas this aggregation
    combines them before the shuffle. Batches are identified by their timestamp, which Spark
    preserves across restarts.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
