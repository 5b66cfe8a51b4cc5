"""Helpers to run Python in Spark tasks, materialize job steps, and sample training data."""

from __future__ import annotations

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.session import temporary_settings
from starkeep.sources.scratch import materialize

# Takes named tuples and yields plain tuples. Array columns are passed as NumPy arrays.
RowFunction = Callable[[Iterator[Any]], Iterable[tuple]]

OUTPUT_BATCH_BYTES = 2 << 20

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(rows: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step's output to shared storage, clean up its shuffle files, and read it back.

    Later steps then don't depend on executor-local data, and a job's peak disk usage is that of
    its largest step.
    """
    with temporary_settings(rows.sparkSession, _STEP_SPARK_CONF):
        return materialize(rows, step_name)


def bounded_sample(rows: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest 64-bit `sample_hash` values.

    Hashes well above the expected cutoff are filtered out first; otherwise every task would send
    `max_rows` rows.
    """
    fraction = (4 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(sample_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def map_rows(rows: DataFrame, function: RowFunction, schema: str) -> DataFrame:
    """Stream each partition's rows through `function`, in Arrow batches of bounded size."""
    output_schema = StructType.fromDDL(schema)
    input_cols = rows.columns
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_cls = namedtuple("Record", input_cols)
        records = (
            row
            for batch in batches
            for row in map(record_cls, *map(_arrow_to_list, batch.columns))
        )
        for chunk in chunk_by_size(
            function(records), _estimate_row_bytes, OUTPUT_BATCH_BYTES
        ):
            columns = map(pa.array, zip(*chunk), arrow_schema.types)
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_batches, output_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: RowFunction,
    schema: str,
) -> DataFrame:
    """Stream each group's rows, sorted by `order`, through `function`.

    Unlike `applyInPandas`, this doesn't load whole groups into memory and has negligible
    per-group overhead.
    """

    def process_groups(records: Iterator[Any]) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(*keys)):
            yield from function(group)

    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _arrow_to_list(column: pa.Array) -> list:
    if column.null_count and pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _estimate_row_bytes(row: tuple) -> int:
    return sum(map(sys.getsizeof, row))
