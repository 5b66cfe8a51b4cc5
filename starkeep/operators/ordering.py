"""Global row numbering and lag/lead, without sorting a whole table or a hot key in one task.

Both range-partition and sort the rows, process each partition independently, and use one summary
row per partition to carry results across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.operators.skew import hot_keys
from starkeep.sources.scratch import checkpoint, materialize

_RANGE_ID = "_range"
_POSITION = "_position"


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add `output_col`: the 1-based row number in `order_by` order, offset by `after`.

    If the ordering has no ties, the numbers don't depend on the input's partitioning or row order.
    """
    return _assign_global_row_numbers(
        materialize(_range_partition(df, order_by), "numbered"), output_col, after
    )


def sort_with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add row numbers as in `numbered` and return the rows sorted, shuffling them only once."""
    return _assign_global_row_numbers(
        checkpoint(_range_partition(df, order_by)), output_col, 0
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest row by `order_by`. Unlike a window, it reduces hot keys map-side."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


@dataclass(frozen=True)
class KeyedSequences:
    """One ordered sequence of rows per key. `hot` holds the hashes of keys to range-partition."""

    keys: Sequence[str]
    order: Sequence[str]
    hot: Sequence[int] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> KeyedSequences:
        """Build the sequences for `df`, reusable for any derived DataFrame that keeps its keys."""
        return cls(keys, order_by, tuple(hot_keys(df, keys)))

    def with_neighbours(
        self,
        df: DataFrame,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns that hold an expression's nearest non-null value before or after each row."""
        before, after = before or {}, after or {}
        window_funcs = {**dict.fromkeys(before, "lag"), **dict.fromkeys(after, "lead")}
        df = df.withColumns({**before, **after})
        if not self.hot:
            return _apply_lag_lead(df, self.keys, self.order, window_funcs)
        is_hot = F.xxhash64(*self.keys).isin(*self.hot)
        non_hot = _apply_lag_lead(
            df.filter(~is_hot), self.keys, self.order, window_funcs
        )
        return non_hot.unionByName(
            self._shifted_in_ranges(df.filter(is_hot), window_funcs)
        )

    def _shifted_in_ranges(
        self, df: DataFrame, window_funcs: Mapping[str, str]
    ) -> DataFrame:
        partitioned = materialize(
            _range_partition(df, [*self.keys, *self.order]), "hot-sequences"
        )
        partitioned = partitioned.withColumn("_key", F.struct(*self.keys))
        group_cols = ["_key", _RANGE_ID]
        boundary_aggs = {"lag": F.max_by, "lead": F.min_by}
        boundary_values = partitioned.groupBy(*group_cols).agg(
            *(
                boundary_aggs[func](
                    name, F.when(F.isnotnull(name), F.col(_POSITION))
                ).alias(name)
                for name, func in window_funcs.items()
            )
        )
        # One row per range and hot key, so at most a few per shuffle partition.
        carryover = _apply_lag_lead(
            boundary_values, ["_key"], [_RANGE_ID], window_funcs
        )
        carryover = F.broadcast(
            carryover.select(*group_cols, F.struct(*window_funcs).alias("_carried"))
        )
        return (
            _apply_lag_lead(partitioned, group_cols, [_POSITION], window_funcs)
            .join(carryover, group_cols)
            .withColumns(
                {name: F.coalesce(name, f"_carried.{name}") for name in window_funcs}
            )
            .select(*df.columns)
        )


def _apply_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: F.expr(f"{func}(`{name}`) IGNORE NULLS").over(window)
            for name, func in window_funcs.items()
        }
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Spark resamples the range boundaries for every action, so callers must materialize the result.
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumns(
        {_RANGE_ID: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
    )


def _assign_global_row_numbers(
    partitioned: DataFrame, output_col: str, after: int
) -> DataFrame:
    range_stats = sorted(
        partitioned.groupBy(_RANGE_ID).agg(F.min(_POSITION), F.count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][_RANGE_ID] + 1 if range_stats else 1)
    for range_id, first_position, row_count in range_stats:
        offsets[range_id] = after + 1 - first_position
        after += row_count
    row_number = F.col(_POSITION) + F.get(F.lit(offsets), F.col(_RANGE_ID))
    return partitioned.withColumn(output_col, row_number).drop(_RANGE_ID, _POSITION)
