"""Test that joins, row numbering and lag/lead stay correct and balanced under data skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkeep.operators.ordering import KeyedSequences, latest_per_key, numbered
from starkeep.operators.skew import hot_keys, narrowed, spread_join
from starkeep.session import temporary_settings
from tests.support import (
    UNCOALESCED_SHUFFLE_CONFIG,
    assert_rows,
    get_physical_plan,
    rows_of,
    table,
)

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def shuffled(spark):
    with temporary_settings(spark, UNCOALESCED_SHUFFLE_CONFIG):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    id_ = F.col("id")
    key = F.when(id_ % 3 == 0, 7).when(id_ % 6 != 1, id_ % 1000)
    return spark.range(ROW_COUNT, numPartitions=16).select("id", key.alias("key"))


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_returns_only_frequent_keys(spark, skewed):
    frequent_df = table(spark, "key long", [(7,), (None,)]).select(F.xxhash64("key"))
    assert hot_keys(skewed, ["key"]).keys() == {
        key_hash for (key_hash,) in frequent_df.collect()
    }
    assert hot_keys(skewed, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_salted_join_matches_regular_join(spark, skewed, how, key_type):
    rows = [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    lookup_df = table(spark, f"key {key_type}, name string", rows)
    joined = spread_join(skewed, lookup_df, ["key"], how)
    assert rows_of(joined) == rows_of(
        skewed.join(lookup_df, "key", how).select(*joined.columns)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["hot key", "identical copies"]
)
def test_hot_key_is_distributed_across_partitions(spark, skewed, columns):
    lookup_df = spark.range(1000).select(F.col("id").alias("key"))
    df = skewed.select(*columns)
    assert get_max_partition_size(df.join(lookup_df, "key")) > ROW_COUNT / 3
    assert get_max_partition_size(spread_join(df, lookup_df, ["key"])) < ROW_COUNT / 4


@pytest.mark.parametrize(
    ("size", "join"),
    [(100, "BroadcastHash"), (500, "ShuffledHash"), (5000, "SortMerge")],
)
def test_join_strategy_depends_on_table_size(spark, skewed, size, join):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert f"{join}Join" in get_physical_plan(
            spread_join(skewed, spark.range(size), ["id"])
        )


def test_large_table_is_prefiltered_only_for_small_key_sets(spark, skewed):
    keys_df = table(spark, "id long", [(3,), (3,), (None,)])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_rows(narrowed(skewed.select("key", "id"), keys_df), [(7, 3)])
        assert narrowed(skewed, skewed.select("id")) is skewed


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        spread_join(skewed, skewed, ["key"], "full")


def test_lag_and_lead_cross_range_boundaries_of_hot_key(skewed):
    sequences = KeyedSequences.of(skewed, ["key"], ["id"])
    assert len(sequences.hot) == 2
    # Sparse enough that most ranges are all null and must propagate the adjacent range's value.
    sparse_value = F.when(F.col("id").isin(3, 7, 59_997), F.col("id"))
    result_df = sequences.with_neighbours(
        skewed,
        before={"previous": F.col("id"), "rare_before": sparse_value},
        after={"next": F.col("id"), "rare_after": sparse_value},
    )
    asc_window = Window.partitionBy("key").orderBy("id")
    desc_window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = skewed.select(
        "*",
        F.lag("id").over(asc_window),
        F.max(sparse_value).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("id").over(asc_window),
        F.min(sparse_value).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert rows_of(result_df) == rows_of(expected_df)


@pytest.mark.parametrize("partitions", [1, 16])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(5000).repartition(partitions).select((-F.col("id")).alias("value"))
    expected = [
        (value, 2**40 + rank) for rank, value in enumerate(range(-4999, 1), start=1)
    ]
    assert_rows(numbered(df, ["value"], "number", after=2**40), expected)


def test_latest_per_key_preserves_nulls(spark):
    df = table(
        spark, "key int, at int, value string", [(1, 1, "a"), (1, 2, None), (2, 1, "b")]
    )
    assert_rows(latest_per_key(df, ["key"], ["at"]), [(1, 2, None), (2, 1, "b")])
