"""Tests for correctness, shuffles and partition sizes on tables above the broadcast threshold."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starkeep import Load, Source
from starkeep.operators import lookups, skew
from starkeep.plans import exports, fact_layout, facts
from starkeep.plans.load import run_load
from starkeep.plans.model import FACTS, PRODUCTS
from starkeep.queries import catalog
from starkeep.queries.trial import create_scratch_environment
from starkeep.session import temporary_settings
from tests.support import (
    UNCOALESCED_SHUFFLE_CONFIG,
    as_if_huge,
    assert_matches_sql,
    get_physical_plan,
    rows_of,
    write_data_folder,
)

QUERIES = catalog.queries()


@pytest.fixture
def huge(spark, awkward_folder):
    with as_if_huge(spark):
        yield awkward_folder


@pytest.fixture
def sampled(monkeypatch):
    """Record the physical plan of each DataFrame sampled for hot keys."""
    plans, original_hot_keys = [], skew.hot_keys

    def hot_keys_spy(df, keys):
        plans.append(get_physical_plan(df))
        return original_hot_keys(df, keys)

    for module in (skew, facts):
        monkeypatch.setattr(module, "hot_keys", hot_keys_spy)
    return plans


@pytest.fixture
def sales(spark):
    """Yield sales with hot, rare, unmatched and null keys under an 8 KB broadcast threshold."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield spark.range(12_000).selectExpr(
            "id",
            "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS product_id",
            "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS shop",
        )


def run_and_verify_query(spark, name, folder):
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, catalog.expected_sql(QUERIES[name]), folder)
    return result_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_star_join_broadcasts_hot_keys_and_matches_plain_joins(spark, sales, how):
    products_df = spark.range(9000).selectExpr(
        "int(id % 8000) AS product_id", "id AS product_name"
    )
    shops_df = spark.range(9000).selectExpr("id AS shop", "string(id) AS shop_name")
    joined_df = skew.star_join(
        sales, {"product_id": products_df, "shop": shops_df}, how
    )
    expected_df = sales.join(products_df, "product_id", how).join(shops_df, "shop", how)
    assert rows_of(joined_df) == rows_of(
        expected_df.select(*sales.columns, "product_name", "shop_name")
    )
    assert re.search(
        "BroadcastHashJoin (Inner|LeftOuter)", get_physical_plan(joined_df)
    )


def test_facts_are_sampled_without_applying_pending_changes(spark, huge, sampled):
    source, warehouse = create_scratch_environment(spark, huge)
    order_lines_df = source["src_order_details"]
    is_even = F.col("order_id") % 2 == 0
    expected = rows_of(
        fact_layout.get_facts_for_lines(warehouse, order_lines_df).filter(~is_even)
    )
    removed_df = source["fact_orders"].filter(is_even)
    warehouse.table("fact_orders").change(removed_df, removed_df.limit(0), FACTS.keys)
    assert (
        expected
        and rows_of(fact_layout.get_facts_for_lines(warehouse, order_lines_df))
        == expected
    )
    assert sampled and not any("Join" in plan for plan in sampled)


def test_large_change_set_is_compacted_before_facts_are_validated_and_returned(
    spark, huge
):
    assert "LeftAnti" not in get_physical_plan(
        run_and_verify_query(spark, "load_facts_stored_calendar", huge)
    )


def test_full_rewrite_of_large_table_matches_incremental_merge(
    spark, awkward_folder, monkeypatch
):
    def run_merge():
        source, warehouse = create_scratch_environment(spark, awkward_folder)
        stored_df = source["fact_orders"]
        null_keys_df = stored_df.withColumn("product_key", F.lit(None).cast("long"))
        duplicates_df = stored_df.filter("order_id % 2 = 0")
        warehouse.table("fact_orders").append(duplicates_df.union(null_keys_df), "odd")
        changes_df = facts.sync_facts(source, warehouse, Load(19991201))
        conflicts_df = warehouse["quarantine/fact_orders"]
        result_dfs = changes_df, facts.facts_with_last_action(warehouse), conflicts_df
        return warehouse.table("fact_orders").state(), [*map(rows_of, result_dfs)]

    monkeypatch.setattr(facts, "PROBED_ONE_IN", 1)
    incremental_state, expected = run_merge()
    with as_if_huge(spark):
        rewritten_state, actual = run_merge()
    assert incremental_state.changes and not rewritten_state.changes
    assert actual == expected


def test_unchanged_large_table_is_not_rewritten(spark, huge, monkeypatch):
    monkeypatch.setattr(facts, "PROBED_ONE_IN", 1)
    source, warehouse = create_scratch_environment(spark, huge)
    facts.sync_facts(source, warehouse, Load())
    parts = warehouse.table("fact_orders").state().parts
    assert facts.sync_facts(source, warehouse, Load()).isEmpty()
    assert warehouse.table("fact_orders").state().parts == parts


def test_surrogate_key_lookup_broadcasts_hot_keys(spark, sales):
    dim_df = spark.range(9000).selectExpr(
        "id product_key", "id % 8000 product_id", "1 is_current"
    )
    result_df = lookups.lookup_key(sales, dim_df, PRODUCTS)
    expected_df = sales.join(lookups.current_keys(dim_df, PRODUCTS), "product_id")
    assert rows_of(result_df) == rows_of(
        expected_df.select(*sales.columns, "product_key")
    )
    assert "BroadcastHashJoin Inner" in get_physical_plan(result_df)


def test_merge_applies_pending_changes_only_once(spark, huge, sampled):
    source, warehouse = create_scratch_environment(spark, huge)
    removed_df = source["fact_orders"].filter("order_id % 2 = 0")
    warehouse.table("fact_orders").change(removed_df, removed_df.limit(0), FACTS.keys)
    facts.classify_facts(source, warehouse, Load())
    assert sampled and not any("Join" in plan for plan in sampled)


def get_shuffles_with_small_tasks(spark, name, folder):
    """Return (columns, partition count) for order_id shuffles at a 16 KB target partition size."""
    small_partition_config = {
        **UNCOALESCED_SHUFFLE_CONFIG,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with temporary_settings(spark, small_partition_config):
        plan = get_physical_plan(QUERIES[name](spark, folder))
    matches = re.findall(
        r"hashpartitioning\((order_id.*), (\d+)\), ", re.sub(r"#\d+L?", "", plan)
    )
    return {(columns, int(num_partitions)) for columns, num_partitions in matches}


@pytest.mark.parametrize(
    "name",
    [
        "merge_insert",
        "flag_price_errors",
        "merge_update",
        "merge_delete",
    ],
)
def test_order_id_shuffle_partition_count_scales_with_input_size(spark, tmp_path, name):
    tables = {
        "dim_products": [(1, 76, "Syrup", 2, "Sauces", 19950101, None, 1)],
        "dim_customers": [(1, "C0001", "Acme", None, None, 19950101, None, 1)],
        "fact_orders": [(order_id, 1, 19980101, 1, 10, 1) for order_id in range(5000)],
        "src_orders": [
            (order_id, "C0001", dt.datetime(1998, 1, 1)) for order_id in range(5000)
        ],
        "src_order_details": [(order_id, 76, 10, 1) for order_id in range(5000)],
    }
    folder = write_data_folder(tmp_path, tables)
    ((columns, num_partitions),) = get_shuffles_with_small_tasks(spark, name, folder)
    assert columns == "order_id"
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "name",
    [
        "load_caseless_customer_ids",
        "sync_warehouse",
        "query_warehouse_by_name",
    ],
)
def test_facts_are_read_without_anti_join_after_load_with_many_changes(
    spark, huge, monkeypatch, name
):
    monkeypatch.setattr(facts, "PROBED_ONE_IN", 1)
    assert "LeftAnti" not in get_physical_plan(run_and_verify_query(spark, name, huge))


def test_fact_history_samples_hot_keys_without_joins(spark, huge, sampled):
    run_and_verify_query(spark, "keep_fact_history", huge)
    assert sampled and not any("Join" in plan for plan in sampled)


@pytest.mark.parametrize(
    "name",
    [
        "load_empty_warehouse",
        "export_warehouse",
    ],
)
def test_fact_denormalization_broadcasts_hot_product_key(spark, tmp_path, name):
    order_lines = [
        (order_id, 76 if order_id % 2 else order_id) for order_id in range(5000)
    ]
    tables = {
        "src_categories": [(2, "Sauces")],
        "src_products": [(key, f"Syrup {key}", 2) for key in range(5000)],
        "src_customers": [("C0001", "Acme", None, None, None, None)],
        "src_orders": [
            (order_id, "C0001", dt.datetime(1998, 1, 1)) for order_id, _ in order_lines
        ],
        "src_order_details": [(*line, 10, 1) for line in order_lines],
        "dim_products": [
            (key, key, "Syrup", 2, None, 19950101, None, 1) for key in range(5000)
        ],
        "fact_orders": [
            (order_id, 1, 19980101, key, 10, 1) for order_id, key in order_lines
        ],
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        denormalized_df = run_and_verify_query(
            spark, name, write_data_folder(tmp_path, tables)
        )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(denormalized_df)


def get_broadcast_fraction(fact_df, dim_df, join_key):
    """Return the fraction of fact rows that a star join handles with a broadcast join."""
    _, broadcast_df = skew._select_hot_key_subset(fact_df, dim_df, join_key)
    assert skew.is_small(broadcast_df)
    return fact_df.join(broadcast_df, join_key, "left_semi").count() / fact_df.count()


def test_moderately_frequent_customer_keys_are_broadcast(spark):
    orders_df = spark.range(60_000).selectExpr("id % 2000 AS customer_id")
    customers_df = spark.range(50_000).selectExpr(
        "id AS customer_id", "id + 1 AS customer_key"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert get_broadcast_fraction(orders_df, customers_df, "customer_id") > 0.95


def test_wide_rows_for_hot_keys_are_broadcast_up_to_threshold(spark):
    orders_df = spark.range(400_000).selectExpr(
        "if(id < 200000, id % 50, id % 2000) AS customer_id"
    )
    long_name = F.concat(
        *(F.sha2((F.col("id") * 3 + i).cast("string"), 512) for i in range(3))
    )
    customers_df = spark.range(5000).select(
        F.col("id").alias("customer_id"), long_name.alias("name")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert get_broadcast_fraction(orders_df, customers_df, "customer_id") > 0.5


def get_compression_codecs(folder):
    footers = map(pq.read_metadata, Path(folder).rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_load_uses_zstd_compression_for_all_tables(spark, awkward_folder, warehouse):
    run_load(Source(spark, awkward_folder), warehouse.adopt(awkward_folder)).require(
        "fact_orders"
    )
    assert get_compression_codecs(warehouse.root) == {"ZSTD"}


def test_merge_bounds_partition_size_for_highly_compressible_facts(spark, tmp_path):
    fact_rows = [(i // 100, 1, 19980101, i % 100, 10, 1) for i in range(20_000)]
    folder = write_data_folder(tmp_path, {"fact_orders": fact_rows})
    ((_, num_partitions),) = get_shuffles_with_small_tasks(
        spark, "merge_update", folder
    )
    assert len(fact_rows) / num_partitions < 200


def test_sales_report_broadcasts_hot_keys(spark, tmp_path):
    keys = range(3000)
    order_lines = [(n, 7 if n % 3 else n, 76 if n % 2 else n) for n in range(4000)]
    tables = {
        "src_categories": [(2, "Sauces")],
        "src_products": [(key, "Syrup", 2) for key in keys],
        "src_customers": [
            (f"{key:05}", "Acme", None, None, None, "Peru") for key in keys
        ],
        "src_orders": [
            (n, f"{customer:05}", dt.datetime(1998, 1, 1))
            for n, customer, _ in order_lines
        ],
        "src_order_details": [(n, product, 10, 1) for n, _, product in order_lines],
        "dim_products": [
            (key, key, "Syrup", 2, f"K{key % 3}", 19950101, None, 1) for key in keys
        ],
        "dim_customers": [
            (key, f"{key // 2:05}", "Acme", None, None, 19950101, None, key % 2)
            for key in keys
        ],
        "fact_orders": [
            (n, customer, 19980101, product, 10, 1)
            for n, customer, product in order_lines
        ],
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        report_df = run_and_verify_query(
            spark, "query_warehouse_by_name", write_data_folder(tmp_path, tables)
        )
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(report_df)


def test_each_dimension_row_is_either_broadcast_or_shuffled(spark, sales, monkeypatch):
    dim_subsets = []
    original_spread_join = skew.spread_join

    def spread_join_spy(df, dim_df, *args, **kwargs):
        dim_subsets.append(dim_df)
        return original_spread_join(df, dim_df, *args, **kwargs)

    monkeypatch.setattr(skew, "spread_join", spread_join_spy)
    products_df = spark.range(9000).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    skew.star_join(sales, {"product_id": products_df}, "left")
    first_subset, second_subset = map(rows_of, dim_subsets)
    assert first_subset + second_subset == rows_of(products_df)


def test_star_join_shuffles_before_adding_broadcast_columns(spark, sales):
    shops_df = spark.range(10).selectExpr("id AS shop", "string(id) AS shop_name")
    products_df = spark.range(9000).selectExpr(
        "id AS product_id", "string(id) AS product_name"
    )
    joined_df = skew.star_join(
        sales, {"shop": shops_df, "product_id": products_df}, "left"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", get_physical_plan(joined_df))
    assert shuffle_inputs and not any(
        "shop_name" in columns for columns in shuffle_inputs
    )
    assert joined_df.columns == [*sales.columns, "shop_name", "product_name"]


def test_export_uses_zstd_compression(awkward_folder, warehouse, tmp_path):
    exports.export_tables(warehouse.adopt(awkward_folder), str(tmp_path / "export"))
    assert get_compression_codecs(tmp_path / "export") == {"ZSTD"}
