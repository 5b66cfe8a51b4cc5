"""Test that the jobs' physical plans scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from starkeep import Load, Source
from starkeep.operators import scd, similarity, skew
from starkeep.plans import extracts, fact_layout, facts
from starkeep.plans.model import CUSTOMERS, DEFAULT_CALENDAR
from starkeep.queries import catalog
from starkeep.queries.trial import create_scratch_environment
from starkeep.session import temporary_settings
from starkeep.sources import order_files
from tests.support import UNCOALESCED_SHUFFLE_CONFIG, get_data_folder, get_physical_plan

QUERIES = catalog.queries()
FORBIDDEN_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow|SinglePartition"
)


@pytest.fixture
def folder(spark):
    with temporary_settings(spark, UNCOALESCED_SHUFFLE_CONFIG):
        yield get_data_folder("sf0.001")


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        written_dfs.append(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return written_dfs


@pytest.mark.parametrize(
    "name",
    [
        "sync_warehouse",
        "keep_fact_history",
        "order_by_key",
        "lookup_keys_at_order_date",
        "collapse_repeated_versions",
        "replay_customer_snapshots",
        "apply_product_changes",
        "daily_revenue_series",
        "month_end_customer_counts",
        "estimate_snapshot_churn",
        "approx_similar_customers",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, folder, name, written
):
    for df in [QUERIES[name](spark, folder), *written]:
        assert not FORBIDDEN_PLAN_PATTERN.search(get_physical_plan(df))


def test_rows_per_signature_are_limited_before_shuffle(spark, folder, written):
    QUERIES["approx_similar_customers"](spark, folder)
    assert any(
        f"{similarity.CROWDED + 1}, Partial" in get_physical_plan(df) for df in written
    )


def test_dimension_comparison_uses_one_shuffle(spark, folder):
    source = Source(spark, folder)
    diff_df = scd.compare_snapshot(
        source["dim_customers"], extracts.customers(source), CUSTOMERS
    )
    assert len(re.findall(r"\) Exchange", get_physical_plan(diff_df))) == 1


def test_order_lines_join_stored_facts_without_extra_shuffle(spark, folder):
    plan = get_physical_plan(QUERIES["merge_classify"](spark, folder))
    exchanges = re.findall(r"hashpartitioning\(.*", plan)
    assert not any("order_date_key" in exchange for exchange in exchanges)
    # One shuffle each for the stored facts, the order lines and the orders.
    assert (
        sum(
            "(order_id#" in exchange or "_order_id#" in exchange
            for exchange in exchanges
        )
        == 3
    )


def test_merge_samples_each_join_key_once(spark, folder, monkeypatch):
    sampled_keys = []
    original_hot_keys = skew.hot_keys

    def spy_hot_keys(df, keys):
        sampled_keys.extend(keys)
        return original_hot_keys(df, keys)

    for module in (skew, facts):
        monkeypatch.setattr(module, "hot_keys", spy_hot_keys)
    facts.classify_facts(*create_scratch_environment(spark, folder), Load())
    assert sorted(sampled_keys) == ["customer_id", "order_id", "product_id"]


def test_merge_partitions_by_full_key_when_order_id_is_skewed(spark, folder):
    source, warehouse = create_scratch_environment(spark, folder)
    skewed_df = spark.range(20_000).selectExpr("10300L", "id", "decimal(1)", "1")
    source = source.with_tables(
        src_order_details=source["src_order_details"].union(skewed_df)
    )
    plan = get_physical_plan(facts.classify_facts(source, warehouse, Load()))
    assert re.search(r"hashpartitioning\(order_id.*order_date_key", plan)
    assert not re.search(r"hashpartitioning\(order_id#\d+L, \d+\)", plan)


def test_stored_calendar_does_not_inflate_orders_size_estimate(spark):
    source, warehouse = create_scratch_environment(spark, get_data_folder("sf0.001"))
    warehouse.table("dim_dates").replace(DEFAULT_CALENDAR.table(spark))
    assert skew.is_small(
        extracts.dated_orders(source["src_orders"], warehouse.calendar())
    )


def test_fact_lookup_for_few_lines_pushes_down_order_id_filter(spark, folder):
    source, warehouse = create_scratch_environment(spark, folder)
    lines = source["src_order_details"].orderBy(F.desc("order_id")).limit(1)
    assert "EqualTo(order_id," in get_physical_plan(
        fact_layout.get_facts_for_lines(warehouse, lines)
    )


def test_lookups_use_predicate_pushdown_and_column_pruning(spark, folder):
    plan = get_physical_plan(QUERIES["extract_fact_orders"](spark, folder))
    assert plan.count("EqualTo(is_current,1)") == 2
    assert "GreaterThanOrEqual(order_date,1990-01-01T00:00)" in plan
    assert "product_name" not in plan and "customer_name" not in plan


@pytest.mark.parametrize("name", ["extract_fact_orders", "revenue_calendar_rollup"])
def test_dimensions_above_threshold_are_not_broadcast(spark, folder, name):
    assert "Broadcast" not in get_physical_plan(QUERIES[name](spark, folder))


def test_top_products_limit_is_applied_before_shuffle(spark, folder):
    plan = get_physical_plan(QUERIES["top_products_per_quarter"](spark, folder))
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_filtering_parsed_lines_splits_each_line_once(spark, folder):
    parsed_df = order_files.parse_lines(Source(spark, folder)["order_exports"])
    assert get_physical_plan(order_files.accepted(parsed_df)).count("split(") == 1
