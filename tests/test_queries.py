"""Test each catalog query against its reference SQL on regular and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from starkeep.queries import catalog
from starkeep.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_if_huge,
    assert_matches_sql,
    get_data_folder,
    write_data_folder,
)

QUERIES = catalog.queries()

# This time zone skipped 1994-12-31, one of the edge-case order dates.
EXTREME_TIME_ZONE_CONFIG = {"spark.sql.session.timeZone": "Pacific/Kiritimati"}


def check(spark, query, folder):
    result_df = query(spark, folder)
    if sql := catalog.expected_sql(query):
        assert_matches_sql(result_df, sql, folder)
    else:
        result_df.collect()


def selected_queries(request):
    """Return the query names selected in this pytest session for the requested dataset."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    return [case["name"] for case in cases if case.get("checks") == request.param]


@pytest.fixture(
    scope="module", params=["sf0.01", "awkward", "awkward as if huge", "empty"]
)
def checks(request, spark, tmp_path_factory):
    """Run one dataset's query checks concurrently for speed and return the completed futures."""
    tmp_dir = tmp_path_factory.mktemp("data")
    config_context = nullcontext()
    match request.param:
        case "awkward":
            folder = write_data_folder(tmp_dir, generate_edge_case_tables(seed=1))
            config_context = temporary_settings(spark, EXTREME_TIME_ZONE_CONFIG)
        case "awkward as if huge":
            folder = write_data_folder(tmp_dir, generate_edge_case_tables(seed=2))
            config_context = as_if_huge(spark)
        case "empty":
            folder = write_data_folder(tmp_dir, {})
        case name:
            folder = get_data_folder(name)
    names = selected_queries(request)
    with config_context, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, spark, QUERIES[name], folder) for name in names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()


def test_sql_comparison_detects_mismatch(spark, awkward_folder):
    restamped_df = QUERIES["sync_dim_products"](spark, awkward_folder)
    keep_history_sql = catalog.expected_sql(QUERIES["sync_dim_products_keep_history"])
    with pytest.raises(AssertionError, match="surplus rows"):
        assert_matches_sql(restamped_df, keep_history_sql, awkward_folder)


@pytest.mark.parametrize("threshold_at_run_time", ["-1", "10m"])
def test_merge_classification_is_correct_when_aqe_replans_joins(
    spark, threshold_at_run_time
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": threshold_at_run_time,
    }
    with temporary_settings(spark, settings):
        check(spark, QUERIES["merge_classify"], get_data_folder("sf0.01"))


def test_history_is_sorted_by_row_position(spark, awkward_folder, any_size):
    history_df = QUERIES["order_by_key"](spark, awkward_folder)
    positions = [row.row_position for row in history_df.collect()]
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    "view", ["extract_products", "extract_customers", "extract_fact_orders"]
)
def test_extract_replaces_existing_temp_view(spark, awkward_folder, view):
    spark.range(1).createOrReplaceTempView(view)
    extract_df = QUERIES[view](spark, awkward_folder)
    assert spark.sql(f"SELECT * FROM {view}").schema == extract_df.schema
