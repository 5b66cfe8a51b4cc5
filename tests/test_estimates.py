"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starkeep.operators.profile import find_frequent_values
from starkeep.plans import estimates as plans
from starkeep.queries import estimates, sql_parts
from tests.support import assert_rows, get_data_folder, connect_duckdb, table


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_folder):
    return (
        awkward_folder if request.param == "awkward" else get_data_folder(request.param)
    )


def fetch_rows(folder, sql):
    with connect_duckdb(folder) as db:
        return db.sql(sql).fetchall()


def test_approx_distinct_buyers_is_within_tolerance(spark, folder):
    facts = fetch_rows(
        folder,
        f"""
        SELECT product_category_id, month_key, year_key, customer_id
        FROM fact_orders JOIN ({sql_parts.calendar()}) ON date_key = order_date_key
        JOIN dim_products USING (product_key) JOIN dim_customers USING (customer_key)""",
    )
    buyers = defaultdict(list)
    for category, month, year, customer in facts:
        for period in (("month", month), ("year", year), ("all", 0)):
            buyers[category, *period].append(customer)

    rows = estimates.approx_distinct_buyers(spark, folder).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        (*key, len(b)) for key, b in buyers.items()
    )
    for row in rows:
        exact_count = len(set(buyers[row[:3]]))
        assert abs(row.buyers - exact_count) <= max(0.05 * exact_count, 2)


def test_estimates_distinct_buyers_at_high_cardinality(spark):
    facts_df = spark.range(200_000).select(
        F.col("id").alias("customer_key"),
        F.lit(1).cast("long").alias("product_key"),
        (19980101 + F.col("id") % 2 * 100).cast("int").alias("order_date_key"),
    )
    # Each customer has two versions: one with a January order and one with a February order.
    customers_df = facts_df.select(
        "customer_key", F.expr("string(customer_key div 2) AS customer_id")
    )
    products_df = table(
        spark, "product_key long, product_category_id long", [(1, None)]
    )
    tables = {
        "fact_orders": facts_df,
        "dim_customers": customers_df,
        "dim_products": products_df,
    }
    buyer_counts = [
        row.buyers for row in plans.estimate_distinct_buyers(tables).collect()
    ]
    assert buyer_counts == pytest.approx([100_000] * 4, rel=0.05)


def test_change_delay_percentiles_are_within_tolerance(spark, folder):
    delays = defaultdict(list)
    for feed in ("order_detail_changes", "product_changes"):
        changes = fetch_rows(
            folder, f"SELECT DISTINCT change_id, changed_at, arrived_at FROM {feed}"
        )
        for _, changed_at, arrived_at in changes:
            delays[feed, changed_at.date()].append(
                (arrived_at - changed_at).total_seconds()
            )

    rows = estimates.approx_change_delay(spark, folder).collect()
    expected_keys = [
        (*key, percentile) for key in delays for percentile in (50, 95, 99)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    for feed, day, percentile, change_count, estimate in rows:
        sorted_delays = sorted(delays[feed, day])
        min_rank = max(math.floor(change_count * (percentile - 0.5) / 100), 1)
        max_rank = min(
            math.ceil(change_count * (percentile + 0.5) / 100) + 1, change_count
        )
        assert change_count == len(sorted_delays)
        assert (
            sorted_delays[min_rank - 1] - 1e-6
            <= estimate
            <= sorted_delays[max_rank - 1] + 1e-6
        )


def test_approx_hot_keys_matches_exact_counts(spark, folder):
    expected = []
    for column, query in [
        ("product_id", "SELECT product_id::VARCHAR FROM src_order_details"),
        ("customer_id", "SELECT rpad(customer_id, 5, ' ') FROM src_orders"),
    ]:
        counts = Counter(
            value for (value,) in fetch_rows(folder, query) if value is not None
        )
        expected += [
            (column, *item)
            for item in counts.items()
            if item[1] * 100 >= counts.total()
        ]
    assert_rows(estimates.approx_hot_keys(spark, folder), expected)


def test_finds_frequent_values_at_threshold_regardless_of_partitioning(spark):
    id_ = F.col("id")
    value = (
        F.when(id_ < 1000, -1)
        .when(id_ % 99 == 1, -2)
        .when(id_ > 99_500, -3)
        .otherwise(id_)
    )
    df = spark.range(100_000, numPartitions=7).select(value.alias("value"))
    assert_rows(find_frequent_values(df, "value", 0.01), [(-1, 1000), (-2, 1000)])


def test_snapshot_churn_is_within_tolerance(spark, folder):
    snapshots = defaultdict(set)
    for *row, day in fetch_rows(
        folder, sql_parts.customers("customer_snapshots", "snapshot_date")
    ):
        snapshots[day].update([tuple(row)] if row[0] is not None else [])

    rows = estimates.estimate_snapshot_churn(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(snapshots), 2))
    for earlier, later, added, removed in rows:
        tolerance = 0.02 * len(snapshots[earlier] | snapshots[later])
        assert abs(added - len(snapshots[later] - snapshots[earlier])) <= tolerance
        assert abs(removed - len(snapshots[earlier] - snapshots[later])) <= tolerance


def test_estimates_churn_when_snapshots_exceed_sketch_size(spark):
    def build_snapshot(day, start, end):
        return spark.range(start, end).select(
            F.lit(dt.date(1999, 12, day)).alias("snapshot_date"),
            *(F.lit("x").alias(name) for name in ("customer_id", "city", "country")),
            F.col("id").cast("string").alias("company_name"),
        )

    snapshots_df = build_snapshot(1, 0, 400_000).union(
        build_snapshot(2, 100_000, 600_000)
    )
    (churn,) = plans.snapshot_churn(snapshots_df).collect()
    assert (churn.rows_added, churn.rows_removed) == pytest.approx(
        (200_000, 100_000), abs=12_000
    )
