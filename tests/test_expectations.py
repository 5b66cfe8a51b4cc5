"""Test that the models beat a constant baseline on held-out data, without data leakage."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from starkeep import Source
from starkeep.plans.expectations import flag_price_errors, forecast_daily_orders
from starkeep.queries.estimates import NEW_MONTH
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    connect_duckdb,
    rows_of,
    table,
)

CUTOFF_DATE = NEW_MONTH.first

DATED_LINES_SQL = """
SELECT DISTINCT l.*, order_date FROM src_order_details l JOIN src_orders USING (order_id)
WHERE product_id IS NOT NULL AND unit_price > 0"""
NEW_LINES_SQL = f"SELECT * EXCLUDE (order_date) FROM ({DATED_LINES_SQL}) WHERE order_date >= '1999-11-01'"


@pytest.fixture(scope="module")
def orders(spark):
    return Source(spark, get_data_folder("sf0.1"))["src_orders"]


def mean_absolute_error(forecast):
    return statistics.mean(
        abs(row.expected_orders - row.actual_orders) for row in forecast
    )


def test_forecast_beats_prior_year_mean(orders):
    forecast = forecast_daily_orders(orders, NEW_MONTH).collect()
    counts = dict(orders.groupBy(F.to_date("order_date")).count().collect())
    days = [CUTOFF_DATE + dt.timedelta(offset) for offset in range(30)]
    assert sorted(row[:2] for row in forecast) == [
        (day, counts.get(day, 0)) for day in days
    ]
    mean = statistics.mean(
        counts.get(CUTOFF_DATE - dt.timedelta(offset + 1), 0) for offset in range(365)
    )
    assert (
        mean_absolute_error(forecast)
        < statistics.mean(abs(mean - counts[day]) for day in days) / 2
    )


def test_forecast_uses_only_orders_before_cutoff(orders):
    history_df = orders.filter(F.to_date("order_date") < CUTOFF_DATE)
    with_future_df, without_future_df = (
        forecast_daily_orders(df, NEW_MONTH).drop("actual_orders")
        for df in (orders, history_df)
    )
    assert rows_of(with_future_df) == rows_of(without_future_df)


def test_oldest_year_affects_forecast(orders):
    recent_only_df = forecast_daily_orders(
        orders.filter("year(order_date) <> 1995"), NEW_MONTH
    )
    assert rows_of(forecast_daily_orders(orders, NEW_MONTH)) != rows_of(recent_only_df)


def test_forecast_is_robust_to_single_day_spike(spark, orders):
    spike_df = spark.range(50_000).select(
        "id", F.lit("x"), F.lit("1998-03-03").cast("timestamp_ntz")
    )
    baseline_mae, spike_mae = (
        mean_absolute_error(forecast_daily_orders(df, NEW_MONTH).collect())
        for df in (orders, orders.union(spike_df))
    )
    assert spike_mae < baseline_mae * 1.1


@pytest.mark.parametrize("known_days", [0, 1, 20, 100])
def test_forecast_matches_daily_volume_of_short_history(spark, known_days):
    midnight = dt.datetime.combine(CUTOFF_DATE, dt.time())
    rows = [
        (0, None, midnight - dt.timedelta(offset + 1)) for offset in range(known_days)
    ] * 4
    orders_df = table(spark, "src_orders", [*rows, (0, None, None)])
    forecast_df = forecast_daily_orders(orders_df, NEW_MONTH)
    daily_volume = 4 if known_days else 0
    assert [row.expected_orders for row in forecast_df.collect()] == pytest.approx(
        [daily_volume] * 30
    )


def test_expected_prices_beat_global_median(spark):
    folder = get_data_folder("sf0.01")
    flagged_df = flag_price_errors(Source(spark, folder), CUTOFF_DATE)
    assert_matches_sql(
        flagged_df.drop("expected_price", "suspect"), NEW_LINES_SQL, folder
    )
    with connect_duckdb(folder) as db:
        history_sql = f"FROM ({DATED_LINES_SQL}) WHERE order_date < '1999-11-01'"
        ((median,),) = db.sql(
            f"SELECT median(unit_price::DOUBLE) {history_sql}"
        ).fetchall()
    price_pairs = [
        (float(row.unit_price), row.expected_price) for row in flagged_df.collect()
    ]
    error = statistics.median(
        abs(expected - price) / price for price, expected in price_pairs
    )
    assert (
        error
        < statistics.median(abs(median - price) / price for price, _ in price_pairs)
        / 10
    )


def test_edge_case_lines_get_positive_expected_price_and_correct_flag(
    spark, awkward_folder
):
    flagged_df = flag_price_errors(Source(spark, awkward_folder), CUTOFF_DATE)
    assert_matches_sql(
        flagged_df.drop("expected_price", "suspect"), NEW_LINES_SQL, awkward_folder
    )
    for row in flagged_df.collect():
        assert 0 < row.expected_price < math.inf
        is_plausible = (
            row.expected_price / 10 <= row.unit_price <= row.expected_price * 10
        )
        assert row.suspect != is_plausible


def test_expected_prices_adjust_for_inflation_and_fall_back_to_category(spark):
    dates = {
        1: dt.datetime(1998, 5, 1),
        2: dt.datetime(1999, 5, 1),
        3: dt.datetime(1999, 11, 1),
    }
    order_lines = [
        *[(1, 1, 10, 1), (2, 1, 20, 1), (2, 1, 20, 2), (2, 1, 2000, 3)],
        *[(1, 2, 100, 1), (2, 3, 50, 1)],
        *[(3, 1, 2000, 1), (3, 2, 210, 1), (3, 4, 2, 1), (3, 5, 50, 1)],
    ]
    source = {
        "src_orders": table(
            spark, "src_orders", [(id_, None, date) for id_, date in dates.items()]
        ),
        "src_order_details": table(spark, "src_order_details", order_lines),
        "src_products": table(spark, "src_products", [(2, None, 7), (4, None, 7)]),
    }
    rows_by_product = {
        row.product_id: row for row in flag_price_errors(source, CUTOFF_DATE).collect()
    }
    expected_prices = {id_: row.expected_price for id_, row in rows_by_product.items()}
    assert expected_prices == pytest.approx({1: 20, 2: 200, 4: 200, 5: 50}, rel=0.01)
    assert {id_ for id_, row in rows_by_product.items() if row.suspect} == {1, 4}
