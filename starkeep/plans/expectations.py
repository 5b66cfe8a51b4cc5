"""Order volume and price models for detecting anomalies in a load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.operators.calendar import Calendar
from starkeep.operators.skew import (
    repartition_by_key,
    hot_keys,
    is_small,
    spread_join,
    estimate_task_count,
)
from starkeep.plans.model import LINE_COLUMNS, Tables
from starkeep.sources.scratch import create_literal_df, materialize

# The volume model trains on all earlier days, with weights that decay at this half-life.
HALF_LIFE_DAYS = 270
# L2 penalty on every coefficient except the intercept, in days of sample weight. It prevents
# fitting spurious trends or seasonality to a short history.
RIDGE_PENALTY = 0.5
# Huber loss threshold that caps a day's influence. Poisson noise in sqrt(count) is about 0.5.
HUBER_DELTA = 1.0
FIT_ITERATIONS = 30

# Prices are discretized into integer bins on a log scale; each bin is 0.1% wide.
BINS_PER_LOG_UNIT = 1000


def forecast_daily_orders(orders: DataFrame, period: Calendar) -> DataFrame:
    """Return `actual_orders` and forecast `expected_orders` for each day of `period`.

    The model is a robust regression on trend, weekday and seasonality, fitted to earlier days.
    Its target is the square root of the daily count, which stabilizes the variance across volumes.
    Spark counts the orders, and only one count per day is collected to the driver.
    """
    order_date = F.col("order_date").cast("date")
    orders_to_date = orders.filter(order_date <= period.bounds()[1])
    counts = dict(
        orders_to_date.groupBy(F.datediff(order_date, period.bounds()[0]))
        .count()
        .collect()
    )
    forecast = _forecast_counts(counts, period)
    rows = [
        (offset, counts.get(offset, 0), forecast[offset])
        for offset in range(period.size)
    ]
    schema = "ahead int, actual_orders long, expected_orders double"
    order_day = F.date_add(period.bounds()[0], "ahead").alias("order_day")
    return (
        create_literal_df(orders.sparkSession, rows, schema)
        .select(order_day, "*")
        .drop("ahead")
    )


def flag_price_errors(source: Tables, since: dt.date, factor: int = 10) -> DataFrame:
    """Return priced order lines from `since` onward with an `expected_price` from earlier lines.

    A line is `suspect` if its price is off by more than a factor of `factor`. The expected price
    is the median of the product's inflation-adjusted historical prices. An unseen product falls
    back to its category median, then to the median of all products.
    """
    lines = source["src_order_details"].filter(
        F.isnotnull("product_id") & (F.col("unit_price") > 0)
    )
    is_new = F.col("order_date").cast("date") >= F.lit(since.isoformat()).cast("date")
    headers = source["src_orders"]
    earlier_orders = headers.filter(~is_new).select(
        "order_id", F.year("order_date").alias("year")
    )
    price_bin = (
        F.round(F.log("unit_price") * BINS_PER_LOG_UNIT).cast("int").alias("step")
    )
    by_order = not is_small(lines) and not hot_keys(lines, ["order_id"])
    num_partitions = estimate_task_count(lines) if by_order else None

    def maybe_repartition(df: DataFrame) -> DataFrame:
        # Deduplication holds a whole partition in memory, so the partition count must scale.
        return repartition_by_key(df, "order_id", num_partitions) if by_order else df

    def get_lines_for_orders(orders: DataFrame) -> DataFrame:
        distinct_orders = maybe_repartition(orders).distinct()
        return spread_join(
            maybe_repartition(lines), distinct_orders, ["order_id"], balanced=by_order
        ).distinct()

    training_lines = get_lines_for_orders(earlier_orders)
    bin_counts = materialize(
        training_lines.groupBy("product_id", "year", price_bin).count(), "prices"
    )
    product_bins, default_bin = _estimate_price_bins(bin_counts, source["src_products"])

    new_lines = get_lines_for_orders(headers.filter(is_new).select("order_id"))
    joined = spread_join(new_lines, product_bins, ["product_id"], "left", like=lines)
    expected = F.exp(F.coalesce("step", F.lit(default_bin)) / BINS_PER_LOG_UNIT)
    price = F.col("unit_price").cast("double")
    is_suspect = (price > expected * factor) | (price < expected / factor)
    return joined.select(
        *LINE_COLUMNS, expected.alias("expected_price"), is_suspect.alias("suspect")
    )


def _forecast_counts(counts: Mapping[int, int], period: Calendar) -> list[float]:
    """Forecast the count for each day of `period` from counts keyed by offset from its start."""
    days = np.arange(min([0, *counts]), 0)
    if not len(days):
        return [0.0] * period.size
    sqrt_counts = np.sqrt([counts.get(day, 0) for day in days.tolist()])
    features = _build_design_matrix(days)
    decay_weights = 0.5 ** (-days / HALF_LIFE_DAYS)
    ridge = np.diag([0.0] + [RIDGE_PENALTY] * (features.shape[1] - 1))
    residuals = np.zeros(len(days))
    for _ in range(FIT_ITERATIONS):
        weighted = features.T * (
            decay_weights * HUBER_DELTA / np.maximum(np.abs(residuals), HUBER_DELTA)
        )
        coefficients = np.linalg.solve(
            weighted @ features + ridge, weighted @ sqrt_counts
        )
        residuals = sqrt_counts - features @ coefficients
    # Correct the back-transformation bias: E[X^2] = E[X]^2 + Var(X).
    variance = np.average(
        np.minimum(residuals**2, HUBER_DELTA**2), weights=decay_weights
    )
    sqrt_forecast = np.maximum(
        _build_design_matrix(np.arange(period.size)) @ coefficients, 0
    )
    return np.round(sqrt_forecast**2 + variance, 3).tolist()


def _build_design_matrix(days: np.ndarray) -> np.ndarray:
    """Build the regression features for each day: intercept, weekday, trend and seasonality."""
    years = days / 365.25
    weekdays = [days % 7 == weekday for weekday in range(7)]
    fourier_terms = [
        fn(years * freq * 2 * np.pi) for freq in (1, 2) for fn in (np.sin, np.cos)
    ]
    # The differences between weekdays grow with the volume.
    weekday_trends = [weekday * years for weekday in weekdays]
    return np.column_stack(
        [np.ones(len(days)), *weekdays, years, *fourier_terms, *weekday_trends]
    )


def _estimate_price_bins(
    bin_counts: DataFrame, products: DataFrame
) -> tuple[DataFrame, int]:
    """Return the expected price bin (`step`) per product and the overall median bin.

    Only products with sales of their own or in their category are included.
    """
    inflation_by_year = _inflation_since(bin_counts)
    adjusted = bin_counts.join(F.broadcast(inflation_by_year), "year")
    adjusted = adjusted.withColumn("step", F.col("step") + F.col("inflation"))
    by_product = materialize(
        _weighted_median_bin(adjusted, ["product_id"]), "product-prices"
    )
    catalog = products.select("product_id", "category_id")
    equal_weighted = by_product.withColumn("count", F.lit(1))
    by_category = _weighted_median_bin_two_stage(
        equal_weighted.join(catalog, "product_id"), ["category_id"]
    )
    unsold = catalog.join(by_product, "product_id", "left_anti")
    unsold = spread_join(unsold, by_category, ["category_id"], like=catalog).drop(
        "category_id"
    )
    overall = _weighted_median_bin_two_stage(
        equal_weighted.withColumn("all", F.lit(0)), ["all"]
    ).collect()
    return by_product.unionByName(unsold), overall[0]["step"] if overall else 0


def _inflation_since(bin_counts: DataFrame) -> DataFrame:
    """Compute cumulative inflation, in price bins, from each `year` to the latest observed year.

    Annual inflation is the median increase in the modal price of the products that were also sold
    in the previous year.
    """
    # Break ties in favor of the higher price. All bin indexes are far smaller than 2**20.
    modal_bin = F.max_by("step", F.col("count") * 2**20 + F.col("step"))
    yearly_modes = bin_counts.groupBy("product_id", "year").agg(modal_bin.alias("step"))
    product_window = Window.partitionBy("product_id").orderBy("year")
    previous = F.lag(F.struct("year", "step")).over(product_window)
    is_consecutive = previous["year"].eqNullSafe(F.col("year") - 1)
    increases = yearly_modes.select(
        "year",
        F.when(is_consecutive, F.col("step") - previous["step"])
        .otherwise(0)
        .alias("step"),
        is_consecutive.cast("int").alias("count"),
    )
    inflation, rows = 0, []
    for year, increase in sorted(
        _weighted_median_bin_two_stage(increases, ["year"]).collect(), reverse=True
    ):
        rows.append((year, inflation))
        inflation += increase or 0
    return create_literal_df(bin_counts.sparkSession, rows, "year int, inflation int")


def _weighted_median_bin(bin_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact median price bin (`step`) per key, weighted by `count`.

    The aggregation buffer holds one counter per distinct bin. The money type spans about 44,000
    bins, so the buffer size is bounded regardless of the number of prices.
    """
    median = F.percentile("step", 0.5, F.col("count"))
    return bin_counts.groupBy(*keys).agg(F.round(median).cast("int").alias("step"))


def _weighted_median_bin_two_stage(
    bin_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate counts before `_weighted_median_bin`, for keys present in every partition."""
    return _weighted_median_bin(
        bin_counts.groupBy(*keys, "step").agg(F.sum("count").alias("count")), keys
    )
