"""Data quality checks on the source and the warehouse, to run before or after a load."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key
from starkeep.functions.logic import any_of, first_matching_label, total
from starkeep.operators import history, integrity, profile
from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import END, START, Dimension, is_current
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import (
    CUSTOMER_ID_WIDTH,
    CUSTOMERS,
    DEFAULT_CALENDAR,
    DIMENSIONS,
    FACTS,
    LINE_COLUMNS,
    LINE_KEY,
    LINE_MEASURES,
    NAME_WIDTH,
    PRICE,
    PRODUCTS,
    QUANTITY,
    Tables,
    revenue,
)
from starkeep.plans.warehouse import Warehouse
from starkeep.sources.schemas import EXTRACT_SCHEMAS
from starkeep.sources.scratch import create_literal_df

logger = logging.getLogger(__name__)

# Maximum widths of the source columns that the warehouse truncates.
COLUMN_WIDTHS = {
    "src_categories": {"category_name": NAME_WIDTH},
    "src_products": {"product_name": NAME_WIDTH},
    "src_customers": {
        "customer_id": CUSTOMER_ID_WIDTH,
        "company_name": NAME_WIDTH,
        "city": NAME_WIDTH,
        "country": NAME_WIDTH,
    },
    "src_orders": {"customer_id": CUSTOMER_ID_WIDTH},
}


def check_foreign_keys(
    warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find facts with an orphaned date, customer or product key; return one row per violation.

    Writes the rows to `foreign_key_violations` and a pass/fail result per parent table to
    `foreign_key_report`. Falls back to `calendar` if `dim_dates` hasn't been written yet.
    """
    facts = warehouse["fact_orders"].select(*FACTS.keys)
    dim_dates = warehouse.table("dim_dates")
    dates = (
        dim_dates.read()
        if dim_dates.state().number
        else calendar.table(warehouse.spark)
    )
    flagged = integrity.flag_orphans(
        facts, dates, {"order_date_key": "date_key"}, "dim_dates"
    )
    for name, spec in DIMENSIONS.items():
        key_mapping = {spec.key: spec.key}
        flagged = integrity.flag_orphans(
            flagged, warehouse[name], key_mapping, name, facts
        )
    parents = ("dim_dates", *DIMENSIONS)
    missing_in = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in parents))
    )
    orphans = flagged.filter(any_of(map(F.col, parents)))
    violation_rows = orphans.select(
        *FACTS.keys, F.explode(missing_in).alias("missing_in")
    )
    violations = warehouse.table("foreign_key_violations").replace(violation_rows)

    counts = dict(violations.groupBy("missing_in").count().collect())
    results = [(name, counts.get(name, 0), name not in counts) for name in parents]
    for name, orphan_count in counts.items():
        logger.warning("%s facts refer to a key that %s lacks", orphan_count, name)
    report = create_literal_df(
        warehouse.spark, results, "parent string, orphans long, passed boolean"
    )
    warehouse.table("foreign_key_report").replace(report.coalesce(1))
    return violations


def dimension_history_problems(warehouse: Tables) -> DataFrame:
    """Find overlaps, gaps and inconsistent flags in both SCD Type 2 dimensions."""
    problems = {
        name: history.find_history_problems(warehouse[name], spec).toDF(
            "surrogate_key", "problem"
        )
        for name, spec in DIMENSIONS.items()
    }
    return _union_with_label(problems, "dimension")


def find_source_key_violations(source: Tables) -> DataFrame:
    """Find null, duplicate and conflicting keys in the source customers and order lines."""
    customers = extracts.customers(source)
    lines = source["src_order_details"]
    violations = {
        "src_customers": integrity.find_key_violations(
            customers, CUSTOMERS.ids, CUSTOMERS.attributes
        ),
        "src_order_details": integrity.find_key_violations(
            lines, LINE_KEY, LINE_MEASURES
        ),
    }
    return _union_with_label(violations, "source_table").select(
        "source_table", *CUSTOMERS.ids, *LINE_KEY, "problem", "row_count", "variants"
    )


def dropped_lines(
    source: Tables, warehouse: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the order lines dropped by the fact load's lookups, each with its first `reason`."""
    headers = source["src_orders"].select(
        "order_id", extracts.customer_id(), "order_date"
    )
    headers = _with_open_flag(headers, warehouse["dim_customers"], CUSTOMERS)
    order_reasons = {
        "no_date": F.isnull("order_date"),
        "outside_calendar": ~calendar.covers("order_date"),
        "unknown_customer": F.isnull("is_open"),
        "closed_customer": ~F.col("is_open"),
    }
    headers = headers.select(
        "order_id",
        F.lit(True).alias("found"),
        first_matching_label(order_reasons).alias("order_reason"),
    )
    lines = source["src_order_details"]
    joined = _with_open_flag(lines, warehouse["dim_products"], PRODUCTS)
    joined = spread_join(joined, headers, ["order_id"], "left", like=lines)
    reason = F.coalesce(
        F.when(F.isnull("found"), "no_order"),
        "order_reason",
        first_matching_label(
            {
                "unknown_product": F.isnull("is_open"),
                "closed_product": ~F.col("is_open"),
            }
        ),
    )
    return joined.select(*LINE_COLUMNS, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def truncated_values(source: Tables) -> DataFrame:
    """Find source values that lose text when truncated to the warehouse column widths."""
    findings = {
        name: profile.find_truncated_values(
            source[name], widths, row_id=source[name].columns[0]
        )
        for name, widths in COLUMN_WIDTHS.items()
    }
    return _union_with_label(findings, "source_table")


def profile_source(source: Tables) -> DataFrame:
    """Profile nulls, distinct values, skew and string lengths for every column of the extract."""
    profiles = {name: profile.profile_columns(source[name]) for name in EXTRACT_SCHEMAS}
    return _union_with_label(profiles, "source_table")


def reconcile_daily_totals(source: Tables, warehouse: Tables) -> DataFrame:
    """Compare daily row counts, quantity and revenue between the source and the fact table."""
    source_metrics = ["source_rows", "source_quantity", "source_revenue"]
    fact_metrics = ["fact_rows", "fact_quantity", "fact_revenue"]

    def aggregate_totals(
        df: DataFrame, group_col: str, price: str, quantity: str
    ) -> DataFrame:
        return df.groupBy(group_col).agg(
            F.count("*"), F.sum(quantity), F.sum(revenue(price, quantity))
        )

    lines = source["src_order_details"].distinct()
    order_dates = source["src_orders"].select(
        "order_id", date_key("order_date").alias("date_key")
    )
    source_totals = aggregate_totals(lines, "order_id", *LINE_MEASURES).toDF(
        "order_id", *source_metrics
    )
    fact_totals = aggregate_totals(
        warehouse["fact_orders"], "order_date_key", PRICE, QUANTITY
    )
    return (
        source_totals.join(order_dates.dropna(), "order_id")
        .unionByName(
            fact_totals.toDF("date_key", *fact_metrics), allowMissingColumns=True
        )
        .groupBy("date_key")
        .agg(*(total(name).alias(name) for name in (*source_metrics, *fact_metrics)))
        .withColumn("balanced", F.struct(*source_metrics) == F.struct(*fact_metrics))
    )


def compute_control_totals(warehouse: Tables, load_date: int) -> DataFrame:
    """Compute control totals for the four tables, including versions a load opened and closed."""
    row_count = F.count("*").alias("row_count")
    version_counts = (
        F.count_if(is_current()).alias("current_rows"),
        F.count_if(F.col(START) == load_date).alias("opened_rows"),
        F.count_if(F.col(END) == load_date).alias("closed_rows"),
    )
    quantity = total(QUANTITY).alias("total_quantity")
    totals = {
        name: warehouse[name].agg(row_count, *version_counts) for name in DIMENSIONS
    }
    totals["dim_dates"] = warehouse["dim_dates"].agg(row_count)
    totals["fact_orders"] = warehouse["fact_orders"].agg(row_count, quantity)
    return _union_with_label(totals, "object")


def _with_open_flag(df: DataFrame, dim: DataFrame, spec: Dimension) -> DataFrame:
    """Add `is_open`: whether the business key has a current version; null if it isn't in `dim`."""
    open_flags = dim.groupBy(*spec.ids).agg(F.bool_or(is_current()).alias("is_open"))
    return spread_join(df, open_flags, spec.ids, "left")


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, with each one's name in a leading `label_col`. Missing columns are null."""
    labeled = (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
