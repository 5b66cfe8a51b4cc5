"""Test three successive monthly loads of an order database derived from the TPC-H-style tables.

The source is modified deterministically between loads, so the change counts are known in advance.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starkeep import Load, Policy, run_load
from starkeep.operators.actions import ActionCounts
from tests.support import get_data_folder

LOAD_DATES = (20020101, 20020201, 20020301)

# For each load, the dimension members (by key modulo 20) that are absent, renamed, or have a null name.
ABSENT_IDS_PER_LOAD = ([1], [4, 5], [4, 6])
RENAMED_IDS_PER_LOAD = ([], [2, 3, 6], [2])
NULL_NAME_IDS_PER_LOAD = ([], [7], [7])


@pytest.fixture(scope="module")
def extracts(spark):
    def read_table(name):
        return spark.read.parquet(f"{get_data_folder('sf0.001')}/{name}.parquet")

    def format_customer_id(key_col):
        return F.lpad(F.col(key_col).cast("string"), 5, "0").alias("customer_id")

    def apply_dimension_changes(df, key_col, name_col, load_index):
        bucket = F.col(key_col) % 20
        name_expr = F.when(
            bucket.isin(RENAMED_IDS_PER_LOAD[load_index]),
            F.concat(name_col, F.lit(" v2")),
        )
        name_expr = name_expr.when(
            ~bucket.isin(NULL_NAME_IDS_PER_LOAD[load_index]), F.col(name_col)
        )
        return df.filter(~bucket.isin(ABSENT_IDS_PER_LOAD[load_index])).withColumn(
            name_col, name_expr
        )

    parts_df = read_table("part").withColumn("category_id", F.crc32("p_type"))
    lines_df = (
        read_table("lineitem")
        .join(parts_df, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(
            "l_orderkey", "l_partkey", F.col("p_retailprice").cast("decimal(19,4)")
        )
        .agg(F.sum("l_quantity").cast("int"))
        .toDF("order_id", "product_id", "unit_price", "quantity")
    )
    bucket = F.col("order_id") % 20
    price = F.col("unit_price")
    modified_lines_df = lines_df.filter(bucket != 4).withColumns(
        {
            "quantity": F.col("quantity") + (bucket == 2).cast("int"),
            "unit_price": F.when(bucket == 3, price + 1).when(bucket != 7, price),
        }
    )
    orders_df = read_table("orders").select(
        "o_orderkey", format_customer_id("o_custkey"), "o_orderdate"
    )
    return [
        {
            "src_categories": parts_df.selectExpr(
                "category_id", "p_type AS category_name"
            ).distinct(),
            "src_products": apply_dimension_changes(
                parts_df, "p_partkey", "p_name", load_index
            ).selectExpr(
                "p_partkey AS product_id", "p_name AS product_name", "category_id"
            ),
            "src_customers": apply_dimension_changes(
                read_table("customer"), "c_custkey", "c_name", load_index
            )
            .select(
                format_customer_id("c_custkey"),
                "c_name",
                F.lit("City"),
                F.lit("Country"),
            )
            .toDF("customer_id", "company_name", "city", "country"),
            "src_orders": orders_df.toDF("order_id", "customer_id", "order_date"),
            "src_order_details": (
                modified_lines_df if load_index else lines_df.filter(bucket != 1)
            ),
        }
        for load_index in range(3)
    ]


def test_each_load_produces_expected_change_counts(warehouse, extracts):
    first_counts, second_counts, third_counts = (
        {
            name: step.counts
            for name, step in run_load(source, warehouse, Load(load_date)).steps.items()
        }
        for source, load_date in zip(extracts, LOAD_DATES, strict=True)
    )
    assert [counts.inserted for counts in first_counts.values()] == [
        190,
        142,
        3652,
        3975,
    ]
    assert second_counts["dim_products"] == ActionCounts(10, 40, 20, 130)
    assert second_counts["dim_customers"] == ActionCounts(8, 32, 16, 94)
    assert second_counts["fact_orders"] == ActionCounts(1774, 234, 2216, 1525)
    assert third_counts["dim_products"] == ActionCounts(10, 10, 10, 160)
    assert third_counts["dim_customers"] == ActionCounts(8, 8, 8, 118)
    assert (warehouse["dim_products"].count(), warehouse["dim_customers"].count()) == (
        260,
        198,
    )


@pytest.mark.parametrize(("restamp", "closed_last"), [(False, 20), (True, 50)])
def test_restamp_history_overwrites_end_dates_in_third_load(
    warehouse, extracts, restamp, closed_last
):
    for source, load_date in zip(extracts, LOAD_DATES, strict=True):
        load = Load(load_date, products=Policy(restamp_history=restamp))
        run_load(source, warehouse, load, ["dim_products"]).require("dim_products")
    assert (
        warehouse["dim_products"].filter(F.col("end_date") == LOAD_DATES[2]).count()
        == closed_last
    )
