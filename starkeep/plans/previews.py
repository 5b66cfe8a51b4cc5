"""Dry runs that preview a load's dimension changes without writing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import first_matching_label, total
from starkeep.functions.text import caseless
from starkeep.operators import scd
from starkeep.operators.actions import ACTION, DELETE, INSERT, UPDATE
from starkeep.operators.dimension import current_rows, is_current
from starkeep.operators.integrity import CONFLICTING, deduplicate_by_key
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import CUSTOMERS, PRODUCTS, Tables, revenue


def product_change_set(source: Tables, warehouse: Tables) -> DataFrame:
    """Return each product that a sync would change, with its old and new values.

    `action` is 'insert', 'update', 'delete', or 'return' for an id that has only closed versions.
    """
    dim = warehouse["dim_products"]
    changes = scd.compare_snapshot(dim, extracts.products(source), PRODUCTS)
    current_version = F.max(
        F.when(is_current(), F.struct(PRODUCTS.key, *PRODUCTS.attributes))
    )
    existing_products = dim.groupBy("product_id").agg(
        current_version.alias("old"), F.lit(True).alias("known")
    )
    action = F.col(ACTION)

    def flatten_attributes(struct_name: str) -> list[Column]:
        attributes = PRODUCTS.attributes
        return [
            F.col(struct_name)[name].alias(name.replace("product", struct_name, 1))
            for name in attributes
        ]

    return (
        changes.filter(action.isin(INSERT, UPDATE, DELETE))
        .join(existing_products, "product_id", "left")
        .select(
            "product_id",
            F.when((action == INSERT) & F.col("known"), "return")
            .otherwise(action)
            .alias(ACTION),
            F.col("old.product_key").alias("old_product_key"),
            *flatten_attributes("old"),
            *flatten_attributes("new"),
        )
    )


def customer_column_changes(source: Tables, warehouse: Tables) -> DataFrame:
    """Return one row per current customer version and attribute that differs from the source.

    `kind` is 'filled', 'cleared', 'cosmetic' (only case or trailing spaces) or 'changed'.
    """
    deduplicated = deduplicate_by_key(
        extracts.customers(source), CUSTOMERS.ids, CUSTOMERS.attributes
    )
    source_customers = deduplicated.filter(~F.col(CONFLICTING))
    source_customers = source_customers.select(
        "customer_id", CUSTOMERS.values().alias("new")
    )
    matched = spread_join(
        current_rows(warehouse["dim_customers"]), source_customers, CUSTOMERS.ids
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_value"),
            F.col("new")[name].alias("new_value"),
        )
        for name in CUSTOMERS.attributes
    ]
    change_kinds = {
        "filled": F.isnull("old_value"),
        "cleared": F.isnull("new_value"),
        "cosmetic": caseless("old_value") == caseless("new_value"),
    }
    return (
        matched.select("customer_key", "customer_id", F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("old_value", "new_value"))
        .withColumn("kind", first_matching_label(change_kinds, otherwise="changed"))
    )


def product_change_impact(source: Tables, warehouse: Tables) -> DataFrame:
    """Total versions, facts and revenue affected by pending product changes, by cause and category."""
    source_products = extracts.with_product_attributes(
        source["src_products"], source["src_categories"], "left"
    ).select("product_id", PRODUCTS.values().alias("new"))

    def has_changed(name: str) -> Column:
        return ~F.equal_null(name, f"new.{name}")

    causes = {
        "product_gone": F.isnull("new"),
        "category_missing": F.isnull("new.product_category_id"),
        "category_moved": has_changed("product_category_id"),
        "category_renamed": has_changed("product_category_name"),
        "product_renamed": has_changed("product_name"),
    }
    versions = spread_join(
        current_rows(warehouse["dim_products"]), source_products, PRODUCTS.ids, "left"
    )
    affected = versions.withColumn("cause", first_matching_label(causes)).filter(
        F.isnotnull("cause")
    )
    sales = (
        warehouse["fact_orders"]
        .groupBy("product_key")
        .agg(F.count("*").alias("facts"), F.sum(revenue()).alias("revenue"))
    )
    return (
        affected.join(sales, "product_key", "left")
        .groupBy("cause", "product_category_id")
        .agg(
            F.count("*").alias("versions"),
            total("facts").alias("facts"),
            total("revenue").alias("revenue"),
        )
    )
