"""Rule-based entity resolution for finding duplicate customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import truncate_to_width, match_form
from starkeep.operators.components import find_connected_components, links_by_shared_key
from starkeep.operators.similarity import near_duplicates
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts
from starkeep.plans.model import NAME_WIDTH
from starkeep.sources.scratch import materialize

# Two ids refer to the same company if they match on both columns of any of these pairs.
MATCH_COLUMN_PAIRS = (("company_name", "city"), ("contact_name", "street"))


def find_similar_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find pairs of customer ids in the same city whose names are within `max_edits` edits.

    Compares distinct names first, then joins only the matching names back to their ids.
    """
    records = customers.select(
        match_form(truncate_to_width("city", NAME_WIDTH)).alias("city"),
        match_form(truncate_to_width("company_name", NAME_WIDTH)).alias("name"),
        extracts.customer_id(),
    )
    records = materialize(records.dropna().distinct(), "customer-names")
    exact_matches = records.groupBy("city", "name").count().filter(F.col("count") > 1)
    name_pairs = near_duplicates(records, ["city"], "name", max_edits).union(
        exact_matches.select("city", "name", "name", F.lit(0))
    )
    left_matches = spread_join(
        records.toDF("city", "text_a", "a"), name_pairs, ["city", "text_a"]
    )
    left_matches = materialize(left_matches, "half-pairs")
    pairs = spread_join(
        left_matches, records.toDF("city", "text_b", "b"), ["city", "text_b"]
    )
    ids = (
        F.least("a", "b").alias("customer_id_a"),
        F.greatest("a", "b").alias("customer_id_b"),
    )
    return (
        pairs.filter(F.col("a") != F.col("b"))
        .groupBy(*ids)
        .agg(F.min("edits").alias("edits"))
    )


def link_customer_ids(customers: DataFrame) -> DataFrame:
    """Cluster ids transitively by match key; return each with its `master_id` and `group_size`."""
    match_keys = [
        F.struct(
            F.lit(name_col).alias("kind"),
            match_form(name_col).alias("who"),
            match_form(location_col).alias("place"),
        )
        for name_col, location_col in MATCH_COLUMN_PAIRS
    ]
    records = customers.select(
        extracts.customer_id(), F.inline(F.array(*match_keys))
    ).dropna()
    edges = links_by_shared_key(records, "customer_id", ["kind", "who", "place"])
    return find_connected_components(
        customers.select(extracts.customer_id()).dropna(), edges
    )
