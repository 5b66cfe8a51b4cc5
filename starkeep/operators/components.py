"""Group ids into the connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.skew import spread_join
from starkeep.sources.scratch import materialize


def links_by_shared_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges (`a`, `b`) connecting all nodes that share a non-null key.

    Each node connects only to its key's minimum node, so n nodes produce n edges instead of n^2.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("_greatest")
    )
    shared_hubs = materialize(
        hubs.filter(F.col("b") != F.col("_greatest")).drop("_greatest"), "hubs"
    )
    return spread_join(df, shared_hubs, keys).select(F.col(node_col).alias("a"), "b")


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct node with its component's minimum node (`master_id`) and `group_size`.

    `nodes` must have a single column, and `edges` must have the columns `a` and `b`.
    """
    (node_col,) = nodes.columns
    labels = _component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("master_id"), F.count("*").alias("group_size")
    )
    assignments = spread_join(labels, components, ["label"]).withColumnRenamed(
        "node", node_col
    )
    return (
        nodes.distinct()
        .join(assignments, node_col, "left")
        .select(
            node_col,
            F.coalesce("master_id", node_col).alias("master_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Assign each non-isolated `node` a `label` that uniquely identifies its component.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node merges into the node
    with the smallest hash within two hops. Each iteration is expected to shrink the graph by a
    constant factor, so even a long path needs only a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    edges = _materialize_links(edges)
    while not edges.isEmpty():
        labels = materialize(_choose_labels(edges, seed=len(contractions)), "labels")
        contractions.append(labels)
        contracted = edges
        for endpoint in ("a", "b"):
            endpoint_labels = labels.toDF(endpoint, f"label_{endpoint}")
            contracted = spread_join(
                contracted, endpoint_labels, [endpoint], like=edges
            )
        edges = _materialize_links(
            contracted.select("label_a", "label_b").toDF("a", "b")
        )
    if not contractions:
        return edges.toDF("node", "label")
    final_labels = contractions.pop()
    for previous_labels in reversed(contractions):
        joined = spread_join(
            previous_labels, final_labels.toDF("label", "later"), ["label"], "left"
        )
        final_labels = joined.select(
            "node", F.coalesce("later", "label").alias("label")
        )
    return materialize(final_labels, "components")


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )

    directed_edges = edges.union(edges.select("b", "a"))
    one_hop_min = directed_edges.groupBy("b").agg(
        F.min(F.least(get_priority("a"), get_priority("b"))).alias("best")
    )
    candidates = spread_join(directed_edges, one_hop_min, ["b"])
    return candidates.groupBy(F.col("a").alias("node")).agg(
        F.min("best")["node"].alias("label")
    )


def _materialize_links(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "links")
