"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Vectors and queries are sorted together along several Hilbert curves (Liao, Lopez and Leutenegger,
2001). Each ordering is split into equal-sized blocks. A query searches the blocks within a window
around its position on each curve, and the top results from those blocks are merged.

The required window size depends on the data, so it is estimated: a brute-force search runs on a
sample of the queries, and the window is sized to reach the target `recall` on that sample.
Clustered vectors need only narrow windows. For unstructured vectors, the windows add up to roughly
a full scan, since a smaller search would miss their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.hilbert import HilbertCurves
from starkeep.llm.tasks import bounded_sample, map_groups, map_rows, stored
from starkeep.llm.vectors import (
    hash128,
    is_valid_vector,
    to_embedding_matrix,
    most_common_dimension,
)
from starkeep.operators.ordering import numbered
from starkeep.operators.skew import spread_join

_DIGEST = ("low", "high")
_BEST = "query long, nodes array<long>, scores array<double>"


@dataclass(frozen=True)
class KnnSearchConfig:
    """Settings for finding `k` neighbours per query at a target average `recall`.

    The driver collects at most `fit_sample` vectors to scale the curves and `recall_sample` queries
    to size the windows. Every vector is indexed and every query is answered. A task holds one
    block at a time, with `block_size` vectors or up to `longest_block` for wide windows.
    """

    k: int = 20
    recall: float = 0.96
    curves: int = 16
    block_size: int = 512
    longest_block: int = 8192
    fit_sample: int = 2048
    recall_sample: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.recall <= 1 or min(self.k, self.curves, self.block_size) < 1:
            raise ValueError(
                "recall must lie in (0, 1], and k, curves and block_size be positive"
            )

    def block_length(self, radius: int) -> int:
        """Scale the block size with `radius`, since a query is shuffled once per block searched."""
        return max(self.block_size, min(radius // 2, self.longest_block))


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, search: KnnSearchConfig = KnnSearchConfig()
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's nearest neighbours.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id. Scores are exact double-precision inner products, with ties broken by the smaller id.
    Rows are skipped if the id is null, or the vector is null, zero, non-finite or not of the most
    common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    dimensions = most_common_dimension(vectors, "embedding")
    queries = stored(_deduplicate_by_id(queries, dimensions), "queries")
    points = _build_points(_deduplicate_by_id(vectors, dimensions), queries, search)
    index = _assign_curve_positions(
        points.select("node", "is_query", "embedding"), dimensions, search
    )
    top_k = _merge_top_k(
        _search_windows(index, estimate_window_radius(index, search), search), search
    )

    duplicates = points.filter("NOT is_query AND size(ids) > 1").select("node", "ids")
    neighbours = spread_join(top_k, duplicates, ["node"], "left").select(
        "query", "score", F.explode(F.coalesce("ids", F.array("node"))).alias("vec_id")
    )
    query_nodes = points.filter("is_query").select(
        *_DIGEST, F.col("node").alias("query")
    )
    query_mapping = spread_join(queries, query_nodes, _DIGEST).select(
        F.col("vec_id").alias("query_id"), "query"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spread_join(stored(query_mapping, "askers"), neighbours, ["query"])
        .filter(F.col("query_id") != F.col("vec_id"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= search.k)
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(
        is_valid_vector("embedding", dimensions) & F.isnotnull("vec_id")
    )
    grouped = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated = grouped.agg(F.min("embedding").alias("embedding"))
    return deduplicated.select(
        "*", *(hash128("embedding")[field].alias(field) for field in _DIGEST)
    )


def _build_points(
    vectors: DataFrame, queries: DataFrame, search: KnnSearchConfig
) -> DataFrame:
    """Union the distinct vectors and distinct queries, using the smallest id of each as `node`.

    Ties are broken by the smaller id, so only a vector's first k + 1 `ids` can appear in a result.
    """
    digest_window = Window.partitionBy(*_DIGEST).orderBy("vec_id")
    agg_exprs = F.min("vec_id").alias("node"), F.any_value("embedding").alias(
        "embedding"
    )
    vector_points = (
        vectors.withColumn("copy", F.row_number().over(digest_window))
        .filter(F.col("copy") <= search.k + 1)
        .groupBy(*_DIGEST)
        .agg(
            *agg_exprs,
            F.collect_list("vec_id").alias("ids"),
            F.lit(False).alias("is_query"),
        )
    )
    query_points = queries.groupBy(*_DIGEST).agg(
        *agg_exprs, F.lit(True).alias("is_query")
    )
    return stored(
        vector_points.unionByName(query_points, allowMissingColumns=True), "points"
    )


def _collect_sample(points: DataFrame, size: int, seed: int) -> list:
    sample = bounded_sample(points, F.xxhash64(F.lit(seed), "node", "is_query"), size)
    return sample.select("node", "embedding").collect()


def _assign_curve_positions(
    points: DataFrame, dimensions: int, search: KnnSearchConfig
) -> DataFrame:
    """Add each point's position on every curve as `places`, numbered globally across curves."""
    sample = _collect_sample(points, search.fit_sample, search.seed)
    sample_matrix = to_embedding_matrix(sample) if sample else np.eye(1, dimensions)
    curves = HilbertCurves(sample_matrix, search.curves, search.seed)

    def compute_curve_keys(rows: Iterator[Any]) -> Iterator[tuple]:
        for batch in batched(rows, 1024):
            for row, keys in zip(batch, curves.keys(to_embedding_matrix(batch))):
                yield row.node, row.is_query, keys

    id_cols = ["node", "is_query"]
    curve_keys = map_rows(
        points, compute_curve_keys, "node long, is_query boolean, keys array<long>"
    )
    exploded_keys = stored(curve_keys, "keys").select(
        *id_cols, F.posexplode("keys").alias("curve", "key")
    )
    ordered = numbered(exploded_keys, ["curve", "key", *id_cols], "place")
    positions = ordered.groupBy(id_cols).agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    return stored(points.join(positions, id_cols), "index")


def estimate_window_radius(index: DataFrame, search: KnnSearchConfig) -> int:
    """Estimate the radius, in curve positions, that reaches the target recall on a query sample."""
    sample = _collect_sample(
        index.filter("is_query"), search.recall_sample, search.seed
    )
    if not sample:
        return search.k
    query_ids = [row.node for row in sample]
    query_matrix = to_embedding_matrix(sample)

    def search_brute_force(rows: Iterator[Any]) -> Iterator[tuple]:
        for batch in batched(rows, 8192):
            node_ids = np.array([row.node for row in batch])
            yield from _top_k_in_block(
                query_ids,
                query_matrix,
                node_ids,
                to_embedding_matrix(batch),
                search.k + 1,
            )

    vectors = index.filter("NOT is_query")
    ground_truth = _merge_top_k(
        map_rows(vectors.select("node", "embedding"), search_brute_force, _BEST), search
    )
    # Safe to broadcast: `ground_truth` has at most recall_sample * (k + 1) rows.
    neighbours = vectors.select("node", "places").join(
        F.broadcast(ground_truth), "node"
    )
    query_positions = index.filter("is_query").select(
        F.col("node").alias("query"), F.col("places").alias("own")
    )
    distance = F.array_min(F.zip_with("places", "own", lambda a, b: F.abs(a - b)))
    distances = (
        query_positions.join(F.broadcast(neighbours), "query")
        .select(distance)
        .collect()
    )
    return max(
        search.k, int(np.quantile(distances or [0], search.recall, method="higher"))
    )


def _search_windows(
    index: DataFrame, radius: int, search: KnnSearchConfig
) -> DataFrame:
    """Return each query's top-scoring nodes from every block that overlaps one of its windows."""

    def search_block(rows: Iterator[Any]) -> Iterator[tuple]:
        vector_rows = []
        for is_query, group in groupby(rows, attrgetter("is_query")):
            if not is_query:
                vector_rows = list(group)
                node_ids = np.array([row.node for row in vector_rows])
                node_matrix = to_embedding_matrix(vector_rows)
            for batch in batched(group, 512) if is_query and vector_rows else ():
                query_ids = [row.node for row in batch]
                yield from _top_k_in_block(
                    query_ids,
                    to_embedding_matrix(batch),
                    node_ids,
                    node_matrix,
                    search.k + 1,
                )

    num_points = index.count()
    block_length = search.block_length(radius)
    point_radius = F.when(F.col("is_query"), radius).otherwise(0)
    position = F.col("place") - 1 - F.col("curve").cast("long") * num_points
    first_block = F.floor(F.greatest(position - point_radius, F.lit(0)) / block_length)
    last_block = F.floor(
        F.least(position + point_radius, F.lit(num_points - 1)) / block_length
    )
    point_cols = ("node", "is_query", "embedding")
    block_assignments = index.select(
        *point_cols, F.posexplode("places").alias("curve", "place")
    ).select(
        *point_cols,
        "curve",
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )
    return map_groups(
        block_assignments, ["curve", "block"], ["is_query"], search_block, _BEST
    )


def _top_k_in_block(
    names: Sequence[int],
    query_matrix: np.ndarray,
    node_ids: np.ndarray,
    node_matrix: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Yield the top `k` nodes and scores for each query id in `names`, including cutoff ties."""
    approx_scores = query_matrix @ node_matrix.T
    k = min(k, len(node_ids))
    # Matrix multiplication rounds differently across blocks. Rescore all candidates, including
    # those within tolerance of the cutoff, with a left-to-right sum for deterministic scores.
    tolerance = (
        np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(node_matrix).max()
        * 1e-12
    )
    query_idx, node_idx = np.nonzero(
        approx_scores >= np.partition(approx_scores, -k)[:, [-k]] - tolerance
    )
    scores = np.zeros(len(query_idx))
    for query_values, node_values in zip(query_matrix.T.copy(), node_matrix.T.copy()):
        scores += query_values[query_idx] * node_values[node_idx]
    offsets = np.searchsorted(query_idx, np.arange(len(names) + 1)).tolist()
    candidate_ids = node_ids[node_idx]
    for query_id, start, stop in zip(names, offsets, offsets[1:]):
        yield query_id, candidate_ids[start:stop], scores[start:stop]


def _merge_top_k(partial_results: DataFrame, search: KnnSearchConfig) -> DataFrame:
    """Merge each query's partial results into its top k + 1 distinct nodes."""

    def merge(rows: Iterator[Any]) -> Iterator[tuple]:
        node_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for batch in batched(rows, 1024):
            scores = np.concatenate([scores, *(row.scores for row in batch)])
            node_ids = np.concatenate([node_ids, *(row.nodes for row in batch)])
            unique_idx = np.unique(node_ids, return_index=True)[1]
            top_idx = unique_idx[
                np.argsort(-scores[unique_idx], kind="stable")[: search.k + 1]
            ]
            node_ids = node_ids[top_idx]
            scores = scores[top_idx]
        for node_id, score in zip(node_ids.tolist(), scores.tolist()):
            yield batch[0].query, node_id, score

    schema = "query long, node long, score double"
    return stored(map_groups(partial_results, ["query"], [], merge, schema), "nearest")
