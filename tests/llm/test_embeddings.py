from __future__ import annotations

from collections import defaultdict
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.llm import embedding_dedup, neighbours, queries, queries_sql
from starkeep.llm.embedding_dedup import CosineDedupConfig, Quantizer
from starkeep.llm.hilbert import hilbert_keys
from starkeep.llm.neighbours import KnnSearchConfig
from starkeep.llm.vectors import l2_normalize
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    assert_equals_sql,
    brute_force_components,
)
from tests.support import assert_rows, get_data_folder, table

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 16,
    *([value] + [1.0] * 15 for value in (None, np.nan, np.inf, -np.inf)),
]


def generate_clustered_vectors(num_vectors, num_clusters, noise, dimensions=16):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, dimensions))[
        rng.integers(num_clusters, size=num_vectors)
    ]
    return (
        (centroids + noise * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .astype(float)
    )


def collect_neighbors(result_df):
    neighbours_by_query = defaultdict(list)
    for row in result_df.orderBy("rank").collect():
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def recall(neighbours_by_query, matrix, k):
    hits = 0
    for query_id, matches in neighbours_by_query.items():
        scores = matrix @ matrix[query_id]
        assert matches == sorted(matches, key=lambda match: (-match[1], match[0]))
        assert [score for _, score in matches] == pytest.approx(
            [scores[i] for i, _ in matches]
        )
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:k]) & dict(matches).keys())
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_knn_query_meets_recall_target_on_unclustered_vectors(spark):
    data_dir = get_data_folder("sf0.1")
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    neighbours_by_query = collect_neighbors(queries.nearest_vectors(spark, data_dir))
    assert sorted(neighbours_by_query) == list(range(0, len(rows), 20))
    assert (
        recall(neighbours_by_query, np.array([row.embedding for row in rows]), 20)
        >= 0.9
    )


def test_narrow_windows_on_clustered_vectors_generalize_to_unsampled_queries(spark):
    matrix = (
        l2_normalize(generate_clustered_vectors(6000, 150, 0.3))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(
        spark, EMBEDDING_SCHEMA, ((i, row.tolist(), 0) for i, row in enumerate(matrix))
    )
    config = KnnSearchConfig(k=10, block_size=16, recall_sample=60)
    with mock.patch.object(
        neighbours, "_search_windows", wraps=neighbours._search_windows
    ) as spy:
        result_df = neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
        )
    assert recall(collect_neighbors(result_df), matrix, 10) >= 0.9
    assert 2 * spy.call_args.args[1] * config.curves < len(matrix) / 5


def test_wide_windows_use_larger_blocks_to_limit_query_replication(spark):
    matrix = (
        l2_normalize(generate_clustered_vectors(3000, 1, 100.0, 32))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(
        spark, EMBEDDING_SCHEMA, ((i, row.tolist(), 0) for i, row in enumerate(matrix))
    )
    config = KnnSearchConfig(k=10, block_size=4)
    with mock.patch.object(
        neighbours, "map_groups", wraps=neighbours.map_groups
    ) as spy:
        result_df = neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
        )
    assert recall(collect_neighbors(result_df), matrix, 10) >= 0.9
    (block_assignments_df,) = (
        call.args[0] for call in spy.call_args_list if "block" in call.args[1]
    )
    assert block_assignments_df.filter("is_query").count() <= 300 * config.curves * 6
    assert config.block_length(10**9) == config.longest_block


def test_knn_ranks_by_inner_product_with_ties_duplicates_and_invalid_rows(spark):
    scales = np.arange(1.0, 4).repeat(30)[:, None]
    matrix = np.random.default_rng(1).integers(-2, 3, (90, 16)) * scales
    matrix[30:60] = matrix[89]
    rows = [(i, row.tolist(), None) for i, row in enumerate(matrix)]
    rows += [
        (100 + i, vector, 0)
        for i, vector in enumerate([*INVALID_EMBEDDINGS, [9.0] * 3])
    ]
    rows += [rows[0], rows[31], (None, [9.0] * 16, 0)]
    vectors_df = table(spark, EMBEDDING_SCHEMA, rows).withColumns(
        {"score": F.lit(0), "node": F.lit("x")}
    )
    actual = collect_neighbors(
        neighbours.find_nearest_neighbours(vectors_df, vectors_df, KnnSearchConfig(k=5))
    )
    assert sorted(actual) == list(range(90))
    assert recall(actual, matrix, 5) == 1


def test_knn_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = table(
        spark, EMBEDDING_SCHEMA, [(0, [1.0, 0.0], 0), (1, [-2.0, 1.0], 0)]
    )
    assert_rows(
        neighbours.find_nearest_neighbours(vectors_df, vectors_df),
        [(0, 1, 1, -2), (1, 1, 0, -2)],
    )
    assert_rows(
        neighbours.find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)), []
    )


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.98])
def test_cosine_estimates_are_unbiased_and_upper_bounds_identify_near_duplicates(
    cosine,
):
    pair = np.zeros((2, 40))
    pair[0, 0], pair[1, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    codes = (Quantizer(40, seed).encode(pair) for seed in range(400))
    results = [
        embedding_dedup.estimate_cosines([a], [b], CosineDedupConfig())
        for a, b in codes
    ]
    estimates, margins = np.array(results).reshape(-1, 2).T
    assert abs(estimates.mean() - cosine) < 4 * estimates.std() / 20
    assert (estimates + margins >= 0.98).mean() == (cosine == 0.98)


@pytest.mark.parametrize("vectors", [1, 10**4, 10**7, 10**11])
def test_lsh_banding_bounds_false_negative_rate_at_any_scale(vectors):
    bands, planes = CosineDedupConfig().banding(vectors)
    assert (1 - (1 - np.arccos(0.98) / np.pi) ** planes) ** bands <= 1e-6


def test_vector_clusters_match_brute_force(spark):
    matrix = np.vstack(
        (
            generate_clustered_vectors(300, 60, 0.13),
            generate_clustered_vectors(150, 1, 0.13) * 4,
        )
    )
    rows = [(i, row.tolist(), i % 2) for i, row in enumerate(matrix)]
    rows += [(500 + i, rows[6][1], 0) for i in range(40)] + [
        rows[8],
        (600, rows[8][1], 5),
    ]
    unit_vectors = l2_normalize(np.array([vector for _, vector, _ in rows]))
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    rows += [
        (700 + i, vector, 0)
        for i, vector in enumerate(
            [*INVALID_EMBEDDINGS, [1.0], [-1.0], *INVALID_EMBEDDINGS]
        )
    ]
    rows += [(800, rows[8][1], None), (801, rows[8][1], None), (None, rows[8][1], 0)]

    def are_linked(a, b):
        return (
            max(a, b) < len(is_similar)
            and is_similar[a, b]
            and rows[a][2] == rows[b][2]
        )

    ids = [row[0] for row in rows]
    expected = zip(ids, brute_force_components(ids, are_linked))
    vectors_df = table(spark, EMBEDDING_SCHEMA, rows).withColumns(
        {"kept": F.lit("x"), "digest": F.lit(1)}
    )
    config = CosineDedupConfig(bucket_size=16, block_size=24)
    assert_rows(
        embedding_dedup.find_near_duplicate_vectors(vectors_df, config),
        (
            (vec_id, n_links, component_id, vec_id == component_id)
            for vec_id, (component_id, n_links) in expected
        ),
    )


def test_vectors_are_clustered_separately_by_dimensionality(spark):
    embeddings = [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [3.0, 0.0, 0.1]]
    embeddings += [[1.0] * 100, [2.0] * 100, [1.0] * 200_000, [1.0] * 200_000]
    vectors_df = table(
        spark, EMBEDDING_SCHEMA, ((i, vector, 0) for i, vector in enumerate(embeddings))
    )
    clusters_df = embedding_dedup.find_near_duplicate_vectors(vectors_df).select(
        "vec_id", "component_id"
    )
    assert_rows(clusters_df, enumerate([0, 0, 2, 3, 3, 5, 5, 7, 7]))


def test_empty_input_returns_no_clusters(spark):
    assert_rows(
        embedding_dedup.find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA)), []
    )


def test_dedup_query_matches_reference_sql(spark, tmp_path):
    embeddings = [
        *generate_clustered_vectors(400, 80, 0.13).tolist(),
        *generate_clustered_vectors(60, 9, 0.13, 8).tolist(),
        *INVALID_EMBEDDINGS,
    ]
    rows = [(i, vector, i % 3 or None) for i, vector in enumerate(embeddings)]
    table(spark, EMBEDDING_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.vector_classes(spark, str(tmp_path))
    assert_equals_sql(result_df, queries_sql.VECTOR_CLUSTERS_SQL, str(tmp_path))
