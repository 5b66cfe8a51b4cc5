"""Near-duplicate detection for embeddings, prefiltered by binary quantization with error bounds.

Each vector is normalized, randomly rotated and encoded as its sign bits. The code is stored with a
correction factor: its inner product with the rotated unit vector. The code's inner product with
another rotated unit vector, divided by that factor, is an unbiased estimate of their cosine
similarity with a known error bound (Gao and Long, "RaBitQ", 2024). Exact similarity is computed
only for pairs whose upper bound reaches the threshold.

To avoid quadratic cost on large labels, candidates come from random-hyperplane locality-sensitive
hashing (LSH): codes are compared only if their vectors have the same signature in at least one
band. Hyperplanes per band increase with label size, and the number of bands is chosen to keep the
false negative probability below `miss_rate`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm import tiles
from starkeep.llm.tasks import map_rows, stored
from starkeep.llm.vectors import (
    hash128,
    l2_normalize,
    is_valid_vector,
    to_embedding_matrix,
)
from starkeep.operators.skew import spread_join

# Cap the band count so that low thresholds produce larger buckets instead of more bands.
_MAX_BANDS = 96
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for deduplication by cosine similarity.

    Vectors match at a similarity of at least `threshold`, with no false positives. For a pair
    exactly at the threshold, LSH banding and the error-bound filter each have a false negative
    probability below `miss_rate`; it is far lower for more similar pairs. `bucket_size` and
    `block_size` only affect performance.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    bucket_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    def banding(self, num_vectors: int) -> tuple[int, int]:
        """Return the band count and hyperplanes per band for a label with `num_vectors` vectors."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi

        def get_num_bands(planes: int) -> int:
            return math.ceil(
                math.log(self.miss_rate) / math.log(1 - collision_prob**planes)
            )

        planes = math.ceil(math.log2(max(num_vectors / self.bucket_size, 2)))
        while planes > 1 and get_num_bands(planes) > _MAX_BANDS:
            planes -= 1
        return get_num_bands(planes), planes


class QuantizedVector(NamedTuple):
    """A unit vector's sign bits, correction factor and 8-bit quantized form for use as a query."""

    signs: bytes
    factor: float
    probe: bytes
    step: float


class Quantizer:
    """Quantizes unit vectors using one random rotation into the next multiple of 64 dimensions."""

    def __init__(self, dimensions: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        num_bits = 64 * math.ceil(dimensions / 64)
        q, r = np.linalg.qr(rng.normal(size=(num_bits, dimensions)))
        self.rotation = (q * np.sign(np.diag(r))).T
        self.dither = rng.random(num_bits)

    def encode(self, unit_vectors: np.ndarray) -> list[QuantizedVector]:
        rotated = unit_vectors @ self.rotation
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        step_sizes = np.abs(rotated).max(axis=1) / 126
        # Stochastic rounding keeps the estimates unbiased.
        probes = np.floor(rotated / step_sizes[:, None] + self.dither).astype(np.int8)
        signs = np.packbits(rotated > 0, axis=1)
        return list(
            map(
                QuantizedVector,
                map(bytes, signs),
                factors,
                map(bytes, probes),
                step_sizes,
            )
        )


def estimate_cosines(
    left: list, right: list, config: CosineDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return unbiased pairwise cosine estimates and error bounds that apply to matching pairs."""
    packed_signs = np.frombuffer(b"".join(code.signs for code in left), np.uint8)
    signs = np.unpackbits(packed_signs).reshape(len(left), -1) * np.float32(2) - 1
    probes = np.frombuffer(b"".join(code.probe for code in right), np.int8).reshape(
        len(right), -1
    )
    factors = np.array([[code.factor] for code in left], np.float32)
    step_sizes = np.array([code.step for code in right], np.float32)
    num_bits = signs.shape[1]
    estimates = (signs / (factors * math.sqrt(num_bits))) @ (probes.T * step_sizes)
    # The sign quantization error and the probe rounding error are both sub-Gaussian.
    variance = (1 - factors**2).clip(0) * (1 - config.threshold**2) / (
        num_bits - 1
    ) + step_sizes**2 / 4
    return estimates, np.sqrt(-2 * math.log(config.miss_rate) * variance) / factors


def find_near_duplicate_vectors(
    df: DataFrame, config: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Return the near-duplicate count and connected component for each input row.

    Reads `vec_id`, `embedding` and `label`; other columns are ignored. Only rows with the same
    label and embedding dimension are compared. `n_links` counts the other rows that match directly,
    `component_id` is the lowest id in the connected component, and `kept` is true if that is the
    row's own id. A row never matches if its id or label is null, or its vector is null, zero or
    non-finite. Identical rows count as duplicates of each other.
    """
    is_valid = (
        is_valid_vector("embedding") & F.isnotnull("label") & F.isnotnull("vec_id")
    )
    digest = F.when(is_valid, hash128("label", "embedding")).alias("digest")
    hashed_df = df.select(F.col("vec_id").cast("long"), "label", "embedding", digest)
    nodes_df = _build_nodes(hashed_df)

    def prefilter_pairs(left: list, right: list) -> np.ndarray:
        estimates, error_bounds = estimate_cosines(left, right, config)
        return (estimates + error_bounds >= config.threshold) & _first_collision_mask(
            left, right
        )

    def verify_pairs(left: list, right: list, candidate_mask: np.ndarray) -> np.ndarray:
        return _verify_cosine(
            to_embedding_matrix(left),
            to_embedding_matrix(right),
            candidate_mask,
            config.threshold,
        )

    candidates_df = tiles.shortlisted(
        _replicate_to_blocks(nodes_df, config), prefilter_pairs
    )
    matches_df = tiles.verify_candidates(
        candidates_df, nodes_df.select("node", "embedding"), verify_pairs, pairs=False
    )
    return tiles.with_components(
        hashed_df.select("vec_id", "digest"), "vec_id", nodes_df, matches_df
    ).select(
        "vec_id",
        "n_links",
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _build_nodes(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one graph node per distinct label and embedding."""
    distinct_df = (
        df.filter(F.isnotnull("digest"))
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    return stored(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )


def _replicate_to_blocks(nodes_df: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Quantize each node and replicate its code to every block of each of its LSH buckets."""
    vectors_df = nodes_df.select(
        "node", "first_id", "copies", F.col("label").cast("string"), "embedding"
    )
    (max_label_size,) = vectors_df.groupBy("label").count().agg(F.max("count")).first()
    bands, planes = config.banding(max_label_size or 0)

    def encode(rows: Iterator[Any]) -> Iterator[tuple]:
        for batch in batched(rows, 1024):
            for dimensions, group in groupby(
                sorted(batch, key=_embedding_dim), _embedding_dim
            ):
                group = list(group)
                quantizer, normals = _build_projections(
                    dimensions, bands * planes, config.seed
                )
                unit_vectors = l2_normalize(to_embedding_matrix(group))
                signatures = (unit_vectors @ normals > 0).reshape(-1, bands, planes) @ (
                    1 << np.arange(planes)
                )
                for row, code, band_keys in zip(
                    group, quantizer.encode(unit_vectors), signatures
                ):
                    yield *row[:4], dimensions, *code, band_keys

    schema = (
        "node long, first_id long, copies long, label string, dimensions int, "
        "signs binary, factor float, probe binary, step float, sides array<long>"
    )
    # Skip vectors with a unique dimension: they cannot match, and the rotation matrix may be huge.
    with_dims_df = vectors_df.withColumn("dimensions", F.size("embedding"))
    shared_dims_df = stored(
        with_dims_df.groupBy("dimensions").count().filter("count > 1"), "lengths"
    )
    comparable_df = spread_join(
        with_dims_df, shared_dims_df, ["dimensions"], "left_semi"
    )
    codes_df = stored(map_rows(comparable_df, encode, schema), "codes")
    banded_df = codes_df.select("*", F.posexplode("sides").alias("band", "side"))
    bucketed_df = banded_df.withColumn(
        "bucket", F.xxhash64("label", "dimensions", "band", "side")
    )
    sliced_df = tiles.with_slices(bucketed_df, "bucket", F.lit(1 / config.block_size))
    block_ids = F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1),
        lambda slice_id: F.xxhash64("bucket", slice_id),
    )
    return sliced_df.select(
        "node",
        "first_id",
        "copies",
        *QuantizedVector._fields,
        F.slice("sides", 1, F.col("band")).alias("earlier_sides"),
        F.xxhash64("bucket", "slice").alias("block"),
        F.explode(block_ids).alias("other_block"),
    )


def _embedding_dim(row: Any) -> int:
    return len(row.embedding)


@lru_cache(maxsize=4)
def _build_projections(
    dimensions: int, planes: int, seed: int
) -> tuple[Quantizer, np.ndarray]:
    """Build the quantizer and LSH hyperplane normals for one embedding dimension.

    Both are seeded, so they are identical in every task.
    """
    normals = np.random.default_rng([seed, 1]).normal(size=(dimensions, planes))
    return Quantizer(dimensions, seed), normals


def _first_collision_mask(left: list, right: list) -> np.ndarray:
    """Flag pairs with no collision in an earlier band, so each match counts in only one tile."""
    left_bands, right_bands = (
        np.array([row.earlier_sides for row in rows]).T for rows in (left, right)
    )
    is_first_collision = np.ones((len(left), len(right)), bool)
    for left_keys, right_keys in zip(left_bands, right_bands):
        is_first_collision &= left_keys[:, None] != right_keys
    return is_first_collision


def _verify_cosine(
    left: np.ndarray, right: np.ndarray, candidate_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of candidate pairs whose exact cosine similarity is at least `threshold`."""
    left = l2_normalize(left)
    right = l2_normalize(right)
    match_mask = np.zeros_like(candidate_mask)
    pairs = np.argwhere(candidate_mask)
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        left_idx, right_idx = pairs[start : start + _PAIR_BATCH_SIZE].T
        match_mask[left_idx, right_idx] = (
            np.einsum("ij,ij->i", left[left_idx], right[right_idx]) >= threshold
        )
    return match_mask
