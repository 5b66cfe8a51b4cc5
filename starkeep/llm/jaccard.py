"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Sufficiently similar sets have overlapping prefixes under any global token ordering. Unrelated texts
may overlap by chance under one ordering, but rarely under three (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013). The steps are:

1. Count all shingles in several fixed-size, independently hashed tables. Each table defines one
   ordering, rarest first. The counts only affect filter selectivity, not the results.
2. Build a sketch of each text: its prefix under each ordering, and a digest used to deduplicate
   identical sets into one node.
3. Join the first ordering's prefixes on token to find the candidate blocks for each node.
4. In each tile, apply the length filter and the prefix filters of all orderings.
5. Fetch the texts of the remaining candidates and verify them by counting shared shingles.

Shingles are compared by 64-bit hash, and exact duplicates are compared only once. However, n
distinct near duplicates have up to n * n links. If only clusters are needed, the blocks of a large
group are first compared with adjacent blocks, and nodes connected by that pass are not compared
again. Otherwise, tiles count every link using matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starkeep.llm import tiles
from starkeep.llm.tasks import chunk_by_size, map_groups, map_rows, stored
from starkeep.llm.texts import TEXT_KEY, select_keyed_texts, shingle_set
from starkeep.operators.skew import spread_join

# Count tables are shuffled in chunks of this many buckets, so no task aggregates a whole table.
_CHUNK_SIZE = 1 << 16
# Per-node overhead added to its shingle count; this limits the number of nodes per block.
_NODE_WEIGHT = 500
# Above this many blocks per group, finding components first is cheaper than evaluating every tile.
_LARGE_GROUP_BLOCKS = 16
_TOKENS_PER_MATMUL = 2048


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose `width`-word shingle sets have similarity >= `threshold`.

    The other fields only affect performance. The count tables are collected and broadcast, and
    have `orders` * 2 ** `count_bits` buckets regardless of input size.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    count_bits: int = 21
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.orders) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders be at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def cluster_near_duplicates(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return the cluster and `n_shingles` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the minimum id in the row's connected component. If `count_links` is set,
    `n_links` is the number of other rows directly linked to it. Null or blank texts have no
    shingles or links. Rows with a null id have no links and a null cluster. Repeated rows count as
    exact duplicates, while rows that only share an id are compared normally. Other columns are
    ignored.
    """
    sketches, nodes, links = _run_similarity_join(docs, config, every_link=count_links)
    members = sketches.select("doc_id", F.col("size").alias("n_shingles"), "digest")
    clusters = tiles.with_components(members, "doc_id", nodes, links).drop("digest")
    return clusters if count_links else clusters.drop("n_links")


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs (`low_id`, `high_id`) of distinct sets and a document-to-set mapping.

    Each shingle set is identified by its minimum document id, `first_id`. The second DataFrame
    maps `doc_id` to `first_id` for every row with a non-null id and at least one word.
    """
    sketches, nodes, links = _run_similarity_join(
        docs, config, every_link=True, pairs=True
    )
    canonical_ids = nodes.select("digest", "first_id")
    members = spread_join(
        sketches.select("doc_id", "digest"), canonical_ids, ["digest"]
    )
    return tiles.to_id_pairs(links), members.drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the minimum id of each cluster and one row per id.

    All rows with a null id are kept. The columns are unchanged.
    """
    canonical_ids = (
        cluster_near_duplicates(docs, config)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("rank"), F.struct("*").alias("row")
    )
    one_per_id = rows.groupBy("doc_id").agg(F.min_by("row", "rank").alias("row"))
    deduplicated = one_per_id.join(
        canonical_ids.distinct(), "doc_id", "left_semi"
    ).select("row.*")
    return deduplicated.union(docs.filter(F.isnull("doc_id")))


def _run_similarity_join(
    docs: DataFrame, config: JaccardJoinConfig, every_link: bool, pairs: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sketches, the nodes, and either all links or enough to form the same clusters."""
    texts = select_keyed_texts(docs)
    sketches = _build_sketches(texts, config)
    tokens = sketches.select(F.explode("prefix").alias("token"))
    # Prefix tokens are rare, so most occur in only one prefix and can be pruned.
    shared_tokens = stored(
        tokens.groupBy("token").count().filter("count > 1").drop("count"), "tokens"
    )

    def find_candidates(nodes: DataFrame) -> DataFrame:
        postings = _build_postings(
            nodes.join(sketches.select("node", "prefix"), "node"), config
        )
        shared_postings = spread_join(
            postings, shared_tokens, ["token"], "left_semi", like=tokens
        )
        return _find_candidate_blocks(stored(shared_postings, "postings"))

    def find_links(nodes: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
        prefixes = sketches.select("node", "prefix", "further_prefixes")
        node_sketches = nodes.select(
            "node", "block", "first_id", "copies", "size"
        ).join(prefixes, "node")
        probes = candidate_blocks.join(node_sketches, "node")
        candidates = tiles.shortlisted(
            probes, lambda *tile: passes_filters(*tile, config)
        )
        candidate_keys = nodes.join(candidates, "node", "left_semi").select(
            "first_id", "text_hash", "node"
        )
        candidate_texts = texts.join(
            candidate_keys.toDF(*TEXT_KEY, "node"), list(TEXT_KEY)
        )
        node_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
        return tiles.verify_candidates(
            candidates, node_texts, lambda *tile: _verify_jaccard(*tile, config), pairs
        )

    nodes, initial_links = _assign_blocks(_deduplicate_sets(sketches), config), None
    if (
        not every_link
        and not nodes.filter(F.col("slices") > _LARGE_GROUP_BLOCKS).isEmpty()
    ):
        # A cluster may span several anchors, so also compare the first blocks of their groups.
        multi_block_nodes = nodes.filter("slices > 1")
        candidate_blocks = _adjacent_blocks(multi_block_nodes).union(
            find_candidates(multi_block_nodes.filter("slice = 0"))
        )
        initial_links = find_links(multi_block_nodes, candidate_blocks.distinct())
        nodes = _assign_blocks(
            _regroup_by_component(nodes, initial_links, config), config
        )
    links = find_links(nodes, find_candidates(nodes))
    return (
        sketches,
        nodes,
        links if initial_links is None else links.union(initial_links),
    )


def _hash_multipliers(config: JaccardJoinConfig) -> np.ndarray:
    """Return a column vector with one odd hash multiplier per ordering."""
    return np.random.default_rng(0).integers(
        0, 2**64, (config.orders, 1), np.uint64
    ) | np.uint64(1)


def _compute_frequency_levels(
    texts: DataFrame, config: JaccardJoinConfig
) -> np.ndarray:
    """Return a log-scaled 16-bit shingle frequency for each ordering and hash bucket."""
    multipliers = _hash_multipliers(config)
    num_buckets = 1 << config.count_bits
    chunk_size = min(_CHUNK_SIZE, num_buckets)

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(counts.astype(np.float32).tobytes(), "zstd", asbytes=True)

    def decompress_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(counts, 4 * chunk_size, "zstd"), np.float32)

    def count_shingles(rows: Iterator[Any]) -> Iterator[tuple]:
        tables = np.zeros((config.orders, num_buckets), np.uint32)
        for sets in chunk_by_size(
            (shingle_set(row.text, config.width) for row in rows), len, 1 << 18
        ):
            buckets = (np.concatenate(sets) * multipliers) >> np.uint64(
                64 - config.count_bits
            )
            for table, indices in zip(tables, buckets.view(np.int64)):
                np.add.at(table, indices, np.uint32(1))
        for chunk_id, counts in enumerate(tables.reshape(-1, chunk_size)):
            if counts.any():
                yield chunk_id, compress_counts(counts)

    def merge_counts(rows: Iterator[Any]) -> Iterator[tuple]:
        total = np.zeros(chunk_size)
        for row in rows:
            total += decompress_counts(row.counts)
        yield row.stretch, compress_counts(total)

    schema = "stretch int, counts binary"
    partial_counts = map_rows(texts.select("text"), count_shingles, schema)
    totals = np.zeros(
        (config.orders * num_buckets // chunk_size, chunk_size), np.float32
    )
    for chunk_id, counts in map_groups(
        partial_counts, ["stretch"], [], merge_counts, schema
    ).collect():
        totals[chunk_id] = decompress_counts(counts)
    # Subtract the baseline count that collisions between rare shingles add to every bucket.
    totals -= totals.min()
    return (
        (np.log1p(totals, out=totals) * 2048)
        .astype(np.uint16)
        .reshape(config.orders, num_buckets)
    )


def _build_sketches(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each row's set size, plus its digest, anchor and prefixes if it can be linked."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_levels(texts, config)
    )
    multipliers, (numerator, denominator) = _hash_multipliers(config), config.ratio
    table_offsets = np.arange(config.orders)[:, None] << config.count_bits

    def sketch_rows(rows: Iterator[Any]) -> Iterator[tuple]:
        levels = broadcast_levels.value.ravel()
        for doc_id, text_hash, text in rows:
            tokens = shingle_set(text, config.width)
            if doc_id is None or not len(tokens):
                yield doc_id, text_hash, len(tokens), None, None, None, None
                continue
            hashes = tokens * multipliers
            buckets = (hashes >> np.uint64(64 - config.count_bits)).view(
                np.int64
            ) + table_offsets
            ranks = levels[buckets].astype(np.uint64) << np.uint64(
                48
            ) | hashes >> np.uint64(16)
            prefix_len = len(tokens) * (denominator - numerator) // denominator + 1
            indices = np.array(
                [_bottom_k_indices(order, prefix_len) for order in ranks]
            )
            # Near duplicates differ in their rarest tokens and unrelated texts share their most
            # common ones, so the minimum mid-frequency hash usually identifies a cluster.
            mid_indices = _bottom_k_indices(ranks[0], (prefix_len + len(tokens)) // 2)[
                prefix_len - 1 :
            ]
            anchor = tokens.view(np.int64)[mid_indices.min()]
            # False positives in a filter are harmless, so 32 bits of each hash are enough.
            further_prefixes = tokens[indices[1:]].astype(np.uint32).tobytes()
            digest = xxh3_128_digest(tokens)
            prefix = tokens[indices[0]].view(np.int64)
            yield doc_id, text_hash, len(
                tokens
            ), digest, anchor, prefix, further_prefixes

    schema = (
        "doc_id long, text_hash long, size long, digest binary, anchor long, "
        "prefix array<long>, further_prefixes binary"
    )
    with_node_ids = map_rows(texts, sketch_rows, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sketches = stored(with_node_ids, "sketches")
    broadcast_levels.destroy()
    return sketches


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest ranks, sorted by rank and then by index."""
    indices = np.flatnonzero(ranks <= np.partition(ranks, k - 1)[k - 1])
    return indices[np.argsort(ranks[indices], kind="stable")[:k]]


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, using its anchor as the `group` key."""
    canonical = F.min(F.struct(F.col("doc_id").alias("first_id"), "text_hash", "node"))
    return (
        sketches.filter(F.isnotnull("digest"))
        .groupBy("digest", "size", F.col("anchor").alias("group"))
        .agg(canonical.alias("first"), F.count("*").alias("copies"))
        .select(
            "first.*",
            "digest",
            "size",
            "copies",
            "group",
            F.lit(False).alias("is_connected"),
        )
    )


def _block_fraction(config: JaccardJoinConfig) -> Column:
    return F.least((F.col("size") + _NODE_WEIGHT) / config.block_shingles, F.lit(1.0))


def _assign_blocks(nodes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    sliced = tiles.with_slices(stored(nodes, "sets"), "group", _block_fraction(config))
    return stored(sliced.withColumn("block", F.xxhash64("group", "slice")), "nodes")


def _adjacent_blocks(nodes: DataFrame) -> DataFrame:
    """Pair each `node` with its own block and the two adjacent blocks, as `other_block`."""
    slices = (F.pmod(F.col("slice") + offset, "slices") for offset in (-1, 0, 1))
    blocks = F.array(*(F.xxhash64("group", slice_id) for slice_id in slices))
    return nodes.select("node", F.explode(blocks).alias("other_block"))


def _regroup_by_component(
    nodes: DataFrame, links: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Move each component filling at least a quarter of a block into its own connected group."""
    is_connected = F.zeroifnull("group_size") * _block_fraction(config) >= 0.25
    group = F.when(is_connected, F.xxhash64("master_id")).otherwise(F.col("group"))
    regrouped = nodes.join(tiles.components(links), "node", "left").withColumns(
        {"group": group, "is_connected": is_connected}
    )
    return regrouped.select(nodes.drop("slices", "slice", "block").columns)


def _build_postings(prefixes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Explode each node's prefix under the first ordering into one row per `token`.

    `reach` is the positional filter bound: the largest set size that could still meet the
    threshold using only this token and those after it.
    """
    numerator, denominator = config.ratio
    max_match_size = F.expr(
        f"(size - place) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    node_cols = ("node", "group", "is_connected", "block", "size")
    exploded = prefixes.select(
        *node_cols, F.posexplode("prefix").alias("place", "token")
    )
    return exploded.select(*node_cols, "token", max_match_size)


def _find_candidate_blocks(postings: DataFrame) -> DataFrame:
    """Pair each `node` with every `other_block` that may contain a match.

    Postings are joined on token to per-group summaries first, and then to the blocks of the
    matching groups. This lets members of a connected group skip all of its blocks at once.
    """
    candidates = postings
    other_postings = postings.withColumnsRenamed(
        {"group": "other_group", "block": "other_block"}
    )
    for level, join_keys in (("group", ["token"]), ("block", ["token", "other_group"])):
        summaries = other_postings.groupBy(*join_keys, f"other_{level}").agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("widest_reach"),
            F.count("*").alias("members"),
        )
        size_in_range = F.expr("least_size <= reach AND size <= widest_reach")
        needs_comparison = F.expr(
            f"`{level}` != other_{level} OR (members > 1 AND NOT is_connected)"
        )
        candidates = spread_join(
            candidates,
            summaries,
            join_keys,
            where=size_in_range & needs_comparison,
            like=postings,
        )
        candidates = candidates.drop("least_size", "widest_reach", "members")
    return candidates.select("node", "other_block").distinct()


def passes_filters(left: list, right: list, config: JaccardJoinConfig) -> np.ndarray:
    """Return a mask of the sketch pairs that pass the length filter and every prefix filter."""

    def get_prefixes(rows: list, order: int) -> list[np.ndarray]:
        if not order:
            return [row.prefix for row in rows]
        further_prefixes = (
            np.frombuffer(row.further_prefixes, np.uint32) for row in rows
        )
        return [
            tokens.reshape(config.orders - 1, -1)[order - 1]
            for tokens in further_prefixes
        ]

    numerator, denominator = config.ratio
    left_sizes, right_sizes = np.ix_(
        [row.size for row in left], [row.size for row in right]
    )
    mask = (denominator * left_sizes >= numerator * right_sizes) & (
        denominator * right_sizes >= numerator * left_sizes
    )
    for order in reversed(range(config.orders)):
        if mask.any():
            left_prefixes = get_prefixes(left, order)
            mask &= (
                _intersection_sizes(
                    left_prefixes,
                    left_prefixes if left is right else get_prefixes(right, order),
                )
                > 0
            )
    return mask


def _verify_jaccard(
    left: list, right: list, candidate_mask: np.ndarray, config: JaccardJoinConfig
) -> np.ndarray:
    numerator, denominator = config.ratio
    left_sets = [shingle_set(row.text, config.width) for row in left]
    right_sets = (
        left_sets
        if left is right
        else [shingle_set(row.text, config.width) for row in right]
    )
    intersection = _intersection_sizes(left_sets, right_sets)
    union = (
        np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
        - intersection
    )
    return candidate_mask & (denominator * intersection >= numerator * union)


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return pairwise intersection sizes. If `left is right`, the diagonal is not meaningful."""

    def build_inverted_index(
        sets: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        return (
            tokens[order],
            np.repeat(np.arange(len(sets)), list(map(len, sets)))[order],
        )

    def build_incidence_matrix(
        tokens: np.ndarray, set_ids: np.ndarray, num_sets: int, vocab: np.ndarray
    ) -> np.ndarray:
        span = slice(
            np.searchsorted(tokens, vocab[0]),
            np.searchsorted(tokens, vocab[-1], "right"),
        )
        columns = np.searchsorted(vocab, tokens[span])
        in_vocab = vocab[columns] == tokens[span]
        matrix = np.zeros((num_sets, len(vocab)), np.float32)
        matrix[set_ids[span][in_vocab], columns[in_vocab]] = 1
        return matrix

    left_index = build_inverted_index(left)
    right_index = left_index if left is right else build_inverted_index(right)
    match_counts = np.searchsorted(
        right_index[0], left_index[0], "right"
    ) - np.searchsorted(right_index[0], left_index[0])
    is_first = np.concatenate(([True], left_index[0][1:] != left_index[0][:-1]))
    shared_tokens = left_index[0][is_first & (match_counts > (left is right))]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), _TOKENS_PER_MATMUL):
        batch = shared_tokens[start : start + _TOKENS_PER_MATMUL]
        product = (
            build_incidence_matrix(*left_index, len(left), batch)
            @ build_incidence_matrix(*right_index, len(right), batch).T
        )
        counts += product.astype(np.int64)
    return counts
