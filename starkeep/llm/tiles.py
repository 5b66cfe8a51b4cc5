"""Tiled pairwise comparison that avoids materializing one row per pair.

Potentially similar items are partitioned into blocks of bounded size. A tile pairs two blocks, or
a block with itself, and one task compares its items as a matrix. A group of any size can therefore
be distributed across as many tasks as needed. Each tile is processed in two passes: compact
sketches prune most pairs, then full content is fetched only for items in the remaining candidate
pairs. A tile outputs one row per item.

An item is a `node` (a unique long) representing `copies` identical rows, whose minimum id is
`first_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.tasks import map_groups, stored
from starkeep.operators.components import find_connected_components
from starkeep.operators.skew import spread_join

# Takes a tile's left and right rows and returns a boolean matrix of candidate pairs.
CandidateFilter = Callable[[list, list], np.ndarray]
# Takes the same rows plus the candidate matrix and returns a boolean matrix of verified pairs.
PairVerifier = Callable[[list, list, np.ndarray], np.ndarray]

_TILE = ("low_block", "high_block")
_SHORTLISTED = (
    "low_block long, high_block long, block long, node long, first_id long, copies long, "
    "place int, passed binary"
)
_LINKED = (
    "node long, first_id long, n_links long, hub struct<first_id: long, node: long>, "
    "partner_ids array<long>"
)


def with_slices(items_df: DataFrame, group: str, share: Column) -> DataFrame:
    """Add `slices`, the block count for an item's group, and `slice`, the item's block index.

    `share` is the fraction of a block's capacity that the item uses.
    """
    slice_counts_df = items_df.groupBy(group).agg(F.ceil(F.sum(share)).alias("slices"))
    large_groups_df = stored(
        slice_counts_df.filter(F.col("slices") > 1).hint("rebalance"), "large-groups"
    )
    n_slices = F.coalesce("slices", F.lit(1))
    return spread_join(items_df, large_groups_df, [group], "left").withColumns(
        {"slices": n_slices, "slice": F.pmod(F.xxhash64("node"), n_slices)}
    )


def shortlisted(visits: DataFrame, screen: CandidateFilter) -> DataFrame:
    """Return the items in each tile that have at least one candidate pair according to `screen`.

    Each row of `visits` holds an item, its sketch, its `block`, and the `other_block` to compare
    against. Left-side output rows include a bitmap of their candidates.
    """

    def filter_tile(rows: Iterator[Any]) -> Iterator[tuple]:
        left, right = _split_tile_sides(rows)
        if not left or not right:
            return
        pair_mask = screen(left, right)
        if left is right:
            pair_mask = np.triu(pair_mask, 1)
        has_candidate = (
            pair_mask.any(axis=1) | pair_mask.any(axis=0)
            if left is right
            else pair_mask.any(axis=1)
        )
        for index in np.flatnonzero(has_candidate):
            yield *left[index][:6], index, np.packbits(pair_mask[index]).tobytes()
        for index in np.flatnonzero(pair_mask.any(axis=0)) if left is not right else ():
            yield *right[index][:6], index, None

    leading_cols = ("block", "node", "first_id", "copies")
    tiled_df = visits.select(
        F.least("block", "other_block").alias("low_block"),
        F.greatest("block", "other_block").alias("high_block"),
        *leading_cols,
        *visits.drop("other_block", *leading_cols).columns,
    )
    return stored(
        map_groups(tiled_df, _TILE, ["node"], filter_tile, _SHORTLISTED), "shortlists"
    )


def verify_candidates(
    candidates_df: DataFrame, contents_df: DataFrame, verify: PairVerifier, pairs: bool
) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked item.

    `contents_df` must have one row per node. Each output row has the item's `n_links` within the
    tile, counting copies, and a `hub`, the root of its connected component in that tile. If
    `pairs` is true, each link is listed in the `partner_ids` of one of its endpoints.
    """

    def verify_tile(rows: Iterator[Any]) -> Iterator[tuple]:
        left, right = _split_tile_sides(rows)
        bitmaps = np.frombuffer(b"".join(row.passed for row in left), np.uint8)
        pair_mask = np.unpackbits(bitmaps.reshape(len(left), -1), axis=1).view(bool)
        link_mask = verify(left, right, pair_mask[:, [row.place for row in right]])
        items = left if left is right else left + right
        endpoints = np.nonzero(link_mask)
        yield from _aggregate_links(
            items, endpoints[0], endpoints[1] + len(items) - len(right), pairs
        )

    tiled_df = candidates_df.join(contents_df, "node")
    return stored(map_groups(tiled_df, _TILE, ["node"], verify_tile, _LINKED), "links")


def components(links_df: DataFrame) -> DataFrame:
    """Return each linked `node`, its `n_links`, and its component's `master_id` and `group_size`."""
    vertex = F.struct("first_id", "node").alias("a")
    link_counts_df = links_df.groupBy(vertex).agg(F.sum("n_links").alias("n_links"))
    components_df = find_connected_components(
        link_counts_df.select("a"), links_df.select(vertex, F.col("hub").alias("b"))
    )
    return components_df.join(link_counts_df, "a").select(
        "a.node", "n_links", "master_id", "group_size"
    )


def with_components(
    df: DataFrame, id_col: str, nodes_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add `component_id`, the minimum id in a row's component, and its link count `n_links`.

    Rows are joined to nodes on `digest`. Unmatched rows form singleton components.
    """
    node_components_df = nodes_df.join(components(links_df), "node", "left").select(
        "digest",
        F.coalesce("master_id.first_id", "first_id").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    joined_df = spread_join(
        df,
        stored(node_components_df.filter("n_links > 0"), "classes"),
        ["digest"],
        "left",
    )
    return joined_df.withColumns(
        {
            "component_id": F.coalesce("component_id", id_col),
            "n_links": F.zeroifnull("n_links"),
        }
    )


def to_id_pairs(links_df: DataFrame) -> DataFrame:
    """Return one (`low_id`, `high_id`) row per link."""
    pairs_df = links_df.select("first_id", F.explode("partner_ids").alias("partner_id"))
    return pairs_df.select(
        F.least(*pairs_df).alias("low_id"), F.greatest(*pairs_df).alias("high_id")
    )


def _split_tile_sides(rows: Iterator[Any]) -> tuple[list, list]:
    """Split a tile into left and right rows. A self-comparison returns the same list twice."""
    items = list(rows)
    low = items[0].low_block
    high = items[0].high_block
    if low == high:
        return items, items
    return [row for row in items if row.block == low], [
        row for row in items if row.block == high
    ]


def _aggregate_links(
    items: Sequence[Any], a: np.ndarray, b: np.ndarray, pairs: bool
) -> Iterator[tuple]:
    """Yield each linked item with its link count, component root and, if `pairs`, neighbour ids.

    `a` and `b` are the link endpoints as indices into `items`. `a` must be sorted ascending.
    """
    copies = np.array([item.copies for item in items])
    n_links = np.bincount(a, copies[b], len(items)) + np.bincount(
        b, copies[a], len(items)
    )
    roots = np.arange(len(items))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    for index in np.flatnonzero(n_links):
        item, root = items[index], items[roots[index]]
        neighbours = b[slice(*np.searchsorted(a, [index, index + 1]))] if pairs else ()
        neighbour_ids = [items[neighbour].first_id for neighbour in neighbours]
        yield item.node, item.first_id, int(n_links[index]), (
            root.first_id,
            root.node,
        ), neighbour_ids
