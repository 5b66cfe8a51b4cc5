"""Mix a corpus to target weights using hierarchical token budgets over a tree of sources.

Each node splits its token budget among its children in proportion to their weights. A child's
budget is capped at its capacity, and the shortfall is redistributed to its siblings. A shortfall
moves up to an ancestor's siblings only when the whole subtree is exhausted. Each leaf then samples
its documents in successive seeded epochs until it reaches its budget. Uses only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.tasks import stored
from starkeep.operators.skew import spread_join

ANY = "*"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and token budget for a data mixture.

    `weights` maps a node path, such as ("web", "en"), to its weight relative to its siblings.
    `ANY` is a wildcard for one path component. The pattern with the fewest wildcards takes
    precedence, and unmatched nodes have weight 1. The total budget is `tokens` if set, otherwise
    `share` times the corpus token count. Each leaf is sampled for at most `max_epochs` epochs.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tokens or 0, self.share, self.max_epochs, *self.weights.values())
            < 0
        ):
            raise ValueError("weights, budgets and max_epochs can't be negative")

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first `depth` components of `path`."""
        weight = F.lit(1.0)
        patterns = [pattern for pattern in self.weights if len(pattern) == depth]
        for pattern in sorted(patterns, key=lambda names: -names.count(ANY)):
            matches = F.lit(True)
            for level, name in enumerate(pattern):
                if name != ANY:
                    matches &= path[level].eqNullSafe(name)
            weight = F.when(matches, float(self.weights[pattern])).otherwise(weight)
        return weight


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words as an approximation of the token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_documents(
    docs: DataFrame,
    levels: Sequence[Column | str],
    token_count: Column,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return the rows of `docs` (`doc_id`, `text`), once per `epoch` in which they are sampled.

    `levels` defines a row's path in the source tree, typically domain, language and source. Null is
    treated as a regular value. `token_count` is the row's size, returned as `n_tokens`. Documents
    are never split, so a leaf may exceed its budget by less than one document. Rows without tokens
    are never sampled, and rows with the same id and text are sampled together. Existing `epoch` and
    `n_tokens` columns are overwritten.
    """
    rows = _add_sampling_columns(docs, levels, token_count)
    doc_sizes = stored(rows.drop("row"), "sizes").filter("n_tokens > 0")
    budgets = stored(_compute_leaf_budgets(doc_sizes, len(levels), config), "budgets")
    plan = budgets.join(
        _find_sampling_cutoffs(doc_sizes, budgets, config), "path", "left"
    )
    plan = stored(
        plan.select("path", "full_epochs", "last_ticket").hint("rebalance"), "plan"
    )
    is_in_partial_epoch = F.coalesce(
        _sampling_key(config) <= F.col("last_ticket"), F.lit(False)
    )
    num_epochs = F.when(
        F.col("n_tokens") > 0, F.col("full_epochs") + is_in_partial_epoch.cast("int")
    )
    sampled = spread_join(rows, plan, ["path"], like=doc_sizes).select(
        F.col("row").dropFields("epoch", "n_tokens").alias("row"),
        "n_tokens",
        F.posexplode(F.array_repeat(F.lit(0), num_epochs)).alias("epoch", "filler"),
    )
    return sampled.select("row.*", "n_tokens", "epoch")


def preview_leaf_budgets(
    docs: DataFrame,
    levels: Sequence[Column | str],
    token_count: Column,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Preview `mix_documents`: each leaf's `path`, `documents`, `available` tokens and `budget`."""
    doc_sizes = _add_sampling_columns(docs, levels, token_count).filter("n_tokens > 0")
    return _compute_leaf_budgets(doc_sizes, len(levels), config)


def _add_sampling_columns(
    docs: DataFrame, levels: Sequence[Column | str], token_count: Column
) -> DataFrame:
    level_cols = (F.col(level) if isinstance(level, str) else level for level in levels)
    return docs.select(
        F.array(*(col.cast("string") for col in level_cols)).alias("path"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        token_count.cast("long").alias("n_tokens"),
        F.struct("*").alias("row"),
    )


def _compute_leaf_budgets(
    doc_sizes: DataFrame, depth: int, config: MixtureConfig
) -> DataFrame:
    agg_exprs = F.count("*").alias("documents"), F.sum("n_tokens").alias("available")
    leaves = stored(doc_sizes.groupBy("path").agg(*agg_exprs), "leaves")
    weights = [config.weight(F.col("path"), level + 1) for level in range(depth)]
    active_leaves = leaves.filter(F.array_min(F.array(*weights)) > 0)

    def compute_capacities(level: int) -> DataFrame:
        capacity = F.sum(F.floor(F.col("available") * config.max_epochs)).alias(
            "capacity"
        )
        return active_leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(
            capacity
        )

    total_budget = (
        F.sum("available") * config.share
        if config.tokens is None
        else F.lit(config.tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    for level, weight in enumerate(weights):
        children = compute_capacities(level + 1).withColumns(
            {"weight": weight, "parent": F.slice("path", 1, level)}
        )
        budgets = _allocate_child_budgets(
            children.join(budgets.toDF("parent", "parent_budget"), "parent")
        )
    return (
        leaves.join(budgets, "path", "left")
        .withColumn("budget", F.round(F.zeroifnull("budget")).cast("long"))
        .withColumn("full_epochs", F.expr("int(budget div available)"))
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Set each child's budget to its weight times the parent's rate, capped at its capacity.

    This is weighted water-filling. Assuming the children with the least capacity per weight are
    saturated, the remaining budget implies a rate per unit of weight for the others. The highest
    such rate is the one at which the child budgets sum to the parent's.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = sibling_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_budget = F.col("parent_budget") - F.zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    with_rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    budget = F.least(
        F.col("capacity"), F.col("weight") * F.max("rate").over(sibling_window)
    )
    return with_rates.select("path", budget.alias("budget"))


def _sampling_key(config: MixtureConfig) -> Column:
    """Return a row's pseudorandom sort key for the final, partial epoch of its leaf."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "full_epochs", "row_hash"), 1
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Find the sampling key at which each leaf's partial epoch reaches the budget.

    To avoid sorting a whole leaf, its n keys are bucketed into about sqrt(n) ranges. Cumulative
    token counts identify the bucket containing the cutoff, and only that bucket is sorted.
    """

    def sum_preceding_tokens(order_col: str) -> Column:
        window = Window.partitionBy("path").orderBy(order_col)
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy("path", "missing", order_col).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        remaining = totals.withColumn(
            "missing", F.col("missing") - sum_preceding_tokens(order_col)
        )
        return remaining.filter("missing BETWEEN 1 AND n_tokens").drop("n_tokens")

    keyed_docs = spread_join(doc_sizes, budgets, ["path"]).select(
        "path",
        "n_tokens",
        (F.col("budget") % F.col("available")).alias("missing"),
        _sampling_key(config).alias("last_ticket"),
        F.floor(_sampling_key(config) / 2.0**63 * F.sqrt("documents")).alias("range"),
    )
    cutoff_buckets = stored(
        find_cutoff(keyed_docs, "range").hint("rebalance"), "last-ranges"
    )
    cutoff_candidates = spread_join(
        keyed_docs.drop("missing"), cutoff_buckets, ["path", "range"]
    )
    return find_cutoff(cutoff_candidates, "last_ticket").select("path", "last_ticket")
