"""Edit-distance similarity self-join that avoids comparing all pairs of strings.

Candidate pairs come from two exact methods:

* Covering signatures (Pagh, 2016). Characters are hashed into classes, and a signature is the
  string with about half of the classes masked out. The masks are chosen so that, whichever
  characters the edits involve, one mask removes them all and both strings get the same signature.
  Two edits need 31 signatures. A bucket with too many strings, e.g. because of a long common
  prefix, is split again by a second set of signatures with different character classes.
* Deletion variants (Bocek, Hunt and Stiller, 2007) are the fallback for buckets that are still
  oversized. They cost hundreds of rows per string, but only near-duplicates share a variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.operators.skew import repartition_by_key, with_size_stats, spread_join
from starkeep.sources.scratch import materialize

# Maximum size of a signature bucket whose strings are compared pairwise.
CROWDED = 32

# Multipliers that hash code points into character classes, one per set of signatures.
_DEALS = (1, 3)
_FIRST_CLASS_LETTER = ord("A")


def near_duplicates(
    df: DataFrame, block: Sequence[str], text_col: str, max_edits: int = 2
) -> DataFrame:
    """Return each pair of distinct strings in the same block within `max_edits` edits, once.

    An edit inserts, deletes or substitutes a code point. The result has the blocking columns,
    `text_a`, `text_b` and `edits`, with `text_a` < `text_b`. Rows with a null string or blocking
    key are ignored.
    """
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    distinct_texts = (
        df.dropna(subset=[*block, text_col])
        .select(F.struct(*block), text_col)
        .distinct()
    )
    items = distinct_texts.toDF("block", "text").withColumn(
        "item", F.monotonically_increasing_id()
    )
    items = materialize(items, "texts")
    text_pairs = candidates = materialize(
        _candidate_pairs(items, max_edits), "candidates"
    )
    for side in ("a", "b"):
        side_items = items.toDF(f"block_{side}", f"text_{side}", side)
        text_pairs = spread_join(text_pairs, side_items, [side], like=candidates)
    distances = text_pairs.filter(F.col("block_a") == F.col("block_b")).select(
        "block_a.*",
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
        F.levenshtein("text_a", "text_b", max_edits).alias("edits"),
    )
    return distances.filter(F.col("edits") >= 0)


def _candidate_pairs(items: DataFrame, max_edits: int) -> DataFrame:
    candidate_dfs = []
    remaining = items.withColumn("buckets", F.array(F.xxhash64("block")))
    for multiplier in _DEALS:
        signatures = _split_buckets_by_signature(remaining, max_edits, multiplier)
        pairs, oversized = _pairs_in_buckets(signatures)
        candidate_dfs.append(pairs)
        if oversized.isEmpty():
            break
        members = spread_join(
            signatures, with_size_stats(oversized, "crowded"), ["bucket"], "left_semi"
        )
        # The list is bounded: a string is in at most as many buckets as it has signatures.
        buckets = members.groupBy("item").agg(F.collect_list("bucket").alias("buckets"))
        remaining = materialize(items.join(buckets, "item"), "crowded-texts")
    else:
        variants = materialize(_deletion_variants(remaining, max_edits), "variants")
        matches = spread_join(
            variants.toDF("bucket", "a"), variants.toDF("bucket", "b"), ["bucket"]
        )
        candidate_dfs.append(matches.drop("bucket"))
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter(F.col("a") < F.col("b"))
        .distinct()
    )


def _pairs_in_buckets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the item pairs within each bucket, up to the size limit, and the oversized buckets."""
    # Pair each item with the preceding ones in its bucket. One row past the limit marks the bucket
    # as oversized; Spark drops later rows before the shuffle, so no task receives them all.
    window = (
        Window.partitionBy("bucket")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = signatures.withColumns(
        {
            "place": F.row_number().over(window),
            "met": F.collect_list("item").over(window),
        }
    )
    ranked = materialize(
        ranked.filter(F.col("place").between(2, CROWDED + 1)), "meetings"
    )
    pairs = ranked.select(F.explode("met").alias("a"), F.col("item").alias("b"))
    return pairs, ranked.filter(F.col("place") > CROWDED).select("bucket")


def _split_buckets_by_signature(
    items: DataFrame, max_edits: int, multiplier: int
) -> DataFrame:
    """Split each of an item's `buckets` by each of its signatures."""
    # Classes and masks are the non-zero bit vectors of length 2 * max_edits + 1, and a mask
    # removes the classes that are orthogonal to it. The edits involve at most 2 * max_edits
    # classes, so some mask is always orthogonal to all of them.
    vectors = range(1, 2 ** (2 * max_edits + 1))
    letters = {vector: chr(_FIRST_CLASS_LETTER + vector - 1) for vector in vectors}
    masked_classes = [
        "".join(
            letters[vector]
            for vector in vectors
            if (vector & mask).bit_count() % 2 == 0
        )
        for mask in vectors
    ]
    classes = F.transform(
        F.split("text", ""),
        lambda char: F.char(
            F.ascii(char) * multiplier % len(vectors) + _FIRST_CLASS_LETTER
        ),
    )
    signatures = [
        F.xxhash64(F.lit(index), F.translate("classes", masked_letters, ""))
        for index, masked_letters in enumerate(masked_classes)
    ]
    return (
        repartition_by_key(items, "item")
        .withColumn("classes", F.array_join(classes, ""))
        .select("item", "buckets", F.explode(F.array(*signatures)).alias("signature"))
        .select("item", "signature", F.explode("buckets").alias("bucket"))
        .select(F.xxhash64("bucket", "signature").alias("bucket"), "item")
    )


def _deletion_variants(items: DataFrame, max_edits: int) -> DataFrame:
    # Delete from left to right; the position past the end of the string means no deletion.
    variants = repartition_by_key(items, "item").withColumn("position", F.lit(1))
    for _ in range(max_edits):
        positions = F.explode(F.sequence("position", F.length("text") + 1))
        variants = variants.withColumn("position", positions)
        variants = variants.withColumn(
            "text", F.overlay("text", F.lit(""), "position", 1)
        )
    return variants.select(
        F.xxhash64("block", "text").alias("bucket"), "item"
    ).distinct()
