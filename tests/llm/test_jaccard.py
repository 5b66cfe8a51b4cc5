from __future__ import annotations

import random
import re
from itertools import combinations
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.llm import jaccard, queries, queries_sql, tiles
from starkeep.llm.jaccard import JaccardJoinConfig
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_equals_sql,
    brute_force_components,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import as_if_huge, assert_rows, get_data_folder, table


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def are_similar(a, b, threshold):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= round(100 * threshold) * (
        len(a) + len(b) - overlap
    )


def compute_expected_components(rows, config):
    shingle_sets = [shingles(text, config.width) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    components = brute_force_components(
        ids,
        lambda a, b: are_similar(shingle_sets[a], shingle_sets[b], config.threshold),
    )
    return [
        (doc_id, len(shingle_set), *result)
        for doc_id, shingle_set, result in zip(ids, shingle_sets, components)
    ]


def corpus():
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(90)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(30)
    ]
    texts += [
        " ".join(words(rng, rng.randrange(1, 30), vocabulary=3)) for _ in range(60)
    ]
    edit_chain = [generate_text(rng, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts += [
        *edit_chain,
        long_text,
        replace_random_words(rng, long_text, 50),
        None,
        "",
        " \t\n",
        "",
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    texts += ["a b", base_text.upper()]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, boilerplate),
        (None, base_text),
        (-(2**62), edit_chain[7]),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(3, 0.9, count_bits=12, block_shingles=8000),
        JaccardJoinConfig(5, 0.8, orders=2, count_bits=4),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rows = corpus()
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"node": F.lit("x"), "digest": F.lit(1)}
    )
    clusters_df = jaccard.cluster_near_duplicates(docs_df, join, count_links=True)
    assert_rows(clusters_df, compute_expected_components(rows, join))


def test_large_cluster_limits_block_comparisons_without_missing_members(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 200)
    near_duplicates = [
        replace_random_words(rng, base_text, 1 if i > 25 else rng.randint(3, 6))
        for i in range(900)
    ]
    rows = [*corpus(), *enumerate(near_duplicates, 1000)]
    config = JaccardJoinConfig(3, 0.9, count_bits=16, block_shingles=8000)
    with mock.patch.object(tiles, "shortlisted", wraps=tiles.shortlisted) as spy:
        clusters_df = jaccard.cluster_near_duplicates(
            table(spark, TEXT_SCHEMA, rows), config
        )
    assert_rows(
        clusters_df, (row[:3] for row in compute_expected_components(rows, config))
    )
    # The near-duplicates span 75 blocks. Without pruning, each would be compared against every block.
    assert sum(call.args[0].count() for call in spy.call_args_list) < 15 * len(rows)


def test_pairs_and_membership_are_complete_when_all_keys_are_hot(spark):
    rows = [row for row in dict(corpus()).items() if row[0] is not None]
    config = JaccardJoinConfig(2, 0.7, count_bits=12, block_shingles=8000)
    canonical_ids = {
        shingles(text, 2): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    with as_if_huge(spark):
        pairs_df, members_df = jaccard.find_similar_pairs(
            table(spark, TEXT_SCHEMA, rows), config
        )
    similar_pairs = (
        pair for pair in combinations(canonical_ids, 2) if are_similar(*pair, 0.7)
    )
    assert_rows(
        pairs_df, (sorted(map(canonical_ids.get, pair)) for pair in similar_pairs)
    )
    doc_shingles = ((doc_id, shingles(text, 2)) for doc_id, text in rows)
    assert_rows(
        members_df,
        (
            (doc_id, canonical_ids[shingle_set])
            for doc_id, shingle_set in doc_shingles
            if shingle_set
        ),
    )


def test_dedup_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, f"{ten_words} k l"),
        (4, None),
        (5, ""),
        (None, ten_words),
    ]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumn("row", F.lit(7))
    deduplicated_df = jaccard.drop_near_duplicates(
        docs_df, JaccardJoinConfig(1, 0.9, count_bits=8)
    )
    assert_rows(deduplicated_df, [(*rows[i], 7) for i in (0, 3, 4, 5, 6)])


def test_prefix_filter_requires_shared_token_in_every_ordering():
    def make_sketch(size, first_prefix, *further_prefixes):
        packed = np.array(further_prefixes, np.uint32).tobytes()
        return SimpleNamespace(
            size=size, prefix=np.array([first_prefix]), further_prefixes=packed
        )

    candidates = [
        (9, 1, 2, 3),
        (9, 0, 2, 3),
        (9, 1, 0, 3),
        (9, 1, 2, 0),
        (9, 1, 3, 2),
        (5, 1, 2, 3),
    ]
    right_sketches = [make_sketch(*candidate) for candidate in candidates]
    mask = jaccard.passes_filters(
        [make_sketch(9, 1, 2, 3)], right_sketches, JaccardJoinConfig()
    )
    assert mask.tolist() == [[True, False, False, False, False, False]]


def test_empty_input_returns_no_clusters(spark):
    assert_rows(
        jaccard.cluster_near_duplicates(
            table(spark, TEXT_SCHEMA), JaccardJoinConfig(count_bits=8)
        ),
        [],
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_data_folder("sf0.01")
    assert_equals_sql(
        queries.jaccard_classes(spark, data_dir),
        queries_sql.JACCARD_CLUSTERS_SQL,
        data_dir,
    )
