from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starkeep.llm import mixing
from starkeep.llm.mixing import ANY, MixtureConfig
from tests.support import as_if_huge, assert_rows, get_physical_plan, rows_of, table

SCHEMA = (
    "doc_id long, text string, domain string, lang string, source string, size long"
)
LEVELS = ("domain", "lang", "source")
LEAVES = {
    ("web", "en", "big"): 9000,
    ("web", "en", "tiny"): 50,
    ("web", "de", "mid"): 4000,
    ("books", "en", "shelf"): 300,
    ("books", None, None): 100,
}


def budgets(spark, config):
    rows = [
        (doc_id, "x", *path, size) for doc_id, (path, size) in enumerate(LEAVES.items())
    ]
    budgets_df = mixing.preview_leaf_budgets(
        table(spark, SCHEMA, rows), LEVELS, F.col("size"), config
    )
    budget_by_path = {tuple(row.path): row.budget for row in budgets_df.collect()}
    return [budget_by_path[path] for path in LEAVES]


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        pytest.param(
            MixtureConfig(tokens=160), [20, 20, 40, 40, 40], id="enough everywhere"
        ),
        pytest.param(
            MixtureConfig({("web",): 9}, tokens=1000, max_epochs=1),
            [400, 50, 450, 50, 50],
            id="a sibling makes up for a leaf",
        ),
        pytest.param(
            MixtureConfig(tokens=4000, max_epochs=2),
            [1500, 100, 1600, 600, 200],
            id="a whole domain falls short",
        ),
        pytest.param(
            MixtureConfig(
                {("books",): 0, (ANY, "en"): 3, ("web", "en", "tiny"): 0}, tokens=400
            ),
            [300, 0, 100, 0, 0],
            id="wildcards and zero weights",
        ),
        pytest.param(
            MixtureConfig(share=5, max_epochs=1.5),
            [13500, 75, 6000, 450, 150],
            id="all fall short",
        ),
    ],
)
def test_unfilled_budget_is_reallocated_to_siblings_before_ancestors(
    spark, mixture, expected
):
    assert budgets(spark, mixture) == expected


def test_each_leaf_samples_full_epochs_then_a_seeded_partial_epoch(spark):
    rng = random.Random(0)
    paths = rng.choices(list(LEAVES), list(LEAVES.values()), k=3000)
    rows = [
        (doc_id, f"text {doc_id}", *path, rng.randint(1, 40))
        for doc_id, path in enumerate(paths)
    ]
    docs_df = table(spark, SCHEMA, rows)
    config = MixtureConfig({("web",): 9}, share=0.7, max_epochs=3)
    leaf_budgets = mixing.preview_leaf_budgets(
        docs_df, LEVELS, F.col("size"), config
    ).collect()

    sample_order_by_path = defaultdict(list)
    for epoch in range(3):
        sort_hash = F.xxhash64(F.lit(0), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for row in docs_df.orderBy(F.shiftrightunsigned(sort_hash, 1)).collect():
            sample_order_by_path[row[2:5]].append((row.doc_id, row.size, epoch))
    expected = []
    for leaf in leaf_budgets:
        remaining_tokens = leaf.budget
        candidates = iter(sample_order_by_path[tuple(leaf.path)])
        while remaining_tokens > 0:
            expected.append(next(candidates))
            remaining_tokens -= expected[-1][1]
    assert {epoch for _, _, epoch in expected} == {0, 1, 2}

    with as_if_huge(spark):
        sampled_df = mixing.mix_documents(
            docs_df.repartition(7), LEVELS, F.col("size"), config
        )
        assert_rows(sampled_df.select("doc_id", "n_tokens", "epoch"), expected)
    assert not any(
        keyword in get_physical_plan(sampled_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (4, "word " * 100_000),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    docs_df = docs_df.withColumns(
        {"epoch": F.lit("x"), "path": F.lit(None).cast("string")}
    )
    token_count = mixing.word_count("text")
    sampled_df = mixing.mix_documents(
        docs_df, ["path"], token_count, MixtureConfig(share=2)
    )
    assert sampled_df.columns == ["doc_id", "text", "path", "n_tokens", "epoch"]
    expected_per_epoch = [(None, 2), (3, 1), (3, 1), (4, 100_000)]
    assert_rows(
        sampled_df.drop("text", "path"),
        [(*row, epoch) for row in expected_per_epoch for epoch in (0, 1)],
    )
    assert not rows_of(mixing.mix_documents(docs_df.limit(0), ["path"], token_count))
