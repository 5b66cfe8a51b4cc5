from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.llm import recipe, toxicity
from starkeep.llm.linear import fit_logistic, sigmoid
from starkeep.llm.toxicity import TrainingConfig
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import assert_rows, get_data_folder, get_physical_plan, table

CATEGORIES = ("insult", "threat", "toxic")
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def labelled(seed, count):
    """Generate synthetic texts and labels, using placeholder tokens for insults and threats."""
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(count):
        insult, threat = rng.random() < 0.2, rng.random() < 0.15
        toxic_tokens = [f"grr{rng.randrange(4)}" for _ in range(3 * insult)]
        toxic_tokens += [f"boo{rng.randrange(4)}" for _ in range(3 * threat)]
        texts.append(
            (doc_id, " ".join([generate_text(rng, rng.randint(20, 90)), *toxic_tokens]))
        )
        labels.append((doc_id, int(insult), int(threat), int(insult or threat)))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = labelled(0, 600)
    texts += [texts[0], (None, "grr1"), (700, None), (701, "grr1 grr2")]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (700, 1, 1, 1),
        (701, None, 0, 0),
        (999, 1, 1, 1),
    ]
    docs_df = table(spark, TEXT_SCHEMA, texts).withColumn("toxic", F.lit("clash"))
    return toxicity.train_chain(docs_df, table(spark, LABEL_SCHEMA, labels), CATEGORIES)


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 6))
    labels = rng.random(500) < sigmoid(features @ np.arange(6))
    weights = fit_logistic(features, labels, 2.0, prior=1.0)
    gradient = features.T @ (sigmoid(features @ weights) - labels) + 2 * (weights - 1)
    assert np.abs(gradient).max() < 0.01


def test_category_predictions_generalize_and_feed_final_classifier(spark, chain):
    texts, labels = labelled(1, 300)
    scored_df = toxicity.score_documents(
        table(spark, TEXT_SCHEMA, texts), chain
    ).orderBy("doc_id")
    probabilities = np.array(
        scored_df.select("p_insult", "p_threat", "p_toxic").collect()
    )
    is_correct = (probabilities > chain.thresholds) == np.array(labels)[:, 1:]
    assert is_correct.mean(axis=0).min() > 0.97
    assert (chain.links[-1].chain_weights[1:] > 1).all()


def test_downstream_models_train_on_out_of_fold_predictions(spark):
    """Random labels can be memorized, but out-of-fold predictions must not correlate with them."""
    rng, (texts, _) = random.Random(0), labelled(0, 200)
    random_labels = [(doc_id, *[rng.randrange(2)] * 3) for doc_id, _ in texts]
    with mock.patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as spy:
        toxicity.train_chain(
            table(spark, TEXT_SCHEMA, texts),
            table(spark, LABEL_SCHEMA, random_labels),
            CATEGORIES,
        )
    _, chain_features, targets, *_ = spy.call_args.args
    assert abs(np.corrcoef(chain_features[:, 1], targets)[0, 1]) < 0.3


@pytest.mark.parametrize(
    "bounds", [TrainingConfig(max_rows=50), TrainingConfig(max_entries=2000)]
)
def test_training_sample_respects_size_limits(spark, bounds):
    texts, labels = labelled(0, 200)
    docs_df = table(spark, TEXT_SCHEMA, texts)
    labels_df = table(spark, LABEL_SCHEMA, labels)
    with mock.patch.object(toxicity, "_fit_link", wraps=toxicity._fit_link) as spy:
        toxicity.train_chain(docs_df, labels_df, CATEGORIES, bounds)
    features, _, targets, *_ = spy.call_args.args
    assert 20 < len(targets) <= min(bounds.max_rows, 50)
    assert len(features.values) <= bounds.max_entries


def test_edge_case_rows_are_scored_once_without_truncation(spark, chain):
    long_text = generate_text(random.Random(0), 60_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "w1 w2"),
        (3, long_text),
        (4, "w3"),
        (4, "w3"),
    ]
    rows = [
        *clean_rows,
        (5, long_text + " grr1 boo2" * 600),
        (6, "GRR1, grr2 grr0!"),
        (None, "boo1 " * 3),
    ]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"rejected": F.lit(7), "row": F.lit(8)}
    )
    filtered_df = toxicity.drop_rejected(docs_df, chain)
    assert_rows(filtered_df, ((*row, 7, 8) for row in clean_rows))
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_untrained_chain_rejects_nothing(spark):
    untrained = toxicity.train_chain(
        table(spark, TEXT_SCHEMA), table(spark, LABEL_SCHEMA), CATEGORIES
    )
    docs_df = table(spark, TEXT_SCHEMA, [(1, "grr1")])
    assert_rows(toxicity.drop_rejected(docs_df, untrained), [(1, "grr1")])
    assert_rows(toxicity.drop_rejected(docs_df.limit(0), untrained), [])


def test_precision_and_recall_on_held_out_documents(spark):
    docs_df, labels_df = (
        recipe.table(spark, get_data_folder("sf0.1"), n)
        for n in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 > 0").withColumn(
        "junk", 1 - F.col("quality")
    )
    model = toxicity.train_chain(docs_df, train_labels_df, recipe.TOXICITY_CATEGORIES)
    held_out_df = toxicity.score_documents(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    toxic, rejected = np.array(
        held_out_df.select("toxic", "rejected").collect(), bool
    ).T
    assert toxic[rejected].mean() > 0.95 and rejected[toxic].mean() > 0.9
