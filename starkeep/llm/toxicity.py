"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted sequentially. Each model takes the text's word features and the predicted
probabilities of the preceding categories (Read et al., "Classifier chains", 2011). Training uses
out-of-fold probabilities to avoid label leakage, so later models weight them according to their
accuracy on unseen text. The same out-of-fold predictions are used to tune the decision thresholds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.linear import SparseMatrix, fit_logistic, sigmoid
from starkeep.llm.tasks import bounded_sample, map_rows, stored
from starkeep.llm.texts import hash_words, shingle_set

FEATURES = 1 << 22

_WORD = re.compile(r"\w+|[^\w\s.,]+")
# Longer words also emit a prefix of this length as a stem, so inflected forms share a feature.
_STEM_BYTES = 6
# The bias and chain features are few and have ample support, so they are only lightly regularized.
_DENSE_PENALTY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the chain on a random sample of the labeled rows.

    The sample is capped at `max_rows` untruncated texts and `max_entries` nonzero word and stem
    features in total. Each model uses the `vocabulary` most discriminative features.
    """

    max_rows: int = 20_000
    max_entries: int = 8_000_000
    vocabulary: int = 500
    folds: int = 4
    penalty: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class CategoryModel:
    """One category's weights for the sorted `words`, the bias and the preceding categories."""

    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray

    def weight_table(self) -> np.ndarray:
        table = np.zeros(FEATURES, np.float32)
        table[self.words] = self.word_weights
        return table


@dataclass(frozen=True)
class ClassifierChain:
    """A model and a decision threshold per category. The last category determines rejection."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]
    thresholds: tuple[float, ...]


def extract_word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word and stem indices of a text and their length-normalized counts.

    Normalization is sublinear, so a few toxic words can flag a short text but not a very long one.
    """
    words = " ".join(_WORD.findall((text or "").lower())).encode().split()
    stems = [word[:_STEM_BYTES] for word in words if len(word) > _STEM_BYTES]
    hashes = np.concatenate((hash_words(words), ~hash_words(stems))) % np.uint64(
        FEATURES
    )
    indices, counts = np.unique(hashes.astype(np.int32), return_counts=True)
    return indices, (counts / (len(words) + 50) ** 0.75).astype(np.float32)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, and 0 or 1 per category).

    Rows with a null id or label are dropped, and an id with multiple labels takes the maximum.
    Near-duplicates are removed to prevent leakage between folds. A category without positive
    examples is never predicted.
    """
    examples = _sample_training_examples(docs, labels, categories, training)
    features, targets = _collect_training_data(examples, len(categories), training)
    fold_ids = np.arange(len(targets)) % training.folds
    chain_features = np.ones((len(targets), 1))
    models, thresholds = [], []
    for positive in targets.T:
        oof_probs = np.zeros(len(targets))
        for fold in range(training.folds):
            model = _fit_link(
                features, chain_features, positive, fold_ids != fold, training
            )
            margins = (
                features @ model.weight_table() + chain_features @ model.chain_weights
            )
            oof_probs[fold_ids == fold] = sigmoid(margins[fold_ids == fold])
        models.append(
            _fit_link(features, chain_features, positive, fold_ids >= 0, training)
        )
        thresholds.append(_best_f1_threshold(oof_probs, positive))
        chain_features = np.column_stack((chain_features, oof_probs))
    return ClassifierChain(tuple(categories), tuple(models), tuple(thresholds))


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `p_<category>` probability column per category and a `rejected` flag to `docs`.

    Texts that are null or have no words score 0 and are not rejected. Each row is scored
    independently, including duplicates. Existing columns with the same names are replaced.
    """
    weight_tables: list[np.ndarray] = []

    @F.udf("array<double>", useArrow=True)
    def predict_probabilities(text: str | None) -> list[float]:
        if not weight_tables:
            weight_tables.extend(model.weight_table() for model in chain.links)
        indices, values = extract_word_features(text)
        chain_features = [1.0]
        for model, table in zip(chain.links, weight_tables):
            margin = table[indices] @ values + model.chain_weights @ chain_features
            chain_features.append(float(sigmoid(margin)) if len(indices) else 0.0)
        return chain_features[1:]

    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    scores = predict_probabilities.asNondeterministic()("text").alias("scores")
    result_cols = {
        f"p_{name}": F.col("scores")[i] for i, name in enumerate(chain.categories)
    }
    result_cols["rejected"] = F.element_at("scores", -1) > chain.thresholds[-1]
    scored = docs.drop(*result_cols).select(F.struct("*").alias("row"), scores)
    return scored.select(
        "row.*", *(column.alias(name) for name, column in result_cols.items())
    )


def drop_rejected(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Filter out the documents that the chain rejects, preserving the input columns."""
    scored = score_documents(
        docs.select("text", F.struct("*").alias("document")), chain
    )
    return scored.filter("NOT rejected").select("document.*")


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Return each sampled text's word features, labels and random sort key (`ticket`)."""

    def featurize(rows: Iterator[Any]) -> Iterator[tuple]:
        for sort_key, targets, text in rows:
            indices, values = extract_word_features(text)
            if len(indices):
                minhash = shingle_set(text, 5).view(np.int64).min()
                yield sort_key, targets, minhash, len(
                    indices
                ), indices.tobytes(), values.tobytes()

    targets = F.array(*(F.max(name).cast("int") for name in categories)).alias("truth")
    sample_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    doc_labels = (
        labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(targets)
    )
    sampled_labels = F.broadcast(
        bounded_sample(doc_labels, sample_hash, training.max_rows)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    sort_key = F.xxhash64(sample_hash, "text").alias("ticket")
    schema = "ticket long, truth array<int>, family long, entries int, places binary, values binary"
    featurized = map_rows(texts.select(sort_key, "truth", "text"), featurize, schema)
    deduplicated = featurized.groupBy("family", "truth").agg(
        F.min(F.struct("*")).alias("first")
    )
    return stored(deduplicated.select("first.*"), "examples")


def _collect_training_data(
    examples: DataFrame, num_categories: int, training: TrainingConfig
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect a feature matrix and one label column per category, up to the configured limits."""
    sizes = (
        examples.select("ticket", "entries").orderBy("ticket").take(training.max_rows)
    )
    totals = accumulate(row.entries for row in sizes)
    selected = [
        row for row, total in zip(sizes, totals) if total <= training.max_entries
    ]
    row_nnz = np.array([row.entries for row in selected], np.int64)
    rows = np.repeat(np.arange(len(row_nnz), dtype=np.int32), row_nnz)
    row_ends = row_nnz.cumsum()
    columns = np.zeros_like(rows)
    values = np.zeros(len(rows), np.float32)
    targets = np.zeros((len(row_nnz), num_categories), bool)
    index_by_key = {row.ticket: row_index for row_index, row in enumerate(selected)}
    for row in examples.filter(
        F.col("ticket") <= max(index_by_key, default=None)
    ).toLocalIterator():
        row_index = index_by_key[row.ticket]
        row_slice = slice(row_ends[row_index] - row.entries, row_ends[row_index])
        columns[row_slice] = np.frombuffer(row.places, np.int32)
        values[row_slice] = np.frombuffer(row.values, np.float32)
        targets[row_index] = row.truth
    return SparseMatrix(rows, columns, values, (len(row_nnz), FEATURES)), targets


def _select_discriminative_words(
    features: SparseMatrix, positive: np.ndarray, used: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words most significantly associated with positive rows, and their log ratios."""
    doc_freqs = features.column_counts(used & positive), features.column_counts(
        used & ~positive
    )
    words = np.flatnonzero(doc_freqs[0] > 1)
    # Long texts are more likely to contain any given word, so base the class prior on word counts.
    prior = (doc_freqs[0].sum() + 1) / (doc_freqs[0].sum() + doc_freqs[1].sum() + 2)
    pos_counts, neg_counts = (counts[words] for counts in doc_freqs)
    rate = (pos_counts + prior) / (pos_counts + neg_counts + 1)
    scores = pos_counts * np.log(rate / prior) + neg_counts * np.log(
        (1 - rate) / (1 - prior)
    )
    log_ratios = np.log(rate / (1 - rate) * (1 - prior) / prior)
    top_indices = np.sort(
        np.argsort(np.where(log_ratios > 0, -scores, 0), kind="stable")[:limit]
    )
    return words[top_indices], log_ratios[top_indices]


def _fit_link(
    features: SparseMatrix,
    known: np.ndarray,
    positive: np.ndarray,
    used: np.ndarray,
    training: TrainingConfig,
) -> CategoryModel:
    """Fit one category's model on the rows selected by the `used` mask.

    Word features are scaled by their log-count ratios (Wang and Manning, 2012). `known` holds the
    chain features: the bias column and the probabilities of the preceding categories.
    """
    words, log_ratios = _select_discriminative_words(
        features, positive, used, training.vocabulary
    )
    word_features = features.only_columns(words)
    entry_mask = used[word_features.rows]
    columns = word_features.columns[entry_mask]
    dense = known[used]
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    design_matrix = SparseMatrix(
        np.concatenate(
            ((np.cumsum(used) - 1)[word_features.rows[entry_mask]], dense_rows)
        ),
        np.concatenate((columns, dense_columns + len(words))),
        np.concatenate(
            (word_features.values[entry_mask] * log_ratios[columns], dense.ravel())
        ),
        (len(dense), len(words) + known.shape[1]),
    )
    penalty = np.repeat(
        [training.penalty, _DENSE_PENALTY], [len(words), known.shape[1]]
    )
    weights = fit_logistic(design_matrix, positive[used], penalty)
    return CategoryModel(
        words, weights[: len(words)] * log_ratios, weights[len(words) :]
    )


def _best_f1_threshold(probabilities: np.ndarray, positive: np.ndarray) -> float:
    """Return the threshold that maximizes F1, as the midpoint of the two adjacent scores."""
    if not positive.any():
        return 1.0
    order = np.argsort(-probabilities, kind="stable")
    f1 = np.cumsum(positive[order]) / (np.arange(1, len(order) + 1) + positive.sum())
    best_index = int(f1.argmax())
    return float(np.append(probabilities[order], 0)[best_index : best_index + 2].mean())
