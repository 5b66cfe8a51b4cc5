"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

High-recall generators produce overlapping candidate spans (`pii_candidates`). Candidates that match
a strict rule are base spans and are always kept. The trees score the rest on format and context
features. Scores are calibrated on a holdout set, which also sets a threshold per PII kind to reach
the target precision. The trees are compiled to SQL, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.boosting import SplitNode, fit_trees, margin_column, predict_margins
from starkeep.llm.linear import fit_logistic, sigmoid
from starkeep.llm.pii_candidates import FEATURES, PII_KINDS, candidates
from starkeep.llm.tasks import stored
from starkeep.llm.texts import TEXT_KEY, select_keyed_texts
from starkeep.operators.skew import spread_join


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the trees on a random sample of at most `max_spans` candidates.

    The `held_out` fraction of their texts is reserved for calibration and threshold selection.
    """

    max_spans: int = 50_000
    held_out: float = 0.25
    precision: float = 0.98
    trees: int = 30
    depth: int = 4


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble, its calibration coefficients and a threshold for each of `PII_KINDS`."""

    trees: tuple[SplitNode | float, ...]
    intercept: float
    slope: float
    thresholds: tuple[float, ...]

    def probability(self) -> Column:
        log_odds = self.intercept + self.slope * margin_column(
            self.trees, list(FEATURES)
        )
        return (1 + F.tanh(log_odds / 2)) / 2


def train_detector(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiDetector:
    """Train a detector on texts (`doc_id`, `text`) whose `spans` (kind, start, end) label all PII.

    A candidate is positive if it exactly matches a labelled span, and negative if it overlaps none.
    Partial matches and base spans are excluded from training. For a kind with no examples, only
    base spans are detected.
    """
    labelled_docs = stored(labelled_docs.select("doc_id", "text", "spans"), "labelled")
    ground_truth = labelled_docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "spans"
    ).distinct()
    is_exact_match = F.exists(
        "spans",
        lambda span: (span.kind == F.get(F.lit(list(PII_KINDS)), "kind"))
        & (span.start == F.col("start"))
        & (span.end == F.col("end")),
    )
    has_overlap = F.exists(
        "spans", lambda s: (s.start < F.col("end")) & (F.col("start") < s.end)
    )
    is_holdout = F.pmod("text_hash", F.lit(100)) < 100 * config.held_out
    sample = (
        candidates(select_keyed_texts(labelled_docs))
        .join(ground_truth, list(TEXT_KEY))
        .filter(
            ~F.col("is_base") & F.coalesce(is_exact_match | ~has_overlap, F.lit(True))
        )
        .orderBy(F.xxhash64(*TEXT_KEY, "generator", "start"))
        .select(*FEATURES, F.coalesce(is_exact_match, F.lit(False)), is_holdout)
        .take(config.max_spans)
    )
    dataset = np.array(sample, np.int64).reshape(-1, len(FEATURES) + 2)
    train = dataset[dataset[:, -1] == 0]
    holdout = dataset[dataset[:, -1] == 1]
    trees = fit_trees(train[:, :-2], train[:, -2], config.trees, config.depth)

    margins = predict_margins(trees, holdout)
    labels = holdout[:, -2]
    design_matrix = np.column_stack((np.ones(len(margins)), margins))
    coefficients = fit_logistic(design_matrix, labels, 1.0, prior=np.array([0.0, 1.0]))
    probabilities = sigmoid(design_matrix @ coefficients)
    kinds = holdout[:, list(FEATURES).index("kind")]
    thresholds = (
        _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], config.precision
        )
        for kind in range(len(PII_KINDS))
    )
    return PiiDetector(tuple(trees), *coefficients.tolist(), tuple(thresholds))


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a `spans` column to `docs` (`doc_id`, `text`) with the PII detected in each full text.

    Each span has `kind`, `start` and `end` (code points, end exclusive), `is_base` and
    `probability`. Spans are sorted by start, then kind. Base spans may overlap each other; any
    other span is dropped if it overlaps a base span, a more probable span, or an equally probable
    but longer one. Null or empty text has no spans. Every row is processed, including duplicates
    and rows with a null id. An existing `spans` column is overwritten.
    """
    rows = docs.drop("spans").select(
        F.zeroifnull("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    candidate_spans = stored(
        candidates(rows.select(*TEXT_KEY, "row.text")), "candidates"
    )
    probability = F.when(F.col("is_base"), 1.0).otherwise(detector.probability())
    threshold = F.get(F.lit(list(detector.thresholds)), "kind")
    accepted_spans = candidate_spans.withColumn("probability", probability).filter(
        F.col("is_base") | (F.col("probability") > threshold)
    )
    resolved_spans = stored(_resolve_overlaps(accepted_spans), "spans")
    annotated_docs = spread_join(
        rows, resolved_spans, TEXT_KEY, "left", like=rows.select("doc_id")
    )
    return annotated_docs.select("row.*", F.coalesce("spans", F.array()).alias("spans"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as [EMAIL].

    Every accepted span is fully redacted, including those dropped during overlap resolution.
    """

    def redact(characters: Column) -> Column:
        starts = F.array_prepend(spans["covered_to"], 0)
        stops = F.array_append(spans["covered_from"], F.size(characters))
        gaps = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                characters, start + 1, F.greatest(stop - start, F.lit(0))
            ),
        )
        placeholders = F.transform(
            spans["kind"], lambda kind: F.format_string("[%s]", F.upper(kind))
        )
        return F.array_join(
            F.zip_with(gaps, placeholders, lambda a, b: F.concat_ws("", a, b)), ""
        )

    # Wrap in a single-element array so the text is split once rather than once per span.
    redacted = F.transform(F.array(F.split(text, "")), redact)[0]
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches the target precision, or 1.0 if none does."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities > threshold]
        if len(accepted_labels) and accepted_labels.mean() >= target_precision:
            return float(threshold)
    return 1.0


def _resolve_overlaps(accepted_spans: DataFrame) -> DataFrame:
    """Resolve overlaps and collect each text's `spans`, comparing only within overlap clusters.

    `covered_from` and `covered_to` are the bounds of a span's cluster.
    """
    span_window = Window.partitionBy(*TEXT_KEY).orderBy("start", "kind", "generator")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    priority = F.struct(
        "is_base", "probability", F.col("end") - F.col("start"), -F.col("generator")
    )
    fields = ("start", "kind", "end", "is_base", "probability")
    clusters = (
        accepted_spans.withColumn(
            "cluster", F.count_if(F.col("start") >= prev_max_end).over(span_window)
        )
        .groupBy(*TEXT_KEY, "cluster")
        .agg(
            F.collect_list(F.struct(*fields, priority.alias("merit"))).alias("rivals"),
            F.min("start").alias("covered_from"),
            F.max("end").alias("covered_to"),
        )
    )

    def should_keep(span: Column) -> Column:
        def suppresses_span(other: Column) -> Column:
            return (
                (other.start < span.end)
                & (span.start < other.end)
                & (other.merit > span.merit)
            )

        return span.is_base | ~F.exists("rivals", suppresses_span)

    def decode_kind(span: Column) -> Column:
        return span.withField("kind", F.get(F.lit(list(PII_KINDS)), span.kind))

    sorted_spans = F.sort_array(
        F.collect_list(F.struct(*fields, "covered_from", "covered_to"))
    )
    retained_spans = clusters.select("*", F.inline(F.filter("rivals", should_keep)))
    return retained_spans.groupBy(*TEXT_KEY).agg(
        F.transform(sorted_spans, decode_kind).alias("spans")
    )
