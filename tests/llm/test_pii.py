from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkeep.llm import boosting, pii, queries
from starkeep.llm.pii_candidates import PII_KINDS
from starkeep.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import TEXT_SCHEMA
from tests.support import assert_rows, get_data_folder, get_physical_plan, table

# All addresses and numbers in this file are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    matches = (
        (kind, m)
        for kind in PII_KINDS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text or "")
    )
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid_pii(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train_detector(generate_synthetic_examples(spark))


def redact_rows(spark, detector, rows):
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"spans": F.lit(1), "start": F.lit("x")}
    )
    detected_df = pii.detect_pii(docs_df, detector)
    return detected_df.select("doc_id", pii.redact_spans(F.col("text"), F.col("spans")))


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 8, (600, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    trees = boosting.fit_trees(features, labels, trees=10, depth=3)
    margins = boosting.predict_margins(trees, features)
    assert ((margins > 0) == labels).all()
    features_df = table(spark, "a int, b int, c int", features.tolist())
    sql_margins = features_df.select(boosting.margin_column(trees, "abc")).collect()
    assert np.ravel(sql_margins) == pytest.approx(margins)


def test_base_spans_match_reference_patterns_and_model_spans_do_not_overlap(
    spark, detector
):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        "_",
        " ",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "😀",
        "\n",
    ]
    fragments += [
        "1",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111111111111111",
        "555 0100",
        "٣",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(3000)
    ]
    detected_df = pii.detect_pii(table(spark, TEXT_SCHEMA, rows), detector)
    assert not any(
        keyword in get_physical_plan(detected_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    for _, text, spans in detected_df.collect():
        assert [
            (s.kind, s.start, s.end) for s in spans if s.is_base
        ] == find_reference_spans(text)
        for model_span in (span for span in spans if not span.is_base):
            assert (
                sum(
                    s.start < model_span.end and model_span.start < s.end for s in spans
                )
                == 1
            )


def test_detects_held_out_examples_with_calibrated_probabilities(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 3000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = pii.detect_pii(holdout_df, detector).collect()
    predictions = [(span, row.truth) for row in rows for span in row.spans]
    is_correct = np.array(
        [
            (span.kind, span.start, span.end) in true_spans
            for span, true_spans in predictions
        ]
    )
    is_model_span = np.array([not span.is_base for span, _ in predictions])
    assert is_correct.sum() > 0.95 * sum(len(row.truth) for row in rows)
    assert is_correct[is_model_span].mean() > 0.95
    mean_probability = np.mean(
        [span.probability for span, _ in predictions if not span.is_base]
    )
    assert mean_probability == pytest.approx(is_correct[is_model_span].mean(), abs=0.03)


def test_redacts_based_on_format_and_context(spark, detector):
    redactions = {
        "Write to ann [at] example [dot] com soon": "Write to [EMAIL] soon",
        "😀 ann@example.org, 192.0.2.7": "😀 [EMAIL], [IP]",
        "seen from 2001:db8::7 today": "seen from [IP] today",
        "Please call 2025550143 after six": "Please call [PHONE] after six",
        "or try (202) 555-0143.": "or try [PHONE].",
        "4111111111111111 4012888888881881": "[CARD] [CARD]",
        "x a@192.0.2.7.example y": "x [EMAIL][IP] y",
        "or éloise@example.fr": "or [EMAIL]",
    }
    non_pii_texts = [
        "Your order 2025550143 has left",
        "on 2021-03-14 at 10:30:15",
        "from 1914-1918",
    ]
    non_pii_texts += [
        "It costs $120 000 000 or 3.14159265",
        "Licensed under CC BY 4.0.",
        "ISBN 12345",
    ]
    rows = list(enumerate([*redactions, *non_pii_texts]))
    assert_rows(
        redact_rows(spark, detector, rows),
        ((doc_id, redactions.get(text, text)) for doc_id, text in rows),
    )


def test_redaction_handles_edge_case_rows(spark, detector):
    non_pii_rows = [
        (1, None),
        (2, ""),
        (3, "a" * 300_000),
        (4, "1 " * 100_000),
        (5, "7" * 100_000),
    ]
    pii_rows = [
        (6, "a@b.c"),
        (6, "a@b.c"),
        (6, " a@b.c"),
        (None, "x a@b.c"),
        (7, "a@b.c é " * 10_000),
    ]
    expected = [
        *non_pii_rows,
        *((doc_id, text.replace("a@b.c", "[EMAIL]")) for doc_id, text in pii_rows),
    ]
    assert_rows(redact_rows(spark, detector, non_pii_rows + pii_rows), expected)
    assert_rows(redact_rows(spark, detector, []), [])


def test_query_counts_and_hashes_base_spans(spark):
    data_dir = get_data_folder("sf0.01")
    text_by_id = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")[
            ["doc_id", "text"]
        ].collect()
    )
    for row in queries.personal_data(spark, data_dir).collect():
        spans = find_reference_spans(text := text_by_id.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row.spans or re.search("[0-9@]", text)
    assert not text_by_id
