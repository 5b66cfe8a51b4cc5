from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from starkeep.llm import recipe
from starkeep.llm.tasks import stored
from tests.llm.support import DOCUMENT_SCHEMA, replace_random_words, generate_text
from tests.support import get_data_folder, table


def test_each_stage_handles_target_and_edge_case_rows_and_preserves_columns(spark):
    data_dir = get_data_folder("sf0.01")
    rng = random.Random(0)
    sample_df, labels_df = (
        recipe.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    toxic_df = (
        sample_df.join(labels_df, "doc_id")
        .filter("toxic = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    passage = generate_text(rng, 60)
    base_text = generate_text(rng, 300)
    text_by_id = {
        1: toxic_df.first().text,
        2: f"first\n{passage}",
        3: f"second\n{passage}\nend",
        4: passage,
        5: base_text,
        6: replace_random_words(rng, base_text, 2),
        7: None,
        8: "",
        9: generate_text(rng, 40_000),
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in text_by_id.items()
    ]
    conflicting_columns = (
        "document",
        "rejected",
        "lines_removed",
        "component_id",
        "epoch",
        "row",
    )
    docs_df = table(spark, DOCUMENT_SCHEMA, [*rows, rows[4]]).withColumns(
        dict.fromkeys(conflicting_columns, F.lit(7))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = docs_df.collect()
        assert (
            name == "packing"
            or docs_df.dtypes == input_dtypes
            and stage_outputs[name][0][5:] == (7,) * 6
        )

    def get_doc_ids(stage_name):
        return sorted(row.doc_id or 0 for row in stage_outputs[stage_name])

    assert get_doc_ids("toxicity") == [0, 2, 3, 4, 5, 5, 6, 7, 8, 9]
    assert get_doc_ids("line_dedup") == [0, 2, 3, 5, 5, 6, 7, 8, 9]
    assert (3, "second\nend", None, None, 10) in [
        row[:5] for row in stage_outputs["line_dedup"]
    ]
    assert get_doc_ids("near_duplicates") == [0, 2, 3, 5, 7, 8, 9]
    assert (
        get_doc_ids("mixing") == sorted(set(get_doc_ids("packing"))) == [0, 2, 3, 5, 9]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
    }
    for name, schema in schemas.items():
        table(spark, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
