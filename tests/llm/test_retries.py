"""Test that results are unchanged when tasks fail after processing all input and are retried."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.readwriter import DataFrameWriter

from starkeep.llm import queries, queries_sql
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_equals_sql,
    replace_random_words,
    generate_text,
)
from tests.support import table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.jaccard_classes, queries_sql.JACCARD_CLUSTERS_SQL, id="classes"
        ),
        pytest.param(
            queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, id="archives"
        ),
    ],
)
def test_query_matches_reference_sql_when_write_tasks_are_retried(
    spark, tmp_path, monkeypatch, query, sql
):
    rng = random.Random(0)
    base_texts = [generate_text(rng, 150) for _ in range(5)]
    texts = (
        replace_random_words(rng, rng.choice(base_texts), rng.randrange(3))
        for _ in range(80)
    )
    docs_df = table(spark, TEXT_SCHEMA, enumerate(texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = docs_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (tmp_path / f"failed-{task_context.taskAttemptId()}").touch()
            raise OSError("lost for the test")

    original_init = DataFrameWriter.__init__

    def init_flaky_writer(writer, df):
        original_init(writer, df.mapInArrow(fail_first_attempt, df.schema.toNullable()))

    monkeypatch.setattr(DataFrameWriter, "__init__", init_flaky_writer)
    assert_equals_sql(query(spark, str(tmp_path)), sql, str(tmp_path))
    assert len(list(tmp_path.glob("failed-*"))) > 10
