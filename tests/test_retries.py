"""Test that retrying partially completed tasks does not affect counts, keys or rows."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql.readwriter import DataFrameWriter

from starkeep.queries import loads, loads_sql
from tests.support import as_if_huge, assert_matches_sql


def test_load_is_correct_when_every_write_task_is_retried(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (tmp_path / f"failed-{task.taskAttemptId()}").touch()
            raise OSError("lost for the test")

    original_init = DataFrameWriter.__init__

    def init_flaky_writer(writer, df):
        original_init(writer, df.mapInArrow(fail_first_attempt, df.schema.toNullable()))

    monkeypatch.setattr(DataFrameWriter, "__init__", init_flaky_writer)
    with as_if_huge(spark):
        report_df = loads.load_report(spark, awkward_folder)
        facts_df = loads.sync_warehouse(spark, awkward_folder)
    assert len(list(tmp_path.iterdir())) > 50
    assert_matches_sql(report_df, loads_sql.LOAD_REPORT, awkward_folder)
    assert_matches_sql(facts_df, loads_sql.SYNC_WAREHOUSE, awkward_folder)
