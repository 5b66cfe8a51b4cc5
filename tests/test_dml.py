from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starkeep.operators import dml, integrity
from tests.support import assert_rows, table

ROWS = [(1, 10), (2, 20), (None, 30)]


@pytest.fixture
def target(spark):
    return table(spark, "a int, b int", ROWS)


def test_insert_select_matches_columns_by_name_and_casts_types(spark, target):
    result_df = dml.insert_select(target, table(spark, "b string", [("40",)]))
    assert_rows(result_df, [*ROWS, (None, 40)])
    assert result_df.dtypes == target.dtypes


def test_insert_select_rejects_unknown_column(spark, target):
    with pytest.raises(ValueError, match="no column c"):
        dml.insert_select(target, table(spark, "c int", [(1,)]))


def test_insert_values_appends_literal_rows(target):
    assert_rows(dml.insert_values(target, [(4, None)]), [*ROWS, (4, None)])


def test_update_where_evaluates_assignments_on_original_values(target):
    swapped_df = dml.update_where(
        target, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert_rows(swapped_df, [(10, 1), (2, 20), (None, 30)])


def test_update_by_keys_ignores_duplicate_and_null_keys(spark, target):
    keys_df = table(spark, "a int", [(2,), (2,), (None,)])
    assert_rows(
        dml.update_by_keys(target, keys_df, {"b": None}),
        [(1, 10), (2, None), (None, 30)],
    )


def test_delete_where_keeps_rows_when_condition_is_null(target):
    assert_rows(dml.delete_where(target, F.col("a") == 1), [(2, 20), (None, 30)])


def test_except_distinct_deduplicates_and_compares_nulls_per_column(spark):
    left_df = table(
        spark, "a string, b string", [("x", None), ("x", None), (None, None)]
    )
    right_df = table(spark, "a string, b string", [(None, "x"), (None, None)])
    assert_rows(integrity.except_distinct(left_df, right_df, ["a", "b"]), [("x", None)])


def test_find_orphans_preserves_duplicates_and_ignores_null_keys(
    spark, target, any_size
):
    parent_df = table(spark, "id int", [(1,), (1,), (None,)])
    assert_rows(
        integrity.find_orphans(target.union(target), parent_df, {"a": "id"}),
        [(2, 20), (2, 20)],
    )
