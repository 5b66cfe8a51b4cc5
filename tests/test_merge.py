from __future__ import annotations

from collections import Counter

import pytest

from starkeep import Fact
from starkeep.operators import merge
from starkeep.operators.actions import ActionCounter, ActionCounts
from tests.support import assert_rows, rows_of, table

SALES_FACT = Fact(keys=("sale",), measures=("price", "count"))
SCHEMA = "sale string, price int, count int"

# Merge key -> (target row, source rows, expected row after the merge).
CASES = {
    "same": ((1, 1), [(1, 1)], (1, 1)),
    "changed": ((1, 1), [(2, 1)], (2, 1)),
    "new": (None, [(None, None)], (None, None)),
    "vanished": ((1, 1), [], None),
    "repeated": (None, [(1, None), (1, None)], (1, None)),
    "to null": ((1, 1), [(None, 1)], (1, 1)),
    "from null": ((None, 1), [(1, 1)], (None, 1)),
    "to null and changed": ((1, 1), [(None, 2)], (None, 2)),
    "stored conflict": ((1, 1), [(2, 1), (3, 1)], (1, 1)),
    "new conflict": (None, [(1, 1), (None, 1)], None),
}
TARGET_ROWS = [(key, *row) for key, (row, _, _) in CASES.items() if row]
SOURCE_ROWS = [(key, *row) for key, (_, rows, _) in CASES.items() for row in rows]
EXPECTED_ROWS = [(key, *row) for key, (_, _, row) in CASES.items() if row]


@pytest.fixture
def sides(spark):
    return table(spark, SCHEMA, TARGET_ROWS), table(spark, SCHEMA, SOURCE_ROWS)


def test_merge_inserts_updates_and_deletes(sides):
    assert_rows(merge.sync(*sides, SALES_FACT), EXPECTED_ROWS)


def test_null_safe_merge_matches_source_except_for_conflicts(sides):
    valid_rows = {row for row in SOURCE_ROWS if "conflict" not in row[0]}
    assert_rows(
        merge.sync(*sides, SALES_FACT, null_safe=True),
        [*valid_rows, ("stored conflict", 1, 1)],
    )


def test_merge_is_idempotent(spark, sides):
    changes_df = merge.classify_changes(
        table(spark, SCHEMA, EXPECTED_ROWS), sides[1], SALES_FACT
    )
    assert {row.action for row in changes_df.collect()} == {"unchanged", "conflict"}


@pytest.mark.parametrize("reported", [True, False])
def test_actions_are_counted_with_or_without_observed_metrics(sides, reported):
    counter = ActionCounter(merge.classify_changes(*sides, SALES_FACT))
    if reported:
        counter.rows.collect()
    counts = counter.counts(wait_seconds=1)
    assert counts == ActionCounts(
        inserted=2, updated=2, deleted=1, unchanged=3, conflicts=2
    )


def test_sequential_insert_update_delete_matches_merge(sides):
    target_df, source_df = sides
    for step in (merge.insert_missing, merge.update_matched, merge.delete_unmatched):
        target_df = step(target_df, source_df, SALES_FACT)
    assert_rows(target_df, EXPECTED_ROWS)


def test_applying_postings_to_target_matches_merge(sides):
    row_counts = Counter(TARGET_ROWS)
    for *row, sign in rows_of(
        merge.postings(merge.classify_changes(*sides, SALES_FACT), SALES_FACT)
    ).elements():
        row_counts[tuple(row)] += sign
    assert row_counts == Counter(EXPECTED_ROWS)


def test_merge_deduplicates_target_keys(spark):
    target_df = table(
        spark, SCHEMA, [("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("b", 1, 1)]
    )
    source_df = table(spark, SCHEMA, [("a", 1, 1), ("b", 1, 1)])
    assert_rows(
        merge.classify_changes(target_df, source_df, SALES_FACT).select("action"),
        [("update",)] * 2,
    )
    assert rows_of(merge.sync(target_df, source_df, SALES_FACT)) == rows_of(source_df)
