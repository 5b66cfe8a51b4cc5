"""Test slowly changing dimensions using a standalone schema with a composite business key."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep import Dimension, Policy
from starkeep.operators import replay, scd, scd_steps
from starkeep.operators.actions import ActionCounts
from tests.support import assert_rows, rows_of, table

SHOP_DIMENSION = Dimension(
    key="key", ids=("chain", "shop"), attributes=("name", "town")
)
SOURCE_SCHEMA = "chain string, shop int, name string, town string"
DIMENSION_SCHEMA = (
    f"key long, {SOURCE_SCHEMA}, start_date int, end_date int, is_current int"
)

EXPIRED_VERSION = (1, "x", 1, "Old", "Oslo", 10, 20, 0)
NOW = (2, "x", 1, "Now", "Oslo", 20, None, 1)
NEWLY_EXPIRED_VERSION = (2, "x", 1, "Now", "Oslo", 20, 30, 0)


def run_sync(spark, target, source, day=30, **policy):
    dim_df = table(spark, DIMENSION_SCHEMA, target)
    source_df = table(spark, SOURCE_SCHEMA, source)
    return sorted(
        map(
            tuple,
            scd.sync(
                dim_df, source_df, SHOP_DIMENSION, day, Policy(**policy)
            ).collect(),
        )
    )


def reference_sync(target, source, day):
    """Compute the expected result of an SCD Type 2 sync row by row in plain Python."""
    result = list(target)
    for id_ in sorted(
        {row[1:3] for row in target} | {row[:2] for row in source if all(row[:2])}
    ):
        source_values = {row[2:] for row in source if row[:2] == id_}
        current_rows = [row for row in target if row[1:3] == id_ and row[-1] == 1]
        if len(source_values) <= 1 and source_values != {
            row[3:5] for row in current_rows
        }:
            result = [
                (*row[:-2], day, 0) if row in current_rows else row for row in result
            ]
            next_key = max((row[0] for row in result), default=0) + 1
            result += [
                (next_key, *id_, *values, day, None, 1) for values in source_values
            ]
    return sorted(result)


@pytest.mark.parametrize("name", ["New", "Old", "now", "Now ", None])
def test_any_attribute_change_creates_new_version(spark, name):
    new = (3, "x", 1, name, "Oslo", 30, None, 1)
    assert run_sync(spark, [EXPIRED_VERSION, NOW], [("x", 1, name, "Oslo")]) == [
        EXPIRED_VERSION,
        NEWLY_EXPIRED_VERSION,
        new,
    ]


def test_attribute_comparison_is_null_safe(spark):
    target = [(1, "x", 1, None, None, 10, None, 1)]
    assert run_sync(spark, target, [("x", 1, None, None)]) == target


def test_empty_source_expires_all_current_versions(spark):
    assert run_sync(spark, [EXPIRED_VERSION, NOW], []) == [
        EXPIRED_VERSION,
        NEWLY_EXPIRED_VERSION,
    ]


def test_restamp_history_overwrites_end_date_of_expired_versions(spark):
    restamped = (1, "x", 1, "Old", "Oslo", 10, 30, 0)
    assert run_sync(spark, [EXPIRED_VERSION, NOW], [], restamp_history=True) == [
        restamped,
        NEWLY_EXPIRED_VERSION,
    ]
    reactivated = run_sync(
        spark, [EXPIRED_VERSION], [("x", 1, "Old", "Oslo")], restamp_history=True
    )
    assert reactivated == [restamped, (2, "x", 1, "Old", "Oslo", 30, None, 1)]


def test_second_change_on_same_day_leaves_zero_length_version(spark):
    result = run_sync(spark, [NOW], [("x", 1, "New", "Oslo")], day=20)
    assert result == [
        (2, "x", 1, "Now", "Oslo", 20, 20, 0),
        (3, "x", 1, "New", "Oslo", 20, None, 1),
    ]


def test_multiple_current_versions_are_expired_unless_all_match_source(spark):
    duplicate = (5, *NOW[1:])
    mismatched = (5, "x", 1, "Stray", "Oslo", 25, None, 1)
    source = [("x", 1, "Now", "Oslo")]
    assert run_sync(spark, [NOW, duplicate], source) == [NOW, duplicate]
    assert [row[-1] for row in run_sync(spark, [NOW, mismatched], source)] == [0, 0, 1]


def test_case_can_be_ignored_per_column(spark):
    assert run_sync(
        spark, [NOW], [("x", 1, "NOW  ", "Oslo")], ignore_case=["name"]
    ) == [NOW]
    assert (
        len(run_sync(spark, [NOW], [("x", 1, "Now", "OSLO")], ignore_case=["name"]))
        == 2
    )


def test_columns_can_be_overwritten_instead_of_versioned(spark):
    source = [("x", 1, None, "Rome")]
    assert run_sync(
        spark,
        [EXPIRED_VERSION, NOW],
        source,
        overwrite_history=["name"],
        overwrite_current=["town"],
    ) == [(1, "x", 1, None, "Oslo", 10, 20, 0), (2, "x", 1, None, "Rome", 20, None, 1)]


def test_policy_with_unknown_attribute_raises(spark):
    with pytest.raises(ValueError, match="no attribute city"):
        run_sync(spark, [], [], ignore_case=["city"])


def test_each_business_key_is_counted_once(spark):
    target = [(shop, "x", shop, "Now", "Oslo", 20, None, 1) for shop in (1, 2, 3, 4)]
    source = [
        *[("x", 1, "Now", "Oslo")] * 2,
        ("x", 2, "New", "Oslo"),
        ("x", 4, "One", "Oslo"),
        ("x", 4, "Other", "Oslo"),
        ("y", 1, "Now", "Oslo"),
        ("y", None, "Now", "Oslo"),
    ]
    _, counts = scd.find_changes(
        table(spark, DIMENSION_SCHEMA, target),
        table(spark, SOURCE_SCHEMA, source),
        SHOP_DIMENSION,
    )
    assert counts == ActionCounts(
        inserted=1, updated=1, deleted=1, unchanged=1, conflicts=1, null_keys=1
    )


@pytest.mark.parametrize("restamp", [False, True])
def test_sequential_scd_steps_match_sync(spark, restamp):
    target = [
        EXPIRED_VERSION,
        NOW,
        (3, "x", 2, "Gone", None, 10, None, 1),
        (4, "x", 3, None, "", 10, None, 1),
    ]
    rows = [
        ("x", 1, "New", "Oslo"),
        ("x", 3, None, ""),
        ("y", 1, "Added", None),
        (None, 1, "", ""),
    ]
    dim_df = table(spark, DIMENSION_SCHEMA, target)
    source_df = table(spark, SOURCE_SCHEMA, rows)
    dim_df = scd_steps.expire_changed(dim_df, source_df, SHOP_DIMENSION, 30, restamp)
    dim_df = scd_steps.insert_versions(dim_df, source_df, SHOP_DIMENSION, 30)
    dim_df = scd_steps.expire_deleted(dim_df, source_df, SHOP_DIMENSION, 30, restamp)
    assert_rows(dim_df, run_sync(spark, target, rows, restamp_history=restamp))


SNAPSHOT_STRATEGY = st.lists(
    st.tuples(
        st.just("x"),
        st.sampled_from([None, 1, 2, 3, 4]),
        st.sampled_from([None, "a"]),
        st.sampled_from([None, "a"]),
    ),
    max_size=6,
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=2, max_size=4))
def test_sync_matches_reference_and_is_idempotent(spark, snapshots):
    target = []
    for day, snapshot in enumerate(snapshots[:-1]):
        target = reference_sync(target, snapshot, day)
    result = run_sync(spark, target, snapshots[-1])
    assert result == reference_sync(target, snapshots[-1], 30)
    assert (
        run_sync(spark, result, snapshots[-1], day=40, restamp_history=True) == result
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=3, max_size=6))
def test_replay_matches_sequential_syncs_and_can_be_rolled_back(spark, snapshots):
    states = [[]]
    for day, snapshot in enumerate(snapshots):
        states.append(reference_sync(states[-1], snapshot, day))
    base_df = table(spark, DIMENSION_SCHEMA, states[1])
    days = range(1, len(snapshots))
    archive = [(day, *row) for day in days for row in snapshots[day]]
    archive = table(spark, f"start_date int, {SOURCE_SCHEMA}", archive)

    replayed_df = replay.apply_snapshots(
        base_df, archive, days, SHOP_DIMENSION, len(states[1])
    ).dimension
    assert_rows(replayed_df, states[-1])
    rewound_df = replay.rewind(
        table(spark, DIMENSION_SCHEMA, rows_of(replayed_df)),
        base_df,
        SHOP_DIMENSION,
        day=2,
    )
    assert_rows(rewound_df, states[2])
