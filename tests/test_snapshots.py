from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starkeep import Load, Source
from starkeep.plans import dimensions, snapshots
from starkeep.queries import feeds_sql
from tests.support import assert_matches_sql, assert_rows, rows_of, table


def december_date(day):
    return dt.date(1999, 12, day)


def create_snapshot_archive(spark, rows):
    """Build a customer snapshots DataFrame from (day of December, ID, name) tuples."""
    snapshot_rows = [
        (december_date(day), id_, name, None, None) for day, id_, name in rows
    ]
    return table(spark, "customer_snapshots", snapshot_rows)


def test_backfill_splits_redates_and_preserves_versions(spark, warehouse):
    archive = create_snapshot_archive(
        spark,
        [
            *[(day, "same", "Same") for day in (5, 10, 15)],
            *[(day, "gap", "Gap") for day in (5, 15)],
            *[(day, "early", "Early") for day in (10, 15)],
            *[
                (5, "clash", "Old"),
                (10, "clash", "New"),
                (15, "clash", "A"),
                (15, "clash", "B"),
            ],
        ],
    )
    base_df = snapshots.replay_snapshots(
        archive.filter("day(snapshot_date) <> 10"), warehouse
    )
    base_keys = {
        (row.customer_id, row.start_date): row.customer_key for row in base_df.collect()
    }
    backfilled_df = snapshots.backfill_snapshot(archive, warehouse, 19991210)
    assert_rows(
        backfilled_df.select("customer_name", "start_date", "end_date", "effect"),
        [
            ("Same", 19991205, None, "kept"),
            ("Gap", 19991205, 19991210, "redated"),
            ("Gap", 19991215, None, "added"),
            ("Early", 19991210, None, "added"),
            ("Old", 19991205, 19991210, "redated"),
            ("New", 19991210, None, "added"),
        ],
    )
    for row in backfilled_df.collect():
        if row.effect == "added":
            assert row.customer_key > max(base_keys.values())
        else:
            assert row.customer_key == base_keys[row.customer_id, row.start_date]
    quarantined_df = warehouse["quarantine/customer_snapshots"]
    assert_rows(
        quarantined_df.select("day", "customer_name"),
        [(19991215, "A"), (19991215, "B")],
    )


@pytest.mark.parametrize("day", [5, 15, 25])
def test_backfilling_any_snapshot_matches_in_order_replay(
    spark, warehouse, awkward_folder, day
):
    archive = Source(spark, awkward_folder)["customer_snapshots"]
    snapshots.replay_snapshots(archive.filter(F.day("snapshot_date") != day), warehouse)
    backfilled_df = snapshots.backfill_snapshot(
        archive, warehouse, 19991200 + day
    ).drop("effect")
    expected_sql = feeds_sql.REPLAY_CUSTOMER_SNAPSHOTS
    assert_matches_sql(
        backfilled_df, expected_sql, awkward_folder, ignore=["customer_key"]
    )


def test_backfill_cannot_roll_back_past_another_jobs_write(spark, warehouse):
    archive = create_snapshot_archive(
        spark, [(day, "a", f"Name {day}") for day in (5, 10, 15, 20, 25)]
    )
    snapshots.replay_snapshots(
        archive.filter("day(snapshot_date) IN (5, 15)"), warehouse
    )
    source = {"src_orders": table(spark, "src_orders", [(1, "b", None)])}
    dimensions.infer_missing_customers(source, warehouse, Load(19991216))
    state_before = warehouse.table("dim_customers").state()
    with pytest.raises(ValueError, match="going back to 19991210"):
        snapshots.backfill_snapshot(archive, warehouse, 19991210)
    assert warehouse.table("dim_customers").state() == state_before

    snapshots.replay_snapshots(archive, warehouse, since=19991225)
    backfilled_df = snapshots.backfill_snapshot(archive, warehouse, 19991220)
    expected_intervals = [(5, 15), (15, 20), (16, 20), (20, 25), (25, None)]
    assert_rows(
        backfilled_df.selectExpr("start_date % 100", "end_date % 100"),
        expected_intervals,
    )


def test_snapshot_is_validated_against_last_accepted_snapshot(spark, warehouse):
    ids_by_day = {1: "abcde", 2: "abcd", 3: "ab", 4: [None], 5: "abcx", 6: "abcdx"}
    archive = create_snapshot_archive(
        spark, [(day, id_, "") for day, ids in ids_by_day.items() for id_ in ids]
    )
    assert_rows(
        snapshots.ingest_complete_snapshots(archive, warehouse),
        [
            (december_date(1), None, 5, 0, 5, True),
            (december_date(2), december_date(1), 4, 1, 0, True),
            (december_date(3), december_date(2), 2, 2, 0, False),
            (december_date(4), december_date(2), 0, 4, 0, False),
            (december_date(5), december_date(2), 4, 1, 1, False),
            (december_date(6), december_date(2), 5, 0, 1, True),
        ],
    )
    is_partial = F.day("snapshot_date").isin(3, 4, 5)
    assert rows_of(warehouse["accepted_snapshots"]) == rows_of(
        archive.filter(~is_partial)
    )
    assert rows_of(warehouse["quarantine/partial_snapshots"]) == rows_of(
        archive.filter(is_partial)
    )
