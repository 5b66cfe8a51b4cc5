"""Test the file-level write behavior and idempotency of the fact table jobs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from starkeep import Load, Source
from starkeep.plans import deliveries, fact_history, fact_layout, facts, upkeep
from starkeep.queries import facts_sql, feeds_sql, streams_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_parquet_rows,
    rows_of,
    table,
    write_data_folder,
)


@pytest.fixture
def source(spark, warehouse, awkward_folder):
    """Initialize `warehouse` from the edge-case dataset and return that dataset as a Source."""
    warehouse.adopt(awkward_folder)
    return Source(spark, awkward_folder)


@pytest.fixture
def three_months(spark, warehouse, tmp_path):
    """Initialize `warehouse` with monthly fact partitions for January to March.

    The returned source leaves January unchanged, updates February, omits March and adds April.
    """
    tables = {
        "dim_products": [(1, 76, "Syrup", 2, "Sauces", 19950101, None, 1)],
        "dim_customers": [(1, "C0001", "Acme", None, None, 19950101, None, 1)],
        "fact_orders": [
            (month, 1, 19980001 + month * 100, 1, 10, 1) for month in (1, 2, 3)
        ],
        "src_orders": [
            (month, "C0001", dt.datetime(1998, month, 1)) for month in (1, 2, 3, 4)
        ],
        "src_order_details": [(1, 76, 10, 1), (2, 76, 10, 2), (4, 76, 10, 1)],
    }
    folder = write_data_folder(tmp_path / "data", tables)
    fact_layout.partition_by_month(warehouse.adopt(folder).table("fact_orders"))
    return Source(spark, folder)


def test_sync_rewrites_only_changed_partitions_and_drops_empty_ones(
    warehouse, three_months
):
    partitions_before = warehouse.table("fact_orders").state().parts
    report_df = facts.sync_changed_months(three_months, warehouse, Load())
    partitions_after = warehouse.table("fact_orders").state().parts
    assert partitions_after.keys() == {"199801", "199802", "199804"}
    assert partitions_after["199801"] == partitions_before["199801"]
    assert partitions_after["199802"] != partitions_before["199802"]
    assert_rows(
        report_df,
        [
            (199801, 1, 0, 0, 0, 1, False),
            (199802, 1, 0, 1, 0, 1, True),
            (199803, 1, 0, 0, 1, 0, True),
            (199804, 0, 1, 0, 0, 1, True),
        ],
    )


def test_merge_moves_appended_facts_into_monthly_partitions(
    spark, warehouse, three_months
):
    late_rows = [(9, 1, 19980105, 1, 10, 1)]
    fact_table = warehouse.table("fact_orders")
    fact_table.append(table(spark, "fact_orders", late_rows), "late")
    source = three_months.with_tables(
        src_orders=three_months["src_orders"].union(
            table(spark, "src_orders", [(9, "C0001", dt.datetime(1998, 1, 5))])
        ),
        src_order_details=table(
            spark, "src_order_details", [(1, 76, 10, 1), (9, 76, 10, 1)]
        ),
    )
    facts.sync_facts(source, warehouse, Load())
    assert_rows(fact_table.read(), [(1, 1, 19980101, 1, 10, 1), *late_rows])
    assert fact_table.state().parts.keys() == {"199801"}


def test_partitioned_merge_matches_full_merge_and_rerun_rewrites_nothing(
    warehouse, source
):
    fact_table = warehouse.table("fact_orders")
    fact_layout.partition_by_month(fact_table)
    facts.sync_facts(source, warehouse, Load())
    assert_matches_sql(fact_table.read(), facts_sql.SYNC_FACT_ORDERS, source.location)
    partitions = fact_table.state().parts
    facts.sync_facts(source, warehouse, Load())
    assert fact_table.state().parts == partitions


def test_append_preserves_existing_files_and_is_idempotent(warehouse, source):
    facts.append_new_facts(source, warehouse, Load())
    first_run_rows = rows_of(warehouse["fact_orders"])
    assert set(source["fact_orders"].inputFiles()) < set(
        warehouse["fact_orders"].inputFiles()
    )
    assert warehouse["quarantine/fact_orders"].count() > 0
    facts.append_new_facts(source, warehouse, Load())
    assert rows_of(warehouse["fact_orders"]) == first_run_rows


def test_post_corrections_is_idempotent(warehouse, source):
    posted_rows = rows_of(facts.post_corrections(source, warehouse, Load(19991201)))
    facts.post_corrections(source, warehouse, Load(19991201))
    facts.sync_facts(source, warehouse, Load(19991201))
    facts.post_corrections(source, warehouse, Load(19991201))
    assert rows_of(warehouse["fact_postings"]) == posted_rows


def test_summary_stays_consistent_across_merges_and_other_writers(warehouse, source):
    filtered_source = source.with_tables(
        src_order_details=source["src_order_details"].filter("quantity = 1")
    )
    facts.sync_facts_and_summary(filtered_source, warehouse, Load())
    for other_writer in (
        lambda: None,
        lambda: facts.sync_facts(filtered_source, warehouse, Load()),
    ):
        other_writer()
        summary_df = facts.sync_facts_and_summary(source, warehouse, Load())
        recomputed_df = warehouse.spark.sql(
            """
            SELECT order_date_key div 100, product_key, count(*),
                   coalesce(sum(actual_order_quantity), 0),
                   coalesce(sum(actual_order_unit_price * actual_order_quantity), 0)
            FROM {facts} GROUP BY ALL
            """,
            facts=warehouse["fact_orders"],
        )
        assert rows_of(summary_df) == rows_of(recomputed_df)


@pytest.mark.parametrize("first_half", [f"line_id {op} {2**32 + 300}" for op in "<>"])
def test_ingest_stores_lines_once_regardless_of_arrival_order(
    warehouse, source, first_half
):
    lines_df = source["order_exports"]
    expected_sql = feeds_sql.INGEST_ORDER_EXPORTS
    assert not deliveries.ingest_lines(lines_df.filter(first_half), warehouse).isEmpty()
    assert_matches_sql(
        deliveries.ingest_lines(lines_df, warehouse), expected_sql, source.location
    )
    rejected_df = warehouse["quarantine/order_exports"].drop("raw_line")
    stored_df = warehouse["delivered_lines"].unionByName(
        rejected_df, allowMissingColumns=True
    )
    assert_matches_sql(stored_df, expected_sql, source.location)


def test_upsert_is_idempotent_and_quarantines_invalid_lines(warehouse, source):
    lines_df = source["order_exports"]
    deliveries.upsert_facts(lines_df, warehouse, Load())
    first_run_rows = rows_of(warehouse["fact_orders"])
    rejected_df = warehouse["quarantine/order_exports"]
    assert rejected_df.count() == sum(
        row.rejected for row in deliveries.build_file_report(lines_df).collect()
    )
    assert rows_of(rejected_df.drop("reject_reason")) <= rows_of(lines_df)
    assert warehouse["quarantine/unkeyed_lines"].count() > 0
    deliveries.upsert_facts(lines_df, warehouse, Load())
    assert rows_of(warehouse["fact_orders"]) == first_run_rows
    ingested_df = deliveries.ingest_lines(lines_df, warehouse)
    assert_matches_sql(ingested_df, feeds_sql.INGEST_ORDER_EXPORTS, source.location)
    assert rows_of(warehouse["quarantine/order_exports"]) == rows_of(rejected_df)


def test_merge_writes_only_changed_rows(spark, warehouse, tmp_path):
    lines = [(order_id, 76, 10, 1) for order_id in range(500)]
    tables = {
        "dim_products": [(1, 76, "Syrup", 2, "Sauces", 19950101, None, 1)],
        "dim_customers": [(1, "C0001", "Acme", None, None, 19950101, None, 1)],
        "fact_orders": [(order_id, 1, 19980101, 1, 10, 1) for order_id in range(500)],
        "src_orders": [
            (order_id, "C0001", dt.datetime(1998, 1, 1)) for order_id in range(500)
        ],
    }
    source = Source(spark, write_data_folder(tmp_path / "data", tables))
    warehouse.adopt(source.location)
    snapshots = [lines, [(0, 76, 10, 2), *lines[1:]], lines[1:], lines, lines]
    for snapshot, total_rows_written in zip(snapshots, [0, 1, 2, 3, 3], strict=True):
        updated_source = source.with_tables(
            src_order_details=table(spark, "src_order_details", snapshot)
        )
        facts.sync_facts(updated_source, warehouse, Load())
        assert (
            count_parquet_rows(Path(warehouse.root, "fact_orders"))
            == total_rows_written
        )
        expected = (
            (order_id, 1, 19980101, 1, *measures) for order_id, _, *measures in snapshot
        )
        assert_rows(warehouse["fact_orders"], expected)
    fact_layout.compact(warehouse.table("fact_orders"))
    assert not warehouse.table("fact_orders").state().changes
    assert_rows(warehouse["fact_orders"], tables["fact_orders"])


@pytest.mark.parametrize("rekey", ["stale", "collapsed"])
def test_rekeying_preserves_key_uniqueness_and_partitioning(
    spark, warehouse, three_months, rekey
):
    product = (76, "Syrup", 2, "Sauces")
    versions = [(1, *product, 19950101, 19960101, 0), (2, *product, 19960101, None, 1)]
    warehouse.table("dim_products").replace(table(spark, "dim_products", versions))
    colliding_df = table(spark, "fact_orders", [(1, 1, 19980101, 2, 99, 1)])
    warehouse.table("fact_orders").append(colliding_df, "twin")
    if rekey == "stale":
        upkeep.rekey_stale_facts(warehouse)
        assert upkeep.rekey_stale_facts(warehouse).isEmpty()
    else:
        upkeep.collapse_repeated_versions(warehouse, "dim_products")
        upkeep.apply_key_map(warehouse, "dim_products")
    assert_rows(warehouse["fact_orders"].select("order_id"), [(1,), (2,), (3,)])
    quarantined_values = (1, 10) if rekey == "stale" else (2, 99)
    assert_rows(
        warehouse["quarantine/colliding_facts"],
        [(1, 1, 19980101, *quarantined_values, 1)],
    )
    state = warehouse.table("fact_orders").state()
    assert state.parts.keys() == {"199801", "199802", "199803"} and not state.changes


def test_compaction_merges_upserted_changes_into_monthly_partitions(warehouse, source):
    fact_layout.partition_by_month(warehouse.table("fact_orders"))
    deliveries.upsert_facts(source["order_exports"], warehouse, Load())
    fact_layout.compact(fact_table := warehouse.table("fact_orders"))
    assert (
        all(map(str.isdigit, fact_table.state().parts))
        and not fact_table.state().changes
    )
    assert_matches_sql(
        fact_table.read(), feeds_sql.UPSERT_EXPORT_FACTS, source.location
    )


def test_fact_history_spans_initial_to_merged_state(warehouse, source):
    fact_history.keep_fact_history(source, warehouse, Load())
    assert rows_of(fact_history.get_facts_as_of(warehouse, 0)) == rows_of(
        source["fact_orders"]
    )
    latest_df = fact_history.get_facts_as_of(warehouse, 99991231)
    assert_matches_sql(latest_df, streams_sql.STREAM_FACT_MERGE, source.location)
