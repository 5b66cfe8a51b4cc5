"""Test that each stream produces the same table regardless of batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starkeep import Load, Source
from starkeep.cli import main
from starkeep.plans import deliveries, line_updates
from starkeep.queries import streams_sql
from starkeep.sources.table import Table
from starkeep.streaming import dimensions, orders
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_parquet_rows,
    rows_of,
    table,
    write_rows,
)

TABLES = generate_edge_case_tables(seed=0)


@dataclass(frozen=True)
class StreamCase:
    feeds: tuple[str, ...]
    result: str
    sql: str
    # Surrogate key column. Its values depend on batching, so they only need to be unique.
    new_key: str | None = None


STREAM_CASES = {
    "order-files": StreamCase(
        ("order_exports",), "distinct_lines", streams_sql.STREAM_ORDER_EXPORTS
    ),
    "customer-sync": StreamCase(
        ("customer_snapshots",),
        "dim_customers",
        streams_sql.STREAM_CUSTOMER_SNAPSHOTS,
        "customer_key",
    ),
    "product-history": StreamCase(
        ("product_changes",),
        "product_history",
        streams_sql.STREAM_PRODUCT_HISTORY,
        "product_key",
    ),
    "fact-merge": StreamCase(
        ("order_detail_changes",), "fact_orders", streams_sql.STREAM_FACT_MERGE
    ),
    "order-join": StreamCase(
        ("src_orders", "src_order_details"),
        "staged_lines",
        streams_sql.STREAM_JOIN_ORDERS_LINES,
    ),
    "change-counts": StreamCase(
        ("order_detail_changes",), "change_counts", streams_sql.STREAM_CHANGE_COUNTS
    ),
}


class LandingZone:
    """A source directory where each delivery adds a Parquet file to a table."""

    def __init__(self, folder):
        self.folder = folder
        self.files = 0

    def deliver(self, name, rows):
        self.files += 1
        write_rows(
            self.folder / f"{name}.parquet" / f"{self.files}.parquet", name, rows
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(tmp_path / "landing")


def run_with_restart_after_each_write(run, monkeypatch, max_writes=5):
    """Run a stream to completion, failing it after each table publish, and return the restart count."""
    original_publish = Table.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "publish", publish_and_fail)
        for restart_count in range(max_writes + 1):
            try:
                run()
                return restart_count
            except StreamingQueryException as error:
                assert "stopped for the test" in str(error)
    raise AssertionError(
        "the stream keeps repeating writes that it has already published"
    )


def deliver_in_three_batches(stream_case, landing):
    """Deliver a stream's input rows in three shuffled batches, yielding each batch index."""
    for static_table in {"src_categories", "src_orders"} - set(stream_case.feeds):
        landing.deliver(static_table, TABLES[static_table])
    rng = random.Random(1)
    shuffled_feeds = {
        feed: rng.sample(TABLES[feed], len(TABLES[feed])) for feed in stream_case.feeds
    }
    for batch_index in range(3):
        for feed, rows in shuffled_feeds.items():
            landing.deliver(feed, rows[batch_index::3])
        yield batch_index


def assert_final_result(stream_case, warehouse, folder):
    result_df = warehouse[stream_case.result]
    assert_matches_sql(result_df, stream_case.sql, folder, ignore=[stream_case.new_key])
    if stream_case.new_key:
        assert (
            result_df.select(stream_case.new_key).distinct().count()
            == result_df.count()
        )


@pytest.mark.parametrize("name", STREAM_CASES)
def test_result_is_independent_of_batching_and_restarts(
    name, landing, warehouse, awkward_folder, monkeypatch
):
    run = partial(run_stream, name, landing, warehouse.adopt(awkward_folder))
    for batch_index in deliver_in_three_batches(STREAM_CASES[name], landing):
        if batch_index == 1:
            assert run_with_restart_after_each_write(run, monkeypatch) > 0
        else:
            run()
    assert_final_result(STREAM_CASES[name], warehouse, awkward_folder)


@pytest.mark.parametrize(
    ("name", "growing"),
    [
        ("order-files", ["distinct_lines"]),
        ("customer-sync", ["snapshot_archive"]),
        ("product-history", ["product_days", "product_history"]),
        ("fact-merge", ["fact_orders", "quarantine/unkeyed_changes"]),
        ("order-join", ["known_orders", "waiting_lines", "staged_lines"]),
    ],
)
def test_compaction_limits_part_count_and_preserves_result(
    name, growing, landing, warehouse, awkward_folder, monkeypatch
):
    run = partial(
        run_stream, name, landing, warehouse.adopt(awkward_folder), "--compact-every=1"
    )
    for batch_index in deliver_in_three_batches(STREAM_CASES[name], landing):
        if batch_index == 2:
            assert run_with_restart_after_each_write(
                run, monkeypatch, 5 + len(growing)
            ) > len(growing)
        else:
            run()
    assert_final_result(STREAM_CASES[name], warehouse, awkward_folder)
    for state in (warehouse.table(table_name).state() for table_name in growing):
        assert len(state.parts) in (1, 2) and not state.changes


def test_stream_continues_after_compaction(landing, warehouse, awkward_folder):
    stream_case = STREAM_CASES["order-join"]
    list(deliver_in_three_batches(stream_case, landing))
    run_stream(
        "order-join", landing, warehouse, "--files-per-batch=1", "--compact-every=2"
    )
    assert_final_result(stream_case, warehouse, awkward_folder)
    assert len(warehouse.table("waiting_lines").state().parts) == 2


def make_change_record(change_id, day, op, *values):
    changed_at = dt.datetime(1999, 12, day, 12)
    return change_id, changed_at, changed_at, op, *values


def run_stream(name, landing, warehouse, *more):
    main(
        [
            "stream",
            name,
            "--source",
            str(landing.folder),
            "--warehouse",
            warehouse.root,
            *more,
        ]
    )


@pytest.fixture
def shop(spark, landing, warehouse):
    """Seed the warehouse with one customer and one product, and land 300 orders for that customer."""
    dimension_rows = {
        "dim_products": (1, 76, "Syrup", 1, "Tea", 19950101, None, 1),
        "dim_customers": (1, "C0001", "Acme", None, None, 19950101, None, 1),
    }
    for name, row in dimension_rows.items():
        warehouse.table(name).replace(table(spark, name, [row]))
    landing.deliver(
        "src_orders", [(n, "C0001", dt.datetime(1998, 1, 1)) for n in range(300)]
    )
    landing.deliver("src_categories", [(1, "Tea")])
    return warehouse


@pytest.mark.parametrize(
    ("name", "feed", "row"),
    [
        (
            "fact-merge",
            "order_detail_changes",
            lambda n: make_change_record(n, 1, "U", n % 300, 76, n, 1),
        ),
        (
            "product-history",
            "product_changes",
            lambda n: make_change_record(n, 1, "U", n % 300, str(n), 1),
        ),
        ("order-join", "src_order_details", lambda n: (n, 76, 1, 1)),
    ],
)
def test_single_row_batch_has_low_write_amplification(landing, shop, name, feed, row):
    row_counts = []
    for row_ids in (range(600), [600]):
        landing.deliver(feed, map(row, row_ids))
        run_stream(name, landing, shop)
        row_counts.append(count_parquet_rows(Path(shop.root)))
    assert row_counts[0] > 300 and 1 <= row_counts[1] - row_counts[0] <= 3


def test_file_with_missing_column_fails_running_stream(spark, landing, shop):
    landing.deliver(
        "order_detail_changes", [make_change_record(1, 1, "I", 5, 76, 1, 1)]
    )
    source = Source(spark, str(landing.folder))
    stream_options = {
        "interval": "100 milliseconds",
        "before_batch": source.check_streams,
    }
    query = orders.start_fact_merge(
        source.stream("order_detail_changes"), source, shop, **stream_options
    )
    try:
        query.processAllAvailable()
        changes_df = table(
            spark, "order_detail_changes", [make_change_record(2, 2, "U", 5, 76, 1, 1)]
        ).coalesce(1)
        path = f"{landing.folder}/order_detail_changes.parquet"
        changes_df.drop("quantity").write.mode("append").parquet(path)
        with pytest.raises(StreamingQueryException, match="lacks the column quantity"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(shop["fact_orders"], [(5, 1, 19980101, 1, 1, 1)])
    with pytest.raises(ValueError, match="lacks the column quantity"):
        run_stream("fact-merge", landing, shop)


def test_only_latest_unmatched_changes_are_quarantined_and_retried_once(
    spark, landing, shop
):
    for change_records in (
        [
            *(make_change_record(n, 1, "I", n, 77, 1, 1) for n in (1, 2, 3, 4)),
            make_change_record(5, 1, "I", 5, 78, 1, 1),
        ],
        [
            make_change_record(6, 2, "U", 2, 77, 1, 2),
            make_change_record(7, 2, "D", 3, 77, None, None),
        ],
    ):
        landing.deliver("order_detail_changes", change_records)
        run_stream("fact-merge", landing, shop)
    exports_df = table(
        spark, "order_exports", [(1, "a.csv", "4,C0001,01/01/1998,77,1,4")]
    )
    deliveries.upsert_facts(exports_df, shop, Load())
    assert_rows(shop["fact_orders"], [])

    late_product_df = table(
        spark, "dim_products", [(2, 77, "Jam", 1, "Tea", 19991203, None, 1)]
    )
    shop.table("dim_products").append(late_product_df, "jam")
    main(["retry", "--source", str(landing.folder), "--warehouse", shop.root])
    assert_rows(
        line_updates.retry_pending_lines(
            Source(spark, str(landing.folder)), shop, Load()
        ),
        [],
    )
    assert_rows(shop["fact_orders"], [(n, 1, 19980101, 2, 1, n) for n in (1, 2, 4)])
    assert_rows(shop["quarantine/unkeyed_changes"].select("change_id"), [(5,)])
    assert_rows(shop["quarantine/unkeyed_lines"], [])


def test_late_change_splits_version_and_preserves_existing_surrogate_keys(
    spark, landing, warehouse
):
    categories_df = table(spark, "src_categories", [(1, "Tea")])

    def apply_changes(*change_records):
        landing.deliver("product_changes", change_records)
        changes_df = Source(spark, str(landing.folder)).stream("product_changes")
        dimensions.start_product_history(
            changes_df, categories_df, warehouse
        ).awaitTermination()
        columns = ("product_key", "product_name", "start_date", "end_date")
        return warehouse["product_history"].select(*columns)

    initial_history_df = apply_changes(
        make_change_record(1, 1, "I", 7, "Green", 1),
        make_change_record(3, 3, "U", 7, "Green", 1),
    )
    assert_rows(initial_history_df, [(1, "Green", 19991201, None)])
    assert_rows(
        apply_changes(make_change_record(2, 2, "U", 7, "Black", 1)),
        [
            (1, "Green", 19991201, 19991202),
            (2, "Black", 19991202, 19991203),
            (3, "Green", 19991203, None),
        ],
    )
    assert_rows(
        apply_changes(make_change_record(4, 2, "U", 7, "Green", 1)),
        [(1, "Green", 19991201, None)],
    )
    assert (4, "Mint", 19991205, None) in rows_of(
        apply_changes(make_change_record(5, 5, "I", 8, "Mint", 1))
    )


def test_running_stream_buffers_order_line_until_header_arrives(
    spark, landing, warehouse
):
    landing.deliver("src_orders", [])
    landing.deliver("src_order_details", [(1, 76, 2, 3), (None, 76, 2, 3)])
    source = Source(spark, str(landing.folder))
    headers_df = source.stream("src_orders")
    lines_df = source.stream("src_order_details")
    query = orders.start_order_join(
        headers_df, lines_df, warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(warehouse["staged_lines"], [])
        assert_rows(warehouse["waiting_lines"], [(1, 76, 2, 3)])
        late_header_df = table(spark, "src_orders", [(1, "a", dt.datetime(2005, 1, 2))])
        late_header_df.write.mode("append").parquet(
            f"{landing.folder}/src_orders.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(warehouse["staged_lines"], [(1, 76, 2, 3, "a    ", 20050102)])
    assert_rows(warehouse["waiting_lines"], [])


def test_streams_catalog_table_one_file_per_batch(spark, landing, warehouse):
    for change_id in (1, 2, 1):
        landing.deliver(
            "order_detail_changes", [make_change_record(change_id, 1, "U", 5, 76, 1, 1)]
        )
    spark.sql(f"CREATE DATABASE shop LOCATION '{landing.folder}/shop'")
    path = f"{landing.folder}/order_detail_changes.parquet"
    spark.catalog.createTable("shop.order_detail_changes", path)
    changes_df = Source(spark, "catalog:shop").stream(
        "order_detail_changes", files_per_batch=1
    )
    orders.start_change_counts(changes_df, warehouse).awaitTermination()
    assert warehouse.table("change_counts").state().number == 3
    assert_rows(
        warehouse["change_counts"], [(dt.datetime(1999, 12, 1, 12), 2, 0, 2, 0, 0)]
    )


def test_stream_leaves_session_config_unchanged(spark, warehouse, awkward_folder):
    original_conf = spark.conf.getAll
    changes_df = Source(spark, awkward_folder).stream("order_detail_changes")
    orders.start_change_counts(changes_df, warehouse).awaitTermination()
    assert spark.conf.getAll == original_conf
