"""Tests for point-in-time lookups and SCD Type 2 history maintenance jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starkeep import Calendar, Dimension, Source
from starkeep.functions.dates import to_date_key
from starkeep.operators import history, integrity, lookups
from starkeep.plans import upkeep
from starkeep.plans.model import FACTS, PRODUCTS
from tests.support import assert_rows, rows_of, table


@pytest.fixture
def stored(spark, warehouse, awkward_folder):
    """Seed `warehouse` with the edge-case dataset and return its initial tables."""
    warehouse.adopt(awkward_folder)
    return Source(spark, awkward_folder)


def find_facts_without_product(tables):
    foreign_key = {"product_key": "product_key"}
    return rows_of(
        integrity.find_orphans(
            tables["fact_orders"], tables["dim_products"], foreign_key
        )
    )


def test_lookup_as_of_matches_brute_force_search(spark, any_size):
    rng = random.Random(0)
    date_keys = [
        to_date_key(dt.date(1995, 12, 1) + dt.timedelta(offset))
        for offset in range(0, 900, 31)
    ]
    versions = [
        (
            key,
            rng.choice([0, rng.randrange(20)]),
            rng.choice(date_keys),
            rng.choice([None, *date_keys]),
        )
        for key in range(150)
    ]

    def find_expected_key(id_, date_key):
        matches = [
            (start, key)
            for key, business_key, start, end in versions
            if business_key == id_
            and start <= date_key
            and (end is None or date_key < end)
        ]
        return max(matches)[1] if matches else None

    spec = Dimension("key", ("id",), ())
    dim_df = table(spark, "key long, id int, start_date int, end_date int", versions)
    calendar = Calendar.parse("01/01/1995", "12/31/1998")
    lookup_rows = [
        (id_, date_key)
        for id_ in [None, *range(21)]
        for date_key in [19950101, 19961231, *date_keys]
    ]
    result_df = lookups.lookup_as_of(
        table(spark, "id int, day int", lookup_rows), dim_df, spec, "day", calendar
    )
    assert_rows(
        result_df,
        [
            (id_, date_key, find_expected_key(id_, date_key))
            for id_, date_key in lookup_rows
        ],
    )


def test_repair_end_dates_removes_overlaps_and_is_idempotent(warehouse, stored):
    assert (
        upkeep.repair_end_dates(warehouse, "dim_products").filter("repaired").count()
        > 0
    )
    assert warehouse["dim_products"].columns == stored["dim_products"].columns
    problems = history.find_history_problems(
        warehouse["dim_products"], PRODUCTS
    ).collect()
    assert not {"overlap", "several_current"} & {row.problem for row in problems}
    assert (
        upkeep.repair_end_dates(warehouse, "dim_products").filter("repaired").count()
        == 0
    )


def test_apply_key_map_remaps_facts_to_collapsed_versions(warehouse, stored):
    collapsed_rows = upkeep.collapse_repeated_versions(
        warehouse, "dim_products"
    ).collect()
    key_map = dict(warehouse["dim_products_key_map"].collect())
    assert (
        sum(row.versions for row in collapsed_rows)
        == len(key_map)
        == stored["dim_products"].count()
    )
    assert (
        set(key_map.values())
        == {row.product_key for row in collapsed_rows}
        != set(key_map)
    )

    remapped_df = upkeep.apply_key_map(warehouse, "dim_products")
    assert remapped_df.count() == stored["fact_orders"].count()
    assert find_facts_without_product(warehouse) == find_facts_without_product(stored)


def test_rollback_moves_later_versions_to_removed_table_and_is_idempotent(
    warehouse, stored
):
    restored_rows = upkeep.roll_back_dimension(
        warehouse, "dim_customers", 19990630
    ).collect()
    removed_df = warehouse["dim_customers_removed"]
    assert rows_of(removed_df) == rows_of(
        stored["dim_customers"].filter("start_date > 19990630")
    )
    assert (
        max(max(row.start_date, row.end_date or 0) for row in restored_rows) <= 19990630
    )
    assert_rows(
        upkeep.roll_back_dimension(warehouse, "dim_customers", 19990630), restored_rows
    )


def test_archiving_preserves_all_versions_without_orphaning_facts(warehouse, stored):
    for cutoff_date in (19970101, 19991231):
        assert (
            upkeep.archive_unused_versions(
                warehouse, "dim_products", cutoff_date
            ).count()
            > 0
        )
    all_versions_df = warehouse["dim_products"].union(warehouse["dim_products_archive"])
    assert rows_of(all_versions_df) == rows_of(stored["dim_products"])
    assert find_facts_without_product(warehouse) == find_facts_without_product(stored)


def test_rekeying_retains_or_quarantines_every_fact_and_is_idempotent(
    warehouse, stored
):
    assert upkeep.rekey_stale_facts(warehouse).count() > 0
    assert warehouse["fact_orders"].schema == stored["fact_orders"].schema
    facts_df = warehouse["fact_orders"]
    quarantined_df = warehouse["quarantine/colliding_facts"]
    assert facts_df.count() + quarantined_df.count() == stored["fact_orders"].count()
    assert facts_df.dropDuplicates(list(FACTS.keys)).count() == facts_df.count()
    assert upkeep.rekey_stale_facts(warehouse).count() == 0
