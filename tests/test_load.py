"""End-to-end load tests with row-level assertions on a small order database."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starkeep import Calendar, Load, Policy, Warehouse, resume_load, run_load
from starkeep.functions.dates import today_key
from starkeep.operators.actions import ActionCounts
from starkeep.plans import audits, change_logs, dimensions, exports, extracts, upkeep
from starkeep.plans.load import STEPS
from starkeep.sources.schemas import WAREHOUSE_SCHEMAS
from starkeep.sources.source import Source
from tests.support import assert_rows, rows_of, table

DAY_0 = 20020101
DAY_1 = 20020102
DAY_2 = 20020103
DAY_3 = 20020104
ORDER_TIMESTAMP = dt.datetime(1998, 5, 6, 9, 30)

SEED_TABLES = {
    "src_categories": [(2, "Sauces")],
    "src_products": [(76, "Syrup", 2)],
    "src_customers": [("C1", "Acme", "Kim", "1 Quay", "Oslo", "Norway")],
    "src_orders": [(10, "C1", ORDER_TIMESTAMP), (11, "C1 ", ORDER_TIMESTAMP)],
    "src_order_details": [(10, 76, 18, 5)],
}
SYRUP_PRODUCT_ROW = (1, 76, "Syrup", 2, "Sauces", DAY_0, None, 1)
ACME_CUSTOMER_ROW = (1, "C1   ", "Acme", "Oslo", "Norway", DAY_0, None, 1)
FIRST_FACT_ROW = (10, 1, 19980506, 1, 18, 5)


@pytest.fixture
def extract(spark):
    """Return a source table factory: kwargs append to the seed rows, `overrides` replaces them."""

    def build_source_tables(overrides=None, **extra_rows):
        tables = {
            name: rows + extra_rows.get(name, []) for name, rows in SEED_TABLES.items()
        } | (overrides or {})
        return {name: table(spark, name, rows) for name, rows in tables.items()}

    return build_source_tables


@pytest.fixture
def seeded(warehouse, extract):
    assert run_load(extract(), warehouse, Load(DAY_0)).succeeded
    return warehouse


def test_initial_load_creates_and_logs_all_tables(seeded):
    assert_rows(seeded["dim_products"], [SYRUP_PRODUCT_ROW])
    assert_rows(seeded["dim_customers"], [ACME_CUSTOMER_ROW])
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])
    assert seeded["dim_dates"].count() == 3652
    log_df = seeded["load_log"].select(
        "load_date", "step", "object", "status", "inserted"
    )
    insert_counts = [1, 1, 3652, 1]
    assert_rows(
        log_df,
        [(DAY_0, n + 1, name, 1, insert_counts[n]) for n, name in enumerate(STEPS)],
    )


def test_load_date_defaults_to_today():
    assert Load().date == today_key()


@pytest.mark.parametrize("date", [19990229, 199911, "19991201", dt.date(1999, 12, 1)])
def test_load_rejects_invalid_date_key(date):
    with pytest.raises(ValueError):
        Load(date)


def test_adopt_rejects_folder_without_warehouse_tables(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_orders"):
        warehouse.adopt(str(tmp_path))
    assert warehouse["fact_orders"].count() == 0


@pytest.mark.parametrize(("restamp", "first_end"), [(True, DAY_3), (False, DAY_2)])
def test_product_history_tracks_insert_update_and_delete(
    seeded, extract, restamp, first_end
):
    for load_date, extra_products in [
        (DAY_1, [(77, "Jam", 2)]),
        (DAY_2, [(77, "Jelly", 2)]),
        (DAY_3, []),
    ]:
        load = Load(load_date, products=Policy(restamp_history=restamp))
        run_load(extract(src_products=extra_products), seeded, load, ["dim_products"])
    jam_row = (2, 77, "Jam", 2, "Sauces", DAY_1, first_end, 0)
    jelly_row = (3, 77, "Jelly", 2, "Sauces", DAY_2, DAY_3, 0)
    assert_rows(seeded["dim_products"], [SYRUP_PRODUCT_ROW, jam_row, jelly_row])


def test_customer_history_tracks_insert_update_and_delete(seeded, extract):
    for load_date, names in [(DAY_1, ["Bolt"]), (DAY_2, ["Nut"]), (DAY_3, [])]:
        extra_customers = [("b", name, None, None, "Rome", None) for name in names]
        run_load(
            extract(src_customers=extra_customers),
            seeded,
            Load(load_date),
            ["dim_customers"],
        )
    bolt_row = (2, "b    ", "Bolt", "Rome", None, DAY_1, DAY_3, 0)
    nut_row = (3, "b    ", "Nut", "Rome", None, DAY_2, DAY_3, 0)
    assert_rows(seeded["dim_customers"], [ACME_CUSTOMER_ROW, bolt_row, nut_row])


def test_order_lines_are_inserted_updated_and_deleted(seeded, extract):
    stages = [
        ([(10, 76, 18, 5), (11, 76, 15, 2)], ActionCounts(inserted=1, unchanged=1)),
        ([(10, 76, 18, 100), (11, 76, 15, 100)], ActionCounts(updated=2)),
        ([], ActionCounts(deleted=2)),
    ]
    for order_lines, expected_counts in stages:
        source = extract(overrides={"src_order_details": order_lines})
        result = run_load(source, seeded, Load(DAY_1), ["fact_orders"])
        assert result.steps["fact_orders"].counts == expected_counts
        assert_rows(
            seeded["fact_orders"],
            [(row[0], 1, 19980506, 1, *row[2:]) for row in order_lines],
        )


def test_category_rename_rekeys_facts_to_new_product_versions(seeded, extract):
    result = run_load(
        extract(overrides={"src_categories": [(2, "Dips")]}), seeded, Load(DAY_1)
    )
    assert result.steps["fact_orders"].counts == ActionCounts(inserted=1, deleted=1)
    assert_rows(seeded["fact_orders"], [(10, 1, 19980506, 2, 18, 5)])


def test_facts_keyed_at_order_date_are_unchanged_when_versions_expire(seeded, extract):
    for load_date, products in [(DAY_1, [(76, "Treacle", 2)]), (DAY_2, [])]:
        source = extract(overrides={"src_products": products})
        result = run_load(source, seeded, Load(load_date, keys_at_order_date=True))
        assert result.steps["fact_orders"].counts == ActionCounts(unchanged=1)
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])


def test_surrogate_keys_can_be_resolved_from_another_warehouse(spark, extract):
    other_warehouse = {
        "dim_products": table(spark, "dim_products", [(500, *SYRUP_PRODUCT_ROW[1:])]),
        "dim_customers": table(spark, "dim_customers", [(600, *ACME_CUSTOMER_ROW[1:])]),
    }
    assert_rows(
        extracts.facts(extract(), keys_from=other_warehouse),
        [(10, 600, 19980506, 500, 18, 5)],
    )


def test_null_and_conflicting_keys_are_quarantined_without_changing_targets(
    seeded, extract
):
    source = extract(
        src_customers=[("C1", "Other", *[None] * 4), (None, "Nobody", *[None] * 4)],
        src_order_details=[
            (10, 76, 18, 6),
            (11, 76, 1, 1),
            (11, 76, 2, 1),
            (11, None, 1, 1),
        ],
    )
    assert run_load(source, seeded, Load(DAY_1)).succeeded
    assert_rows(seeded["dim_customers"], [ACME_CUSTOMER_ROW])
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])
    assert_rows(
        seeded["quarantine/dim_customers"].select(
            "customer_name", "reason", "load_date"
        ),
        [
            ("Acme", "conflict", DAY_1),
            ("Other", "conflict", DAY_1),
            ("Nobody", "null_key", DAY_1),
        ],
    )
    conflicts = [(order_id, 1, 19980506, 1, DAY_1) for order_id in (10, 11)]
    assert_rows(seeded["quarantine/fact_orders"], conflicts)
    assert_rows(seeded["quarantine/src_order_details"], [(11, None, 1, 1, DAY_1)])


def test_calendar_step_fails_when_facts_are_outside_new_range(seeded, extract):
    load = Load(DAY_1, Calendar.parse("01/01/2000", "01/31/2000"))
    result = run_load(extract(), seeded, load, ["dim_dates"])
    assert not result.succeeded and "1 stored facts" in result.log.first().error
    assert seeded["dim_dates"].count() == 31
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])


def test_failed_step_does_not_block_others_and_is_retried_on_resume(seeded, extract):
    order_lines = [(11, 77, 3, 1), (11, 76, 1, 1)]
    source = extract(src_products=[(77, "Jam", 2)], src_order_details=order_lines)
    incomplete_source = {
        name: df for name, df in source.items() if name != "src_categories"
    }
    result = run_load(incomplete_source, seeded, Load(DAY_1))
    assert [step.status for step in result.steps.values()] == [-1, 1, 1, 1]
    assert "src_categories" in result.log.filter("status = -1").first().error
    assert_rows(seeded["dim_products"], [SYRUP_PRODUCT_ROW])
    assert seeded["fact_orders"].count() == 2
    with pytest.raises(KeyError):
        result.require("dim_products")

    assert resume_load(source, seeded).succeeded
    assert seeded["fact_orders"].count() == 3


def test_resume_after_fact_step_failure_matches_uninterrupted_load(
    spark, tmp_path, awkward_folder
):
    source = Source(spark, awkward_folder)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "unbroken")).adopt(
        awkward_folder
    )
    interrupted_warehouse = Warehouse(spark, str(tmp_path / "stopped")).adopt(
        awkward_folder
    )
    settings = {"customers": Policy(ignore_case=["customer_city"]), "null_safe": True}
    expected = run_load(source, baseline_warehouse, Load(19991201, **settings))

    order_lines_df = source["src_order_details"]
    failing_df = order_lines_df.filter(
        F.assert_true(~F.col("quantity").eqNullSafe(-7)).isNull()
    )
    failing_source = source.with_tables(src_order_details=failing_df)
    result = run_load(failing_source, interrupted_warehouse, Load(19991201, **settings))
    assert result.steps["fact_orders"].error
    assert rows_of(interrupted_warehouse["fact_orders"]) == rows_of(
        source["fact_orders"]
    )
    dimension_states = [interrupted_warehouse.table(name).state() for name in STEPS[:3]]

    resumed_result = resume_load(source, Warehouse(spark, interrupted_warehouse.root))
    assert resumed_result.steps == expected.steps
    assert [
        interrupted_warehouse.table(name).state() for name in STEPS[:3]
    ] == dimension_states
    for name in STEPS:
        assert rows_of(interrupted_warehouse[name]) == rows_of(baseline_warehouse[name])


def test_max_loss_rejects_truncated_extract(seeded, extract):
    truncated_source = extract(overrides={"src_products": [], "src_order_details": []})
    result = run_load(truncated_source, seeded, Load(DAY_1, max_loss=0.5))
    assert [step.status for step in result.steps.values()] == [-1, 1, 1, -1]
    assert_rows(seeded["dim_products"], [SYRUP_PRODUCT_ROW])
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])


def test_load_is_idempotent(spark, warehouse, awkward_folder):
    source = Source(spark, awkward_folder)
    run_load(source, warehouse.adopt(awkward_folder), Load(19991201))
    rows_before = {name: rows_of(warehouse[name]) for name in STEPS}
    assert run_load(source, warehouse, Load(19991202)).succeeded
    assert {name: rows_of(warehouse[name]) for name in STEPS} == rows_before
    assert audits.check_foreign_keys(warehouse).count() == 0
    assert [row.passed for row in warehouse["foreign_key_report"].collect()] == [
        True
    ] * 3


def test_rejects_unknown_steps_and_resume_without_prior_load(warehouse):
    with pytest.raises(ValueError, match="dim_shops"):
        run_load({}, warehouse, steps=["dim_shops"])
    with pytest.raises(ValueError, match="no load"):
        resume_load({}, warehouse)


def test_surrogate_key_is_not_reused_after_rollback(seeded, extract):
    run_load(
        extract(src_products=[(77, "Jam", 2)]), seeded, Load(DAY_1), ["dim_products"]
    )
    upkeep.roll_back_dimension(seeded, "dim_products", DAY_0)
    run_load(
        extract(src_products=[(78, "Salt", 2)]), seeded, Load(DAY_2), ["dim_products"]
    )
    assert_rows(
        seeded["dim_products"],
        [SYRUP_PRODUCT_ROW, (3, 78, "Salt", 2, "Sauces", DAY_2, None, 1)],
    )


def test_added_attribute_is_preserved_by_later_syncs(seeded, extract):
    dimensions.add_customer_attribute(extract(), seeded, "contact_name", "contact")
    source = extract(src_customers=[("C2", "Bolt", "Lee", None, None, None)])
    run_load(source, seeded, Load(DAY_1), ["dim_customers"])
    bolt_row = (2, "C2   ", "Bolt", None, None, DAY_1, None, 1, None)
    assert_rows(seeded["dim_customers"], [(*ACME_CUSTOMER_ROW, "Kim"), bolt_row])


def test_inferred_member_is_inserted_once_for_unknown_customer(seeded, extract):
    source = extract(
        src_orders=[
            (12, "new", None),
            (13, "new  x", ORDER_TIMESTAMP),
            (14, None, ORDER_TIMESTAMP),
        ]
    )
    inferred_row = (2, "new  ", None, None, None, DAY_1, None, 1)
    inserted_df = dimensions.infer_missing_customers(source, seeded, Load(DAY_1))
    assert_rows(inserted_df, [(*inferred_row, 2)])
    assert_rows(dimensions.infer_missing_customers(source, seeded, Load(DAY_2)), [])
    assert_rows(seeded["dim_customers"], [ACME_CUSTOMER_ROW, inferred_row])


@pytest.mark.parametrize("in_catalog", [False, True])
@pytest.mark.parametrize(
    ("name", "column", "step"),
    [
        ("src_categories", "category_name", "dim_products"),
        ("src_products", "category_id", "dim_products"),
        ("src_customers", "customer_id", "dim_customers"),
        ("src_orders", "order_date", "fact_orders"),
        ("src_order_details", "quantity", "fact_orders"),
    ],
)
def test_missing_source_column_fails_dependent_step(
    spark, seeded, extract, tmp_path, name, column, step, in_catalog
):
    for table_name, df in extract().items():
        renamed_df = (
            df.withColumnRenamed(column, "renamed") if table_name == name else df
        )
        if in_catalog:
            renamed_df.createOrReplaceGlobalTempView(table_name)
        else:
            # Only one of the table's files lacks the column.
            for part_df in {df, renamed_df}:
                part_df.write.mode("append").parquet(
                    str(tmp_path / f"{table_name}.parquet")
                )
    state_before = seeded.table(step).state()
    source = Source(spark, "catalog:global_temp" if in_catalog else str(tmp_path))
    (log_entry,) = run_load(source, seeded, Load(DAY_1), [step]).log.collect()
    assert (
        log_entry.status == -1
        and f"{name} lacks the column {column}" in log_entry.error
    )
    assert seeded.table(step).state() == state_before


def test_resume_and_change_log_replay_do_not_overwrite_newer_history(
    spark, seeded, extract
):
    def apply_changes(*entries):
        change_log_df = table(spark, "product_changes", entries)
        return change_logs.apply_product_changes(
            extract() | {"product_changes": change_log_df}, seeded
        )

    def make_rename_event(change_id, day, name):
        return (
            change_id,
            dt.datetime(2002, 1, day),
            dt.datetime(2002, 1, 9),
            "U",
            76,
            name,
            2,
        )

    initial_events = [make_rename_event(1, 2, "Jam"), make_rename_event(5, 4, "Jelly")]
    first_run_rows = rows_of(apply_changes(*initial_events))
    states_before = [seeded.table(name).state() for name in STEPS]
    assert rows_of(apply_changes(*initial_events)) == first_run_rows
    assert resume_load(extract(), seeded).succeeded
    assert [seeded.table(name).state() for name in STEPS] == states_before
    assert (
        "too late"
        in run_load(extract(), seeded, Load(DAY_2), STEPS[:1]).log.first().error
    )

    versions_df = apply_changes(
        *initial_events,
        make_rename_event(3, 3, "Overtaken"),
        make_rename_event(2, 5, "Honey"),
    )
    assert_rows(
        versions_df.select("product_name", "start_date", "end_date"),
        [
            ("Syrup", DAY_0, DAY_1),
            ("Jam", DAY_1, DAY_3),
            ("Jelly", DAY_3, 20020105),
            ("Honey", 20020105, None),
        ],
    )
    assert_rows(
        seeded["quarantine/product_changes"], [make_rename_event(3, 3, "Overtaken")]
    )

    upkeep.roll_back_dimension(seeded, "dim_products", DAY_1)
    assert_rows(
        apply_changes(*initial_events).select("product_name"),
        [("Syrup",), ("Jam",), ("Jelly",)],
    )


def test_resume_is_limited_to_originally_requested_steps(seeded, extract):
    source = extract(overrides={"src_products": [], "src_order_details": []})
    run_load(source, seeded, Load(DAY_1), ["dim_products"])
    assert list(resume_load(source, seeded).steps) == ["dim_products"]
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW])


def test_load_preserves_extended_calendar_and_filters_facts_by_stored_dates(
    seeded, extract
):
    out_of_range_order = (12, "C1", dt.datetime(2001, 2, 3))
    source = extract(
        src_orders=[out_of_range_order], src_order_details=[(12, 76, 1, 1)]
    )
    calendar_df = dimensions.extend_calendar(source, seeded, Load(DAY_1))
    assert run_load(source, seeded, Load(DAY_1)).succeeded
    assert rows_of(seeded["dim_dates"]) == rows_of(calendar_df)
    assert_rows(seeded["fact_orders"], [FIRST_FACT_ROW, (12, 1, 20010203, 1, 1, 1)])

    seeded.table("dim_dates").replace(calendar_df.filter("date_key <> 19980506"))
    run_load(source, seeded, Load(DAY_2), ["fact_orders"])
    assert_rows(seeded["fact_orders"].select("order_id"), [(12,)])


@pytest.mark.parametrize("at_order_date", [False, True])
def test_case_insensitive_id_matching_preserves_stored_case(
    seeded, extract, at_order_date
):
    acme_attributes = SEED_TABLES["src_customers"][0][1:]
    source = extract(
        overrides={
            "src_customers": [
                ("c1", *acme_attributes),
                ("éb", *acme_attributes),
                ("ÉB", *acme_attributes),
            ]
        },
        src_orders=[(12, "c1", ORDER_TIMESTAMP), (13, "éB", ORDER_TIMESTAMP)],
        src_order_details=[(12, 76, 1, 1), (13, 76, 1, 1)],
    )
    for load_date in (DAY_1, DAY_2):
        load = Load(
            load_date,
            customers=Policy(caseless_ids=True),
            keys_at_order_date=at_order_date,
        )
        assert run_load(source, seeded, load).succeeded
        assert_rows(
            seeded["dim_customers"],
            [ACME_CUSTOMER_ROW, (2, "ÉB   ", *ACME_CUSTOMER_ROW[2:5], DAY_1, None, 1)],
        )
        order_customers_df = seeded["fact_orders"].select("order_id", "customer_key")
        assert_rows(order_customers_df, [(10, 1), (12, 1), (13, 2)])


def test_published_views_reflect_later_loads_of_same_warehouse_only(
    spark, seeded, extract
):
    seeded.publish_views()
    source = extract(src_order_details=[(11, 76, 1, 2)])
    run_load(source, Warehouse(spark, seeded.root), Load(DAY_1), ["fact_orders"])
    run_load(
        source, Warehouse(spark, f"{seeded.root}-other"), Load(DAY_1), ["fact_orders"]
    )
    sales_query = "SELECT product_name, count(*) FROM fact_orders NATURAL JOIN dim_products GROUP BY 1"
    assert_rows(spark.sql(sales_query), [("Syrup", 2)])


@pytest.mark.parametrize("file_format", exports.FORMATS)
def test_export_round_trips_data_and_rejects_existing_path(
    spark, tmp_path, awkward_folder, file_format
):
    calendar_df = Calendar.parse("02/28/1996", "03/01/1996").table(spark)
    stored_tables = Source(spark, awkward_folder).with_tables(dim_dates=calendar_df)
    exported_tables = exports.export_tables(stored_tables, str(tmp_path), file_format)
    for name in WAREHOUSE_SCHEMAS:
        assert exported_tables[name].dtypes == stored_tables[name].dtypes
        assert rows_of(exported_tables[name]) == rows_of(stored_tables[name])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_tables(stored_tables, str(tmp_path), file_format)
