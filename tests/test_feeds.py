"""Test change log replay and order file parsing against row-by-row Python implementations."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from starkeep import Source
from starkeep.functions.dates import to_date_key
from starkeep.operators.changelog import apply_changelog
from starkeep.plans import change_logs
from starkeep.plans.model import LINE_KEY
from starkeep.sources import order_files
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows, rows_of

TABLES = generate_edge_case_tables(seed=0)


def get_sorted_changes(table_name):
    return sorted(set(TABLES[table_name]), key=lambda change: (change[1], change[0]))


def test_product_changes_match_sequential_sync(
    spark, warehouse, awkward_folder, any_size
):
    categories = {id_: name and name[:100] for id_, name in TABLES["src_categories"]}
    versions = TABLES["dim_products"]
    for _, changed_at, _, op, product_id, name, category in get_sorted_changes(
        "product_changes"
    ):
        in_source = op != "D" and category in categories
        source_values = {(name, category, categories[category])} if in_source else set()
        current_versions = [
            row for row in versions if row[1] == product_id and row[-1] == 1
        ]
        if source_values != {row[2:5] for row in current_versions}:
            date_key, next_key = (
                to_date_key(changed_at),
                max(row[0] for row in versions) + 1,
            )
            versions = [
                (*row[:-2], date_key, 0) if row in current_versions else row
                for row in versions
            ]
            versions += [
                (next_key, product_id, *values, date_key, None, 1)
                for values in source_values
            ]

    source = Source(spark, awkward_folder)
    warehouse.adopt(awkward_folder)
    assert_rows(change_logs.apply_product_changes(source, warehouse), versions)


def test_apply_changelog_matches_sequential_replay_and_is_idempotent(
    spark, awkward_folder
):
    expected = [(*line, None) for line in TABLES["src_order_details"]]
    for change_id, _, _, op, *line in get_sorted_changes("order_detail_changes"):
        expected = [row for row in expected if list(row[:2]) != line[:2]]
        expected += [] if op == "D" else [(*line, change_id)]

    source = Source(spark, awkward_folder)
    changes_df = source["order_detail_changes"]
    result_df = apply_changelog(source["src_order_details"], changes_df, LINE_KEY)
    assert_rows(result_df, expected)
    assert rows_of(
        apply_changelog(result_df.drop("last_change_id"), changes_df, LINE_KEY)
    ) == rows_of(result_df)


def number(text, pattern, min_value, max_value):
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    if not min_value <= value <= max_value:
        raise ValueError(text)
    return value


def parse_field(name, text):
    if not text and name in order_files.OPTIONAL_FIELDS:
        return None
    match name:
        case "order_id" | "product_id":
            return number(text, r"\d+", 0, 2**63 - 1)
        case "quantity":
            return number(text, r"-?\d+", -(2**31), 2**31 - 1)
        case "unit_price":
            limit = 10**15 - Decimal("0.0001")
            return number(text, r"-?\d+(\.\d+)?", -limit, limit)
        case "order_date" if re.fullmatch(r"\d\d/\d\d/\d{4}", text, re.ASCII):
            return dt.datetime.strptime(text, "%m/%d/%Y").date()
        case "customer_id" if text:
            return text
    raise ValueError(text)


def reference_parse_line(line):
    null_fields = [None] * len(order_files.FIELDS)
    if not line or not line.strip(" ") or line.startswith("order_id,"):
        return *null_fields, "skipped"
    if line.count(",") != 5:
        return *null_fields, "field_count"
    values = []
    for name, text in zip(order_files.FIELDS, line.split(","), strict=True):
        try:
            values.append(parse_field(name, text.strip(" ")))
        except ValueError:
            return *null_fields, name
    return *values, None


def test_parsed_values_and_reject_reasons_match_reference_parser(spark, awkward_folder):
    expected = [
        (*row, *reference_parse_line(row[-1])) for row in TABLES["order_exports"]
    ]
    assert {row[-1] for row in expected} == {
        None,
        "skipped",
        "field_count",
        *order_files.FIELDS,
    }
    assert_rows(
        order_files.parse_lines(Source(spark, awkward_folder)["order_exports"]),
        expected,
    )
