from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starkeep import Calendar
from starkeep.functions import dates, logic, numbers, text
from starkeep.session import temporary_settings
from tests.support import assert_rows, table


def assert_maps(spark, function, expected, data_type="string"):
    input_df = table(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_text_width_is_measured_in_code_points(spark):
    truncated = {"🌿🌿🌿🌿": "🌿🌿🌿", "a ": "a ", "": "", None: None}
    padded = {"🌿🌿🌿🌿": "🌿🌿🌿", "ł": "ł  ", "": "   ", None: None}
    assert_maps(spark, lambda value: text.truncate_to_width(value, 3), truncated)
    assert_maps(spark, lambda value: text.to_fixed_width(value, 3), padded)
    assert_maps(
        spark,
        lambda value: text.truncated_suffix(value, 3),
        {"🌿🌿🌿ab": "ab", "a": "", None: None},
    )


def test_only_spaces_count_as_padding(spark):
    assert_maps(spark, text.caseless, {" ŁÓDŹ  ": " łódź", "A\t": "a\t", None: None})
    assert_maps(spark, text.match_form, {" ŁÓDŹ ": "łódź", "  ": None, "\t": "\t"})


def test_integers_are_parsed_strictly(spark):
    malformed = dict.fromkeys(["", "+1", "1.0", "1e3", "٣", "1\n", " 1", None])
    ids = {"0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "-1": None}
    ints = {"-0": 0, str(-(2**31)): -(2**31), str(2**31): None}
    assert_maps(spark, numbers.parse_id, malformed | ids)
    assert_maps(spark, numbers.parse_int, malformed | ints)


def test_money_is_rounded_half_away_from_zero(spark):
    amounts = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.00004" + "9" * 60: Decimal("1.0000"),
        "0" * 60 + "2": Decimal(2),
        "999999999999999.99994": Decimal("999999999999999.9999"),
    }
    malformed = dict.fromkeys(
        ["999999999999999.99995", "9" * 60, ".5", "5.", "1,5", "NaN", ""]
    )
    assert_maps(spark, numbers.parse_money, amounts | malformed)


def test_us_dates_are_parsed_strictly(spark):
    valid_dates = {
        "02/29/1996": dt.date(1996, 2, 29),
        "12/31/9999": dt.date(9999, 12, 31),
    }
    malformed = [
        "02/29/1900",
        "2/3/1999",
        "13/01/1999",
        "01/01/0000",
        "1999-01-01",
        "01/01/1999\n",
        "",
    ]
    assert_maps(spark, dates.parse_us_date, valid_dates | dict.fromkeys(malformed))


def test_date_key_validation_matches_python(spark):
    def is_valid_date_key(key):
        try:
            return bool(dt.date(key // 10000, key // 100 % 100, key % 100))
        except ValueError:
            return False

    keys = [
        year * 10000 + month_day
        for year in (0, 1900, 1996, 1999, 2000)
        for month_day in range(1400)
    ]
    keys += [-19960101, 2**31 - 1, -(2**31)]
    assert_maps(
        spark, dates.is_real_day, {key: is_valid_date_key(key) for key in keys}, "int"
    )


def test_measures_differ_propagates_null_unless_null_safe(spark):
    cases = {
        (1, 1, 2, 2): (False, False),
        (1, 1, 2, 3): (True, True),
        (1, None, 2, 2): (None, True),
        (1, None, 2, 3): (True, True),
        (None, None, 2, 2): (None, False),
    }
    column_pairs = [("a", "b"), ("c", "d")]
    result_df = table(spark, "a int, b int, c int, d int", cases).select(
        "*",
        logic.measures_differ(column_pairs),
        logic.measures_differ(column_pairs, null_safe=True),
    )
    assert_rows(result_df, [values + expected for values, expected in cases.items()])


def test_decode_returns_null_for_unknown_code(spark):
    labels = {1: "done", -1: "failed"}
    expected = labels | {0: None, None: None}
    assert_maps(spark, lambda code: logic.decode(code, labels), expected, "int")


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_calendar_dates_and_labels_are_independent_of_time_zone(spark, zone):
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = Calendar.parse("01/01/1990", "12/31/1999").table(spark).collect()
    attributes_by_date = {row.date_key: row[1:] for row in rows}
    assert len(attributes_by_date) == len(rows) == 3652
    assert attributes_by_date[19941231][0] == "Saturday, 12-31-1994"
    assert attributes_by_date[19960229] == (
        "Thursday, 02-29-1996",
        199602,
        "February - 1996",
        199601,
        "Q1 - 1996",
        1996,
        "1996",
    )


def test_calendar_bounds_are_inclusive_and_reversed_range_is_empty(spark):
    assert Calendar.parse("05/06/1998", "05/06/1998").table(spark).count() == 1
    assert Calendar.parse("05/06/1998", "05/01/1998").table(spark).count() == 0


def test_calendar_covers_entire_last_day(spark):
    expected = {
        dt.datetime(1989, 12, 31, 23, 59, 59, 999999): False,
        dt.datetime(1990, 1, 1): True,
        dt.datetime(1999, 12, 31, 23, 59, 59, 999999): True,
        dt.datetime(2000, 1, 1): False,
    }
    assert_maps(
        spark,
        Calendar.parse("01/01/1990", "12/31/1999").covers,
        expected,
        "timestamp_ntz",
    )
