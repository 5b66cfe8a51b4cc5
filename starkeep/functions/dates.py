"""Helpers for integer yyyyMMdd date keys and English weekday and month names.

All values are derived from year, month and day fields without converting to an instant, so results
are independent of the session time zone and locale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkeep.functions.logic import as_column, int_divide

WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTHS = (
    "January February March April May June July August September October November December"
).split()


def to_date_key(date: dt.date) -> int:
    """Convert a Python date to a date key."""
    return date.year * 10000 + date.month * 100 + date.day


def today_key() -> int:
    """Return the date key for the current local date."""
    return to_date_key(dt.date.today())


def date_key(date_col: Column | str) -> Column:
    """Convert a date or timestamp column to a date key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_of(key: Column | str) -> Column:
    """Extract the year from a date key."""
    return int_divide(key, 10000)


def month_of(key: Column | str) -> Column:
    """Convert a date key to a month key (yyyyMM)."""
    return int_divide(key, 100)


def quarter_of(key: Column | str) -> Column:
    """Convert a date key to a quarter key (year * 100 + quarter)."""
    return year_of(key) * 100 + int_divide(month_of(key) % 100 + 2, 3)


def is_real_day(key: Column | str) -> Column:
    """Check whether a date key is a valid Gregorian date in the years 1 to 9999."""
    year = year_of(key)
    month = month_of(key) % 100
    day = as_column(key) % 100
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days_in_month = (
        F.when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    return year.between(1, 9999) & month.between(1, 12) & day.between(1, days_in_month)


def date_from_key(key: Column | str) -> Column:
    """Convert a date key to a date. The key must represent a valid date."""
    return F.make_date(year_of(key), month_of(key) % 100, as_column(key) % 100)


def hour_start(ts_col: Column | str) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    parts = (F.year(ts_col), F.month(ts_col), F.dayofmonth(ts_col), F.hour(ts_col))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def weekday_name(date_col: Column | str) -> Column:
    """Return the English weekday name, 'Monday' to 'Sunday'."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date_col))


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, 'January' to 'December'."""
    return F.get(F.lit(MONTHS), F.month(date_col) - 1)


def format_us_date(date_col: Column | str) -> Column:
    """Format a date as MM-dd-yyyy."""
    text = F.format_string(
        "%02d-%02d-%04d", F.month(date_col), F.dayofmonth(date_col), F.year(date_col)
    )
    return F.when(F.isnotnull(date_col), text)


def parse_us_date(text: Column | str) -> Column:
    """Parse a date in strict MM/dd/yyyy format, returning null for invalid input."""
    text = as_column(text)
    iso = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso.try_cast("date")
    )
