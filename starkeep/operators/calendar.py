"""Date ranges and the calendar dimension table built from them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions import dates
from starkeep.functions.logic import as_column

_DAYS_PER_TASK = 100_000


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `first` to `last`. Empty if `first` is after `last`."""

    first: dt.date
    last: dt.date

    @classmethod
    def parse(cls, first: str, last: str) -> Calendar:
        """Create a calendar from bounds in MM/dd/yyyy format."""
        return cls(
            *(dt.datetime.strptime(text, "%m/%d/%Y").date() for text in (first, last))
        )

    @property
    def size(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last day as date columns."""
        return F.lit(self.first.isoformat()).cast("date"), F.lit(
            self.last.isoformat()
        ).cast("date")

    def covers(self, date_col: Column | str) -> Column:
        """Check whether a date or timestamp is in range. Supports predicate pushdown."""
        return as_column(date_col).cast("date").between(*self.bounds())

    def with_keys(
        self, df: DataFrame, date_col: str, key_col: str, how: str = "inner"
    ) -> DataFrame:
        """Add the date key of `date_col` as `key_col`.

        Out-of-range rows are dropped, or get a null key if `how` is "left".
        """
        if how == "left":
            return df.withColumn(
                key_col, F.when(self.covers(date_col), dates.date_key(date_col))
            )
        return df.filter(self.covers(date_col)).withColumn(
            key_col, dates.date_key(date_col)
        )

    def has_key(self, key: Column | str) -> Column:
        """Check whether an integer is a valid date key in range, without joining the dimension."""
        in_range = as_column(key).between(
            dates.to_date_key(self.first), dates.to_date_key(self.last)
        )
        return in_range & dates.is_real_day(key)

    def widened_to(self, df: DataFrame, date_col: str) -> Calendar:
        """Return the smallest calendar covering this one and every non-null value of `date_col`."""
        day = F.col(date_col).cast("date")
        min_date, max_date = df.agg(F.min(day), F.max(day)).collect()[0]
        if min_date is None:
            return self
        return Calendar(min(self.first, min_date), max(self.last, max_date))

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per date, in a column named `day`."""
        offsets = spark.range(self.size, numPartitions=self.size // _DAYS_PER_TASK + 1)
        return offsets.select(
            F.date_add(self.bounds()[0], F.col("id").cast("int")).alias("day")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension with day, month, quarter and year keys and English names."""
        key, year = dates.date_key("day"), F.year("day")
        weekday = dates.weekday_name("day")
        month = dates.month_name("day")
        return self.days(spark).select(
            key.alias("date_key"),
            F.concat(weekday, F.lit(", "), dates.format_us_date("day")).alias(
                "usa_date_name"
            ),
            dates.month_of(key).alias("month_key"),
            F.format_string("%s - %04d", month, year).alias("month_name"),
            dates.quarter_of(key).alias("quarter_key"),
            F.format_string("Q%d - %d", F.quarter("day"), year).alias("quarter_name"),
            year.alias("year_key"),
            year.cast("string").alias("year_name"),
        )
