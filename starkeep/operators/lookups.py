"""Surrogate key lookups that resolve business ids and dates to dimension versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key, to_date_key, year_of
from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import (
    MIN_DATE_KEY,
    END,
    START,
    Dimension,
    current_rows,
)
from starkeep.operators.skew import with_size_stats, spread_join, star_join
from starkeep.sources.scratch import materialize

# The history of an id with more versions than this is flattened year by year.
LONG_HISTORY = 64

YEAR = "_year"
SINCE = "_since"
UNTIL = "_until"


def current_keys(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Return each id's current surrogate key, or the highest one if several are current."""
    return current_rows(dim).groupBy(*spec.ids).agg(F.max(spec.key).alias(spec.key))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    spec: Dimension,
    how: str = "inner",
    *,
    all_versions: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the current surrogate key of each row's business id.

    Unmatched rows are dropped, or get a null key with `how="left"`. With `all_versions`, a row is
    repeated for every version of its id. See `spread_join` for `like`.
    """
    dim_keys = (
        dim.select(*spec.ids, spec.key) if all_versions else current_keys(dim, spec)
    )
    if like is None and not all_versions and len(spec.ids) == 1:
        return star_join(df, {spec.ids[0]: dim_keys}, how)
    return spread_join(df, dim_keys, spec.ids, how, like=like)


def lookup_date_key(
    df: DataFrame,
    dim_dates: DataFrame,
    timestamp_col: str,
    name: str,
    how: str = "inner",
) -> DataFrame:
    """Add the date dimension's key for `timestamp_col` as the column `name`.

    Rows whose date is not in the dimension are dropped, or get a null key with `how="left"`.
    """
    date_keys = dim_dates.select(F.col("date_key").alias(name))
    if how == "inner":
        # Spark knows a semi join adds no rows, so a later join can still pick its smaller side.
        return spread_join(
            df.withColumn(name, date_key(timestamp_col)), date_keys, [name], "left_semi"
        )
    date_keys = date_keys.withColumn("_day", F.col(name))
    return spread_join(
        df.withColumn("_day", date_key(timestamp_col)), date_keys, ["_day"], how
    ).drop("_day")


@dataclass(frozen=True)
class StoredCalendar(Calendar):
    """A calendar backed by a date dimension table. Its bounds are only used to prune scans."""

    dim_dates: DataFrame

    @classmethod
    def of(cls, dim_dates: DataFrame) -> StoredCalendar:
        bounds = dim_dates.agg(F.min("date_key"), F.max("date_key")).collect()[0]
        if None in tuple(bounds):
            return cls(dt.date.max, dt.date.min, dim_dates)
        return cls(
            *(dt.date(key // 10000, key // 100 % 100, key % 100) for key in bounds),
            dim_dates,
        )

    def with_keys(
        self, df: DataFrame, timestamp_col: str, name: str, how: str = "inner"
    ) -> DataFrame:
        filtered = df if how == "left" else df.filter(self.covers(timestamp_col))
        return lookup_date_key(filtered, self.dim_dates, timestamp_col, name, how)


def superseded_keys(dim: DataFrame, spec: Dimension, name: str) -> DataFrame:
    """Return each superseded surrogate key, with its id's current key in the column `name`."""
    current = current_keys(dim, spec).withColumnRenamed(spec.key, name)
    versions = spread_join(dim.select(spec.key, *spec.ids), current, spec.ids)
    return versions.filter(F.col(spec.key) != F.col(name)).select(spec.key, name)


def with_first_key_as_fallback(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Return keys and validity dates for `lookup_as_of`, filling gaps with each id's first key."""
    unbounded_range = (F.lit(MIN_DATE_KEY), F.lit(None))
    fallbacks = dim.groupBy(*spec.ids).agg(F.min(spec.key), *unbounded_range)
    return dim.select(*spec.ids, spec.key, START, END).union(fallbacks)


def timeline(
    dim: DataFrame, spec: Dimension, calendar: Calendar, carry: Sequence[str] = ()
) -> DataFrame:
    """Flatten each id's history into non-overlapping periods, split at year boundaries.

    A period falls within `YEAR`, runs from `SINCE` (inclusive) to `UNTIL` (exclusive), and has the
    key and `carry` columns of the version in effect. Where versions overlap, the one with the
    latest start date and then the highest key takes precedence, regardless of `is_current`.
    """
    spans = dim.select(
        *spec.ids,
        F.greatest(START, F.lit(to_date_key(calendar.first))).alias(SINCE),
        F.least(END, F.lit(to_date_key(calendar.last) + 1)).alias(UNTIL),
        F.struct(START, spec.key, *carry).alias("version"),
    ).filter(F.col(SINCE) < F.col(UNTIL))

    long_history_ids = (
        dim.groupBy(*spec.ids)
        .count()
        .filter(F.col("count") > LONG_HISTORY)
        .drop("count")
    )
    long_history_ids = with_size_stats(long_history_ids, "long-histories")
    if long_history_ids.isEmpty():
        periods = _split_by_year(_resolve_overlapping_spans(spans, spec.ids))
    else:
        # Keeping one version per date range bounds each year's group, however long the history.
        deduplicated_spans = (
            _split_by_year(spread_join(spans, long_history_ids, spec.ids, "left_semi"))
            .groupBy(*spec.ids, YEAR, SINCE, UNTIL)
            .agg(F.max("version").alias("version"))
        )
        short_histories = _resolve_overlapping_spans(
            spread_join(spans, long_history_ids, spec.ids, "left_anti"), spec.ids
        )
        periods = _split_by_year(short_histories).unionByName(
            _resolve_overlapping_spans(deduplicated_spans, [*spec.ids, YEAR])
        )
    version_cols = (F.col("version")[name].alias(name) for name in (spec.key, *carry))
    return periods.select(*spec.ids, YEAR, SINCE, UNTIL, *version_cols)


def lookup_as_of(
    df: DataFrame,
    dim: DataFrame,
    spec: Dimension,
    day: str,
    calendar: Calendar,
    *,
    carry: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the key and `carry` columns of the version in effect on each row's date key, or nulls.

    The join never fans out, and compares each row only with its id's `timeline` for the same year.
    """
    return lookup_in_timeline(
        df, materialize_timeline(dim, spec, calendar, carry), spec, day, like
    )


def materialize_timeline(
    dim: DataFrame, spec: Dimension, calendar: Calendar, carry: Sequence[str] = ()
) -> DataFrame:
    """Materialize the `timeline` as a scratch table so that Spark knows its actual size.

    Spark's estimate ignores that periods outnumber versions, which risks an oversized broadcast.
    """
    return materialize(timeline(dim, spec, calendar, carry), "timeline")


def lookup_in_timeline(
    df: DataFrame,
    periods: DataFrame,
    spec: Dimension,
    day: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform the `lookup_as_of` join against an existing `materialize_timeline` result."""
    in_period = (F.col(SINCE) <= F.col(day)) & (F.col(day) < F.col(UNTIL))
    with_year = df.withColumn(YEAR, year_of(day))
    joined = spread_join(
        with_year, periods, [*spec.ids, YEAR], "left", where=in_period, like=like
    )
    return joined.drop(YEAR, SINCE, UNTIL)


def _split_by_year(spans: DataFrame) -> DataFrame:
    years = F.explode(F.sequence(year_of(SINCE), year_of(F.col(UNTIL) - 1)))
    clipped_bounds = {
        SINCE: F.greatest(SINCE, F.col(YEAR) * 10000),
        UNTIL: F.least(UNTIL, (F.col(YEAR) + 1) * 10000),
    }
    return spans.withColumn(YEAR, years).withColumns(clipped_bounds)


def _resolve_overlapping_spans(spans: DataFrame, group: Sequence[str]) -> DataFrame:
    """Split each small group's spans at every boundary and assign a version to each segment."""
    boundaries = F.sort_array(F.array_union(f"spans.{SINCE}", f"spans.{UNTIL}"))

    def build_segment(since: Column, until: Column) -> Column:
        active_spans = F.filter(
            "spans", lambda span: (span[SINCE] <= since) & (since < span[UNTIL])
        )
        version = F.array_max(active_spans["version"])
        return F.struct(
            since.alias(SINCE), until.alias(UNTIL), version.alias("version")
        )

    segments = F.zip_with(
        boundaries, F.slice(boundaries, 2, 2 * F.size("spans")), build_segment
    )
    return (
        spans.groupBy(*group)
        .agg(F.collect_list(F.struct(SINCE, UNTIL, "version")).alias("spans"))
        .select(
            *group,
            F.inline(F.when(F.size("spans") == 1, F.col("spans")).otherwise(segments)),
        )
        .filter(F.isnotnull("version"))
    )
