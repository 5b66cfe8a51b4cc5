"""Data quality checks for the source and the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.plans import audits
from starkeep.queries.trial import create_scratch_environment
from starkeep.sources.source import Source


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts that reference a date, customer or product missing from the warehouse."""
    _, warehouse = create_scratch_environment(spark, data_dir)
    return audits.check_foreign_keys(warehouse)


def audit_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension versions with overlaps, gaps or inconsistent flags."""
    return audits.dimension_history_problems(Source(spark, data_dir))


def audit_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, duplicate and conflicting business keys in the source."""
    return audits.find_source_key_violations(Source(spark, data_dir))


def audit_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the order lines the fact load would silently drop, with the reason."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    return warehouse.quarantine("dropped_lines").replace(
        audits.dropped_lines(source, warehouse)
    )


def audit_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source values that would be truncated to fit the warehouse columns."""
    return audits.truncated_values(Source(spark, data_dir))


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily control totals between the source and the stored facts."""
    tables = Source(spark, data_dir)
    return audits.reconcile_daily_totals(tables, tables)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, skew and string length of every source column."""
    return audits.profile_source(Source(spark, data_dir))
