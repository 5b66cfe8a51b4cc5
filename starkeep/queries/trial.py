"""Scratch environment for running the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from starkeep.plans.load import run_load
from starkeep.plans.model import Load
from starkeep.plans.warehouse import STORED_TABLES, Warehouse
from starkeep.sources.scratch import scratch_path
from starkeep.sources.source import Source

# Date keys for the extract and for the day after its feeds end.
EXTRACT_DATE = 19991201
AFTER_FEEDS_DATE = 20000101


def create_scratch_environment(
    spark: SparkSession, data_dir: str, stored: Iterable[str] = STORED_TABLES
) -> tuple[Source, Warehouse]:
    """Return a source for `data_dir` and a scratch warehouse seeded with its `stored` tables."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for name in stored:
        warehouse.table(name).adopt(f"{data_dir}/{name}.parquet")
    return Source(spark, data_dir), warehouse


def run_scratch_load_step(
    spark: SparkSession, data_dir: str, table: str, **load_options: Any
) -> Warehouse:
    """Return a scratch warehouse after loading one table. Errors are logged there, then raised."""
    source, warehouse = create_scratch_environment(spark, data_dir)
    run_load(
        source, warehouse, Load(EXTRACT_DATE, **load_options), steps=[table]
    ).require(table)
    return warehouse
