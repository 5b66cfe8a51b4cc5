"""Full warehouse load: the three dimensions run concurrently, followed by the fact table.

A step that fails leaves its table unchanged and doesn't stop the others. Every attempt appends one
row per step to the `load_log` table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from starkeep.operators.actions import ActionCounts
from starkeep.plans import dimensions, facts
from starkeep.plans.model import Load, Tables
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.schemas import LOAD_LOG_SCHEMA
from starkeep.sources.scratch import create_literal_df, scratch_scope

logger = logging.getLogger(__name__)

DIMENSION_STEPS = ("dim_products", "dim_customers", "dim_dates")
STEPS = (*DIMENSION_STEPS, "fact_orders")

# Status codes and messages that consumers of the load log depend on.
SUCCEEDED = 1
FAILED = -1
SYNC_MESSAGES = {
    SUCCEEDED: "ETL to Sync tables successful!",
    FAILED: "ETL to Sync tables failed! Common Issues: Tables missing",
}
CALENDAR_MESSAGES = {
    SUCCEEDED: "ETL to Fill DimDates table was successful!",
    FAILED: "ETL to Fill DimDates table failed! Common Issues: Tables missing",
}


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step. An `error` means nothing was written; a `problem` is a failed check."""

    counts: ActionCounts = ActionCounts()
    problem: str | None = None
    error: Exception | None = None

    @property
    def status(self) -> int:
        return FAILED if self.problem or self.error else SUCCEEDED


@dataclass(frozen=True)
class LoadResult:
    """Step results by table name, and the corresponding rows appended to `load_log`."""

    steps: dict[str, StepResult]
    log: DataFrame

    @property
    def succeeded(self) -> bool:
        return all(step.status == SUCCEEDED for step in self.steps.values())

    def require(self, table_name: str) -> None:
        """Raise the error that prevented a table from being written, if any."""
        if error := self.steps[table_name].error:
            raise error


def run_load(
    source: Tables,
    warehouse: Warehouse,
    load: Load | None = None,
    steps: Collection[str] = STEPS,
    stop_before_facts: bool = False,
) -> LoadResult:
    """Sync the warehouse, or the tables named in `steps`, with a full extract.

    Rerunning the same load repeats only the steps that haven't been committed, regardless of what
    other jobs have written since. `stop_before_facts` defers the fact step to `resume_load`.
    """
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(f"no such step: {', '.join(sorted(unknown_steps))}")
    load = load or Load()
    attempt = warehouse.attempts().add({**load.to_record(), "steps": list(steps)})
    jobs = {
        "dim_products": partial(dimensions.sync_products, source, warehouse, load),
        "dim_customers": partial(dimensions.sync_customers, source, warehouse, load),
        "dim_dates": partial(dimensions.fill_calendar, warehouse, load),
        "fact_orders": partial(facts.sync_facts, source, warehouse, load),
    }
    pending_steps = {
        name
        for name in steps
        if _get_last_load_metadata(warehouse, name).get("id") != load.id
    }
    if pending_steps:
        # Facts that were merged before one of the dimensions succeeded may have stale keys.
        pending_steps.add("fact_orders")

    def run(name: str) -> tuple[str, StepResult]:
        return name, _run_step(
            warehouse, name, jobs[name] if name in pending_steps else None
        )

    dimension_jobs = [partial(run, name) for name in DIMENSION_STEPS if name in steps]
    results = run_concurrently(warehouse.spark, *dimension_jobs)
    if "fact_orders" in steps and not stop_before_facts:
        results.append(run("fact_orders"))
    rows = [_build_log_row(load, attempt, name, result) for name, result in results]
    log_df = create_literal_df(warehouse.spark, rows, LOAD_LOG_SCHEMA).coalesce(1)
    return LoadResult(
        dict(results), warehouse.table("load_log").append(log_df, f"attempt-{attempt}")
    )


def resume_load(source: Tables, warehouse: Warehouse) -> LoadResult:
    """Resume the latest load with the steps and settings it recorded when it started."""
    record = warehouse.attempts().latest()
    if record is None:
        raise ValueError(f"no load has been started in {warehouse.root}")
    steps = record.pop("steps", STEPS)
    return run_load(source, warehouse, Load.from_record(record), steps)


def _get_last_load_metadata(warehouse: Warehouse, table_name: str) -> dict[str, Any]:
    """Return the `Load.notes` metadata of the last load that wrote a table."""
    return warehouse.table(table_name).state().notes.get("load", {})


def _run_step(
    warehouse: Warehouse, table_name: str, job: Callable[[], Any] | None
) -> StepResult:
    try:
        if job:
            with scratch_scope(warehouse.spark):
                job()
    except Exception as error:
        logger.error("loading %s failed: %s", table_name, error)
        return StepResult(error=error)
    # A step commits its metrics together with its table, so they survive an interruption.
    metadata = _get_last_load_metadata(warehouse, table_name)
    if problem := metadata.get("problem"):
        logger.warning("%s was written, but %s", table_name, problem)
    return StepResult(ActionCounts(**metadata["counts"]), problem)


def _build_log_row(
    load: Load, attempt: int, table_name: str, result: StepResult
) -> tuple:
    messages = CALENDAR_MESSAGES if table_name == "dim_dates" else SYNC_MESSAGES
    counts = result.counts
    return (
        load.id,
        load.date,
        attempt,
        table_name,
        STEPS.index(table_name) + 1,
        result.status,
        messages[result.status],
        str(result.error) if result.error else result.problem,
        counts.inserted,
        counts.updated,
        counts.deleted,
        counts.unchanged,
        counts.conflicts,
    )
