"""Point-in-time history of the fact table, for reproducing reports as of a past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key
from starkeep.operators.changelog import CHANGE_ORDER, is_delete, get_latest_changes
from starkeep.operators.skew import spread_join
from starkeep.plans import extracts, fact_layout, line_updates
from starkeep.plans.model import FACTS, LINE_KEY, Load, Tables
from starkeep.plans.warehouse import Warehouse
from starkeep.sources.scratch import materialize

KNOWN_FROM = "known_from"
KNOWN_TO = "known_to"


def keep_fact_history(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Write `fact_history` from the stored facts and the arrivals of `order_detail_changes`.

    It has a row for each unbroken run of days on which a fact was known with the same keys and
    measures: from `known_from`, 0 for a stored fact, up to but not on `known_to`, null if it still
    is. The stored facts must not hold the log's changes yet.
    """
    intervals = materialize(
        _build_validity_intervals(source["order_detail_changes"]), "spells"
    )
    keyed = line_updates.keyed_changes(
        intervals.filter(~is_delete()), source, warehouse, load
    )
    log_facts = keyed.filter(line_updates.has_all_keys())
    log_facts = log_facts.select(*extracts.fact_columns(), KNOWN_FROM, KNOWN_TO)

    first_changes = intervals.filter("is_first").select(
        *LINE_KEY, F.col(KNOWN_FROM).alias(KNOWN_TO)
    )
    affected_facts = fact_layout.get_facts_for_lines(warehouse, first_changes)
    written = warehouse.table("fact_orders").read_written()
    replaced = spread_join(affected_facts, first_changes, LINE_KEY, like=written)
    replaced = materialize(replaced.drop("product_id"), "replaced-facts")
    unchanged = warehouse["fact_orders"].join(replaced, list(FACTS.keys), "left_anti")
    unbounded_start = {KNOWN_FROM: F.lit(0)}
    history = _merge_adjacent_intervals(
        log_facts.unionByName(replaced.withColumns(unbounded_start))
    ).unionByName(unchanged.withColumns(unbounded_start), allowMissingColumns=True)
    return warehouse.table("fact_history").replace(history)


def get_facts_as_of(warehouse: Tables, day: int) -> DataFrame:
    """Reconstruct the fact table as of the end of `day` from `fact_history`."""
    is_valid = (F.col(KNOWN_FROM) <= day) & (
        F.isnull(KNOWN_TO) | (F.col(KNOWN_TO) > day)
    )
    return warehouse["fact_history"].filter(is_valid).select(*FACTS.columns)


def _build_validity_intervals(change_log: DataFrame) -> DataFrame:
    """Return the changes that were a line's latest at the end of a day, with validity intervals.

    The log is deduplicated to one change per line and day before any window function is applied.
    """
    dated_changes = change_log.withColumn(KNOWN_FROM, date_key("arrived_at")).drop(
        "arrived_at"
    )
    window = Window.partitionBy(*LINE_KEY).orderBy(KNOWN_FROM)
    sort_key = F.struct(*CHANGE_ORDER)
    interval_columns = {
        KNOWN_TO: F.lead(KNOWN_FROM).over(window),
        "is_first": F.row_number().over(window) == 1,
    }
    return (
        get_latest_changes(dated_changes, [*LINE_KEY, KNOWN_FROM])
        .withColumn("is_newest", sort_key == F.max(sort_key).over(window))
        .filter("is_newest")
        .withColumns(interval_columns)
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals of identical facts where one ends on the day the next begins."""
    window = Window.partitionBy(*FACTS.columns).orderBy(KNOWN_FROM)
    follows_gap = F.lag(KNOWN_TO).over(window) != F.col(KNOWN_FROM)
    return (
        intervals.withColumn("run", F.count_if(follows_gap).over(window))
        .groupBy(*FACTS.columns, "run")
        .agg(
            F.min(KNOWN_FROM).alias(KNOWN_FROM),
            F.max_by(KNOWN_TO, KNOWN_FROM).alias(KNOWN_TO),
        )
        .drop("run")
    )
