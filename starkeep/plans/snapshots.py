"""Build customer dimension history from a series of full snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import date_key, date_from_key
from starkeep.functions.logic import first_matching_label
from starkeep.operators import replay
from starkeep.operators.dimension import END, START
from starkeep.operators.integrity import find_invalid_rows
from starkeep.plans import extracts
from starkeep.plans.model import CUSTOMERS, VERSIONED_UNTIL
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import create_literal_df, materialize


@dataclass(frozen=True)
class _ReplayCheckpoint:
    """Metadata that `replay_snapshots` publishes with the dimension to support later rollbacks."""

    # The dimension's state, max key and last versioned date as of the last write by another job.
    base_state: int = 0
    base_key: int = 0
    base_day: int = 0
    # The last snapshot replayed since then, and the resulting table state.
    last_day: int = 0
    last_state: int | None = None


def list_snapshot_dates(snapshots: DataFrame) -> list[int]:
    """Return the distinct snapshot date keys in ascending order."""
    days = snapshots.select(date_key("snapshot_date")).distinct().collect()
    return sorted(day for (day,) in days)


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    latest_day = snapshots.agg(date_key(F.max("snapshot_date"))).collect()[0][0]
    return snapshots.filter(
        F.col("snapshot_date") == date_from_key(F.lit(latest_day).cast("int"))
    )


def replay_snapshots(
    archive: DataFrame,
    warehouse: Warehouse,
    since: int | None = None,
    label: str | None = None,
) -> DataFrame:
    """Sync `dim_customers` with each archived snapshot, optionally starting at date key `since`.

    If an earlier call already reached the first of these snapshots, the dimension is first rolled
    back to that date, and unchanged versions keep their surrogate keys. History versioned before
    the last write by another job cannot be rolled back, so an older snapshot raises ValueError.
    Rows with null or conflicting ids are quarantined.
    """
    table = warehouse.table("dim_customers")
    state = table.state()
    dim = table.read(state.number)
    if since is not None:
        archive = archive.filter(F.col("snapshot_date") >= date_from_key(F.lit(since)))
    days = list_snapshot_dates(archive)
    if not days:
        return dim

    last_key = warehouse.retire_keys("dim_customers", CUSTOMERS.key)
    checkpoint = _ReplayCheckpoint(**state.notes.get("snapshots", {}))
    if checkpoint.last_state != state.number:
        # Replayed dates are final, but the date another job wrote on can still accept a snapshot.
        finalized_day = max(
            checkpoint.last_day, state.notes.get(VERSIONED_UNTIL, 0) - 1
        )
        checkpoint = _ReplayCheckpoint(state.number, last_key, finalized_day)
    if days[0] <= checkpoint.base_day:
        raise ValueError(
            f"another job's write keeps dim_customers from going back to {days[0]}"
        )
    rolled_back = None
    if days[0] <= checkpoint.last_day:
        rolled_back = dim.filter(
            (F.col(CUSTOMERS.key) > checkpoint.base_key) & (F.col(START) >= days[0])
        )
        dim = replay.rewind(dim, table.read(checkpoint.base_state), CUSTOMERS, days[0])

    snapshots = archive.select(
        date_key("snapshot_date").alias(START), *extracts.customer_columns()
    )
    replayed = replay.apply_snapshots(
        dim, snapshots, days, CUSTOMERS, last_key, rolled_back
    )

    def write_quarantine() -> None:
        quarantine = warehouse.quarantine("customer_snapshots")
        if label is None or quarantine.state().label != label:
            invalid_rows = find_invalid_rows(
                snapshots, replayed.conflicts
            ).withColumnRenamed(START, "day")
            quarantine.replace_parts(map(str, days), invalid_rows, F.col("day"), label)

    folder, _ = run_concurrently(
        warehouse.spark, lambda: table.write(replayed.dimension), write_quarantine
    )
    new_checkpoint = replace(checkpoint, last_day=days[-1], last_state=state.number + 1)
    metadata = {"snapshots": asdict(new_checkpoint), VERSIONED_UNTIL: days[-1]}
    table.publish({"all": folder}, state.schema, label, metadata)
    return table.read()


def backfill_snapshot(archive: DataFrame, warehouse: Warehouse, day: int) -> DataFrame:
    """Backfill the archived snapshot for `day` into history that was replayed without it.

    Only that snapshot and later ones are read. Returns every version with its `effect`: 'added',
    'redated' if its end date changed, or 'kept'.
    """
    old_end_dates = warehouse["dim_customers"].select(
        CUSTOMERS.key, F.struct(END).alias("_before")
    )
    effects = {
        "added": F.isnull("_before"),
        "redated": F.col("_before") != F.struct(END),
    }
    backfilled = replay_snapshots(archive, warehouse, since=day).join(
        old_end_dates, CUSTOMERS.key, "left"
    )
    return backfilled.withColumn(
        "effect", first_matching_label(effects, otherwise="kept")
    ).drop("_before")


def check_snapshot_completeness(
    snapshots: DataFrame, max_missing_percent: int = 20
) -> DataFrame:
    """Accept each snapshot that is missing at most `max_missing_percent` of its baseline's ids.

    The baseline is the last accepted snapshot. The input is scanned once and aggregated to an id
    count per presence pattern (the set of dates on which an id appears). Each result depends on
    the previous one, but needs only a few counts from that small aggregate.
    """
    days_per_id = snapshots.groupBy(extracts.customer_id()).agg(
        F.sort_array(F.collect_set(date_key("snapshot_date"))).alias("days")
    )
    pattern_counts = days_per_id.groupBy("days").agg(
        F.count("customer_id").alias("ids")
    )
    pattern_counts = materialize(pattern_counts, "appearances").withColumn(
        "day", F.explode("days")
    )
    id_counts = dict(pattern_counts.groupBy("day").sum("ids").collect())
    days = sorted(id_counts)
    shared_counts = _count_shared_ids(pattern_counts, pairwise(days))

    results, baseline = [], None
    for day in days:
        if baseline is not None and (baseline, day) not in shared_counts:
            shared_counts |= _count_shared_ids(
                pattern_counts, ((baseline, d) for d in days if d >= day)
            )
        actual = id_counts[day]
        expected = id_counts.get(baseline, 0)
        shared = shared_counts.get((baseline, day), 0)
        accepted = (expected - shared) * 100 <= expected * max_missing_percent
        results.append(
            (day, baseline, actual, expected - shared, actual - shared, accepted)
        )
        baseline = day if accepted else baseline

    schema = (
        "snapshot_date int, baseline_date int, ids long, missing_ids long, new_ids long, "
        "accepted boolean"
    )
    results_df = create_literal_df(snapshots.sparkSession, results, schema)
    return results_df.withColumns(
        {name: date_from_key(name) for name in ("snapshot_date", "baseline_date")}
    )


def ingest_complete_snapshots(
    snapshots: DataFrame, warehouse: Warehouse, max_missing_percent: int = 20
) -> DataFrame:
    """Write complete snapshots to `accepted_snapshots` and quarantine all rows of partial ones.

    Returns the results of `check_snapshot_completeness`.
    """
    results = check_snapshot_completeness(snapshots, max_missing_percent)

    def filter_snapshots(accepted: bool) -> DataFrame:
        matching_dates = results.filter(F.col("accepted") == accepted)
        return snapshots.join(F.broadcast(matching_dates), "snapshot_date", "left_semi")

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("accepted_snapshots").replace(filter_snapshots(True)),
        lambda: warehouse.quarantine("partial_snapshots").replace(
            filter_snapshots(False)
        ),
    )
    return results


def _count_shared_ids(
    pattern_counts: DataFrame, date_pairs: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Count the ids present on both dates of each pair."""
    shared_counts = dict.fromkeys(date_pairs, 0)
    pairs_df = F.broadcast(
        create_literal_df(
            pattern_counts.sparkSession, shared_counts, "baseline int, day int"
        )
    )
    shared_patterns = pattern_counts.join(pairs_df, "day").filter(
        F.array_contains("days", F.col("baseline"))
    )
    for baseline, day, id_count in (
        shared_patterns.groupBy("baseline", "day").sum("ids").collect()
    ):
        shared_counts[baseline, day] = id_count
    return shared_counts
