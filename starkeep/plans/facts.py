"""Jobs that load the fact table from a full extract and maintain tables derived from its changes.

Surrogate keys are part of a fact's key. A merge therefore re-keys facts when their customer or
product gets a new version, and deletes the facts of an expired id, unless the load sets
`keys_at_order_date`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.dates import month_of
from starkeep.functions.logic import first_matching_label, has_null, total
from starkeep.operators import merge
from starkeep.operators.actions import (
    ACTION,
    CONFLICT,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    ActionCounter,
)
from starkeep.operators.integrity import CONFLICTING, deduplicate_by_key
from starkeep.operators.skew import (
    repartition_by_key,
    hot_keys,
    is_small,
    with_size_stats,
    spread_join,
    estimate_task_count,
)
from starkeep.plans import extracts, fact_layout
from starkeep.plans.model import (
    FACTS,
    LINE_KEY,
    LINE_MEASURES,
    QUANTITY,
    Load,
    Tables,
    revenue,
)
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import materialize
from starkeep.sources.table import Table

# A merge fully rewrites a large table if it changes more than this fraction of the keys.
REWRITE_SHARE = 0.05
# That fraction is estimated from a 1-in-N sample of orders. It affects layout only, never data.
PROBED_ONE_IN = 100


def classify_facts(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Return each key's merge action without writing any table; see `merge.classify_changes`."""
    return _classify_orders(source, warehouse, load, F.lit(True))


def _classify_orders(
    source: Tables, warehouse: Warehouse, load: Load, predicate: Column
) -> DataFrame:
    """Classify the facts of the orders whose `order_id` satisfies `predicate`."""
    source = {
        name: source[name].filter(predicate)
        for name in ("src_order_details", "src_orders")
    }
    stored = warehouse["fact_orders"].filter(predicate)
    ignore_case = load.customers.caseless_ids
    written = warehouse.table("fact_orders").read_written().filter(predicate)
    calendar, num_partitions = run_concurrently(
        warehouse.spark,
        lambda: warehouse.calendar(load.calendar),
        lambda: _choose_partition_count(written, source["src_order_details"]),
    )
    if load.keys_at_order_date:
        lines = extracts.facts_as_of_order_date(
            source, warehouse, calendar, caseless_ids=ignore_case
        )
    else:
        lines = extracts.facts(
            source,
            warehouse,
            calendar,
            caseless_ids=ignore_case,
            order_tasks=num_partitions,
        )
    return merge.classify_changes(
        *_repartition_by_order(stored, lines, num_partitions), FACTS, load.null_safe
    )


def prepare_merge_inputs(
    source: Tables, warehouse: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and source facts, partitioned to bound the size of each merge task."""
    stored = warehouse["fact_orders"]
    num_partitions = _choose_partition_count(stored, source["src_order_details"])
    return _repartition_by_order(
        stored,
        extracts.facts(source, warehouse, order_tasks=num_partitions),
        num_partitions,
    )


def _choose_partition_count(stored: DataFrame, lines: DataFrame) -> int | None:
    """Return the partition count for joining by order, or None if a hot key would skew it."""
    order_ids = stored.select("order_id").union(lines.select("order_id"))
    return (
        None
        if hot_keys(order_ids, ["order_id"])
        else estimate_task_count(stored, lines)
    )


def _repartition_by_order(
    stored: DataFrame, lines: DataFrame, num_partitions: int | None
) -> tuple[DataFrame, DataFrame]:
    if not num_partitions:
        return stored, lines
    # Spark skips the shuffle if the lines are already partitioned by order.
    return repartition_by_key(stored, "order_id", num_partitions), repartition_by_key(
        lines, "order_id", num_partitions
    )


def sync_facts(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Atomically sync `fact_orders` with the source order lines.

    Writes only the changes and returns them in the format of `merge.classify_changes`. Keys with
    conflicting lines and lines with a null id are quarantined.

    If much of a large table changes, the same pass also rewrites the unchanged facts. That is
    cheaper than the shuffle every later read would need to apply the changes.
    """
    table = warehouse.table("fact_orders")
    classified, should_rewrite = run_concurrently(
        warehouse.spark,
        lambda: classify_facts(source, warehouse, load),
        lambda: _should_rewrite(source, warehouse, load),
    )
    counter = ActionCounter(classified)
    new_names = {name: f"new_{name}" for name in FACTS.measures}
    df = counter.rows.withColumnsRenamed(
        {new_name: name for name, new_name in new_names.items()}
    )
    changed = df.filter(F.col(ACTION) != UNCHANGED)

    def write_facts() -> dict[str, str | None]:
        if should_rewrite:
            return _rewrite_and_quarantine(df, table, warehouse, load)
        return {"changes": _write_and_quarantine(changed, table, warehouse, load)}

    folders, _ = run_concurrently(
        warehouse.spark,
        write_facts,
        lambda: _quarantine_null_ids(source, warehouse, load),
    )
    counts = counter.counts()
    load.check_loss(counts)
    changes_folder = folders.get("changes")
    deleted_folder = folders.pop("deleted", None)
    metadata = load.notes(counts, changes=changes_folder)
    if should_rewrite:
        table.publish(folders, table.state().schema, load.id, metadata)
    else:
        table.publish_changes(changes_folder, FACTS.keys, load.id, metadata)
    if fact_layout.is_partitioned_by_month(table):
        fact_layout.partition_by_month(table)
    written = table.read_folders(
        filter(None, [changes_folder, deleted_folder]), changed.schema
    )
    return written.withColumnsRenamed(new_names)


def facts_with_last_action(warehouse: Warehouse) -> DataFrame:
    """Return each fact with its action from the last merge: 'insert', 'update' or 'none'."""
    table = warehouse.table("fact_orders")
    folder = table.state().notes.get("load", {}).get("changes")
    changes = table.read_folders(
        filter(None, [folder]), f"{table.schema}, {ACTION} string"
    )
    actions = changes.filter(F.col(ACTION) != DELETE).select(*FACTS.keys, ACTION)
    with_actions = table.read().join(actions, list(FACTS.keys), "left")
    return with_actions.withColumnRenamed(ACTION, "last_action").fillna(
        "none", "last_action"
    )


def sync_changed_months(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Run `sync_facts` with the table partitioned by month, rewriting only changed partitions.

    Returns each month's row counts before and after, change counts, and whether it was rewritten.
    """
    fact_layout.partition_by_month(warehouse.table("fact_orders"))
    facts_before = warehouse["fact_orders"]
    changes = sync_facts(source, warehouse, load)
    # An initially empty table has no partitions from which `sync_facts` could detect its layout.
    fact_layout.partition_by_month(table := warehouse.table("fact_orders"))

    month = month_of("order_date_key").alias("month_key")
    events = (
        changes.select(month, ACTION)
        .union(facts_before.select(month, F.lit("before")))
        .union(table.read().select(month, F.lit("after")))
    )
    metrics = {
        "rows_before": "before",
        "inserted": INSERT,
        "updated": UPDATE,
        "deleted": DELETE,
        "rows_after": "after",
    }
    monthly_counts = events.groupBy("month_key").agg(
        *(
            F.count_if(F.col(ACTION) == event).alias(name)
            for name, event in metrics.items()
        )
    )
    return monthly_counts.withColumn(
        "rewritten", F.greatest("inserted", "updated", "deleted") > 0
    )


def append_new_facts(source: Tables, warehouse: Warehouse, load: Load) -> None:
    """Append the order lines that have no fact under any version of their product.

    Existing facts and their files are not modified, so they keep their original dimension versions.
    """
    table = warehouse.table("fact_orders")
    product_ids = warehouse["dim_products"].select("product_key", "product_id")
    stored = table.read().select("order_id", "product_key")
    loaded_keys = (
        spread_join(stored, product_ids, ["product_key"]).select(*LINE_KEY).distinct()
    )
    lines = deduplicate_by_key(source["src_order_details"], LINE_KEY, LINE_MEASURES)
    lines = lines.join(
        loaded_keys.withColumn("loaded", F.lit(True)), list(LINE_KEY), "left"
    )
    # Look up keys only for the few lines that are new or conflicting.
    pending = materialize(
        lines.filter(F.isnull("loaded") | F.col(CONFLICTING)), "unloaded-lines"
    )
    calendar = warehouse.calendar(load.calendar)
    ignore_case = load.customers.caseless_ids
    orders = source["src_orders"]
    keyed = extracts.keyed_lines(
        pending, orders, warehouse, calendar, caseless_ids=ignore_case
    )
    action = F.when(F.col(CONFLICTING), CONFLICT).otherwise(INSERT).alias(ACTION)
    new_facts = keyed.select(*extracts.fact_columns(), action)
    table.publish_changes(
        _write_and_quarantine(new_facts, table, warehouse, load), FACTS.keys
    )


def post_corrections(source: Tables, warehouse: Warehouse, load: Load) -> DataFrame:
    """Append the next merge's changes to `fact_postings` as reversals and new postings.

    Must run before `sync_facts`. Idempotent for the same load date and fact table version.
    """
    label = f"{load.date}-on-facts-{warehouse.table('fact_orders').state().number}"
    postings = merge.postings(classify_facts(source, warehouse, load), FACTS)
    with_load_date = postings.withColumn("load_date", F.lit(load.date))
    return warehouse.table("fact_postings").append(with_load_date, label)


def sync_facts_and_summary(
    source: Tables, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Merge the facts and incrementally update `monthly_summary` from the merge's changes.

    The summary holds the fact count, quantity and revenue per month and product version. It is
    first rebuilt from the stored facts if it is missing or reflects a different table version.
    """
    facts = warehouse.table("fact_orders")
    summary = warehouse.table("monthly_summary")
    base_version = facts.state().number

    def get_or_build_summary() -> DataFrame:
        if summary.state().notes.get("facts_state") == base_version:
            return summary.read()
        deltas = _to_summary_deltas(
            facts.read(base_version).withColumn(merge.SIGN, F.lit(1))
        )
        return summary.replace(
            _aggregate_summary(deltas), notes={"facts_state": base_version}
        )

    changes, base_summary = run_concurrently(
        warehouse.spark,
        lambda: sync_facts(source, warehouse, load),
        get_or_build_summary,
    )
    updated = _aggregate_summary(
        base_summary.unionByName(_to_summary_deltas(merge.postings(changes, FACTS)))
    )
    return summary.replace(updated, load.id, {"facts_state": facts.state().number})


def _to_summary_deltas(postings: DataFrame) -> DataFrame:
    sign = F.col(merge.SIGN).cast("long")
    amount = revenue()
    return postings.select(
        month_of("order_date_key").alias("month_key"),
        "product_key",
        sign.alias("facts"),
        (sign * F.col(QUANTITY)).alias("quantity"),
        F.when(sign > 0, amount).otherwise(-amount).alias("revenue"),
    )


def _aggregate_summary(deltas: DataFrame) -> DataFrame:
    sums = (total(name).alias(name) for name in ("facts", "quantity", "revenue"))
    return (
        deltas.groupBy("month_key", "product_key").agg(*sums).filter(F.col("facts") > 0)
    )


def _write_and_quarantine(
    changes: DataFrame, table: Table, warehouse: Warehouse, load: Load
) -> str | None:
    """Stage changes without publishing, quarantine conflicts and return the changes folder, if any.

    A single write routes changes and conflicts to separate folders, so the upstream joins run once.
    """
    route = F.when(F.col(ACTION) == CONFLICT, "conflicts").otherwise("changes")
    folders = table.write_changes(changes, route)
    if "conflicts" in folders:
        _quarantine_conflicts(folders["conflicts"], table, warehouse, load)
    return folders.get("changes")


def _should_rewrite(source: Tables, warehouse: Warehouse, load: Load) -> bool:
    table = warehouse.table("fact_orders")
    if not table.state().parts or fact_layout.is_partitioned_by_month(table):
        return False
    stored = table.read_written()
    # A merge outputs only the declared columns, so a rewrite would drop any others.
    if is_small(stored) or set(stored.columns) != set(FACTS.columns):
        return False
    is_sampled = F.xxhash64(F.col("order_id").cast("long")) % PROBED_ONE_IN == 0
    sample = _classify_orders(source, warehouse, load, is_sampled)
    counts = dict(sample.groupBy(ACTION).count().collect())
    num_changed = sum(counts.get(action, 0) for action in (INSERT, UPDATE, DELETE))
    return num_changed > REWRITE_SHARE * sum(counts.values())


def _rewrite_and_quarantine(
    df: DataFrame, table: Table, warehouse: Warehouse, load: Load
) -> dict[str, str]:
    """Stage all classified rows without publishing, and quarantine the conflicts.

    The returned folders, except for 'deleted', make up the merged table.
    """
    action = F.col(ACTION)
    is_unchanged = action == UNCHANGED
    for name in FACTS.measures:
        old_value = F.col(f"old_{name}")
        merged_value = F.when(is_unchanged, old_value).otherwise(F.col(name))
        df = df.withColumns(
            {name: merged_value, f"old_{name}": F.when(~is_unchanged, old_value)}
        )
    routes = {
        "conflicts": action == CONFLICT,
        "deleted": action == DELETE,
        "unchanged": is_unchanged,
    }
    folders = table.write_changes(df, first_matching_label(routes, otherwise="changes"))
    conflicts = table.read_folders([], table.schema).select(*FACTS.keys)
    if "conflicts" in folders:
        conflicts = _quarantine_conflicts(
            folders.pop("conflicts"), table, warehouse, load
        )
    conflicts = with_size_stats(conflicts, "conflicts").withColumn(
        CONFLICTING, F.lit(True)
    )

    def select_unmergeable(stored: DataFrame) -> DataFrame:
        flagged = spread_join(stored, conflicts, FACTS.keys, "left")
        return flagged.filter(F.col(CONFLICTING) | has_null(FACTS.keys)).drop(
            CONFLICTING
        )

    # The merge skips keys that conflict or contain a null, so preserve all of their stored rows.
    version = table.state()
    preserved = table.read_parts(version, version.parts, select_unmergeable)
    return {**folders, "left-alone": table.write(preserved.hint("rebalance"))}


def _quarantine_conflicts(
    folder: str, table: Table, warehouse: Warehouse, load: Load
) -> DataFrame:
    """Quarantine and return the fact keys in the given table folder."""
    keys = table.read_folders([folder], table.schema).select(*FACTS.keys)
    with_load_date = keys.withColumn("load_date", F.lit(load.date))
    warehouse.quarantine("fact_orders").append(with_load_date, load.id)
    return keys


def _quarantine_null_ids(source: Tables, warehouse: Warehouse, load: Load) -> None:
    invalid_lines = source["src_order_details"].filter(has_null(LINE_KEY))
    with_load_date = invalid_lines.withColumn("load_date", F.lit(load.date))
    warehouse.quarantine("src_order_details").append(with_load_date, load.id)
