"""Maintenance jobs that repair and compact the warehouse without reading the source.

`name` identifies a versioned dimension. Jobs that archive or quarantine rows write them before
updating the dimension, labelled with its state, so a restart neither loses nor duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.logic import any_of
from starkeep.operators import history
from starkeep.operators.dimension import START
from starkeep.operators.lookups import superseded_keys
from starkeep.operators.skew import spread_join
from starkeep.plans import fact_layout
from starkeep.plans.model import DIMENSIONS, FACTS, VERSIONED_UNTIL
from starkeep.plans.warehouse import Warehouse
from starkeep.sources.scratch import materialize
from starkeep.sources.table import Table

_NEW_KEYS = {"customer_key": "new_customer_key", "product_key": "new_product_key"}


def compact_table(warehouse: Warehouse, name: str) -> None:
    """Merge a table's change files and compact its small parts without altering its rows."""
    table = warehouse.table(name)
    if name == "fact_orders":
        fact_layout.compact(table)
    else:
        table.compact()


def repair_end_dates(warehouse: Warehouse, name: str) -> DataFrame:
    """Cap each end date at the next version's start date. Returns all versions with `repaired`."""
    table = warehouse.table(name)
    return _replace_annotated(
        table, history.repair_end_dates(table.read(), DIMENSIONS[name])
    )


def collapse_repeated_versions(warehouse: Warehouse, name: str) -> DataFrame:
    """Merge consecutive unchanged versions. Returns the surviving rows with a `versions` column.

    Each old key and its `surviving_key` are appended to `<name>_key_map`, which `apply_key_map`
    uses to rekey the facts.
    """
    table = warehouse.table(name)
    spec = DIMENSIONS[name]
    marked = materialize(history.mark_redundant_versions(table.read(), spec), "chains")
    key_map = marked.select(spec.key, history.SURVIVING_KEY)
    warehouse.table(f"{name}_key_map").append(key_map, _get_state_label(table))
    warehouse.retire_keys(name, spec.key)
    return _replace_annotated(table, history.collapse_redundant_versions(marked, spec))


def apply_key_map(warehouse: Warehouse, name: str) -> DataFrame:
    """Rekey facts from collapsed versions to the surviving versions. Returns all facts.

    Key collisions are resolved as in `rekey_stale_facts`.
    """
    new_key = _NEW_KEYS[DIMENSIONS[name].key]
    key_map_table = warehouse.table(f"{name}_key_map")
    state = key_map_table.state()
    table = warehouse.table("fact_orders")
    stored_facts = facts = table.read().withColumns(
        {new: F.col(old) for old, new in _NEW_KEYS.items()}
    )
    for folder in state.parts.values():
        key_map = key_map_table.read_folders([folder], state.schema).toDF(
            new_key, "_survivor"
        )
        changed_keys = key_map.filter(F.col(new_key) != F.col("_survivor"))
        facts = spread_join(facts, changed_keys, [new_key], "left", like=stored_facts)
        facts = facts.withColumn(new_key, F.coalesce("_survivor", new_key)).drop(
            "_survivor"
        )
    _rekey_facts(warehouse, table, facts)
    return table.read()


def roll_back_dimension(warehouse: Warehouse, name: str, day: int) -> DataFrame:
    """Roll back loads after `day`, saving their versions to `<name>_removed`. Returns the rest."""
    table = warehouse.table(name)
    spec = DIMENSIONS[name]
    dim = table.read()
    removed = dim.filter(F.col(START) > day)
    warehouse.table(f"{name}_removed").append(
        removed, f"{_get_state_label(table)}-after-{day}"
    )
    warehouse.retire_keys(name, spec.key)
    # Reset the stale metadata of the rolled-back jobs so their dates can be reloaded.
    reset_metadata = {VERSIONED_UNTIL: day, "load": {}, "snapshots": {}}
    return table.replace(history.roll_back(dim, spec, day), notes=reset_metadata)


def archive_unused_versions(
    warehouse: Warehouse, name: str, closed_before: int
) -> DataFrame:
    """Move old expired versions that no fact references to `<name>_archive` and return them."""
    table = warehouse.table(name)
    spec = DIMENSIONS[name]
    dim = table.read()
    unused = history.find_unused_versions(
        dim, warehouse["fact_orders"], spec, closed_before
    )
    label = f"{_get_state_label(table)}-before-{closed_before}"
    archived = warehouse.table(f"{name}_archive").append(unused, label)
    warehouse.retire_keys(name, spec.key)
    table.replace(dim.join(archived, spec.key, "left_anti"))
    return archived


def rekey_stale_facts(warehouse: Warehouse) -> DataFrame:
    """Rekey facts to the current versions of their customers and products.

    On a key collision, keep the fact whose keys did not change, or else the one with the highest
    old product key and customer key. The others are quarantined with their original values.
    Returns the affected facts with their original values, both new keys and `quarantined`.
    """
    table = warehouse.table("fact_orders")
    stored_facts = facts = table.read()
    for name, spec in DIMENSIONS.items():
        new_key = _NEW_KEYS[spec.key]
        key_map = superseded_keys(warehouse[name], spec, new_key)
        facts = spread_join(facts, key_map, [spec.key], "left", like=stored_facts)
        facts = facts.withColumn(new_key, F.coalesce(new_key, spec.key))
    return _rekey_facts(warehouse, table, facts)


def _rekey_facts(warehouse: Warehouse, table: Table, facts: DataFrame) -> DataFrame:
    """Apply `_NEW_KEYS` to the stored facts, quarantine collisions and return the affected facts."""
    key_changed = any_of(F.col(old) != F.col(new) for old, new in _NEW_KEYS.items())
    stale_facts = materialize(facts.filter(key_changed), "moved-facts")
    target_keys = [_NEW_KEYS.get(key, key) for key in FACTS.keys]
    priority = F.struct(*reversed(_NEW_KEYS))
    existing_keys = table.read().select(*FACTS.keys).toDF(*target_keys)
    available_keys = (
        stale_facts.groupBy(*target_keys)
        .agg(F.max(priority).alias("_best"))
        .join(existing_keys, target_keys, "left_anti")
    )
    is_duplicate = ~priority.eqNullSafe(F.col("_best"))
    flagged = spread_join(stale_facts, available_keys, target_keys, "left")
    flagged = flagged.select(
        *FACTS.columns, *_NEW_KEYS.values(), is_duplicate.alias("quarantined")
    )
    flagged = materialize(flagged, "judged-facts")

    duplicates = flagged.filter("quarantined").select(*FACTS.columns)
    warehouse.quarantine("colliding_facts").append(duplicates, _get_state_label(table))
    rekeyed = (
        flagged.filter("NOT quarantined")
        .select(*target_keys, *FACTS.measures)
        .toDF(*FACTS.columns)
    )
    table.change(stale_facts, rekeyed, FACTS.keys)
    if fact_layout.is_partitioned_by_month(table):
        fact_layout.partition_by_month(table)
    return flagged


def _replace_annotated(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table with `df`. Extra columns are returned but not added to the table schema."""
    folder = table.write(df)
    table.publish({"all": folder}, table.state().schema)
    return table.read_folders([folder], df.schema)


def _get_state_label(table: Table) -> str:
    return f"from-state-{table.state().number}"
