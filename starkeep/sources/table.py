"""Versioned Parquet tables with atomic commits.

Spark can't overwrite a Parquet folder that it is reading, and a failed overwrite loses the old
rows. Every write therefore goes to a new folder, and is committed by storing a small manifest
that lists the table's folders:

    <table>/data/<random name>/     immutable Parquet files, never deleted
    <table>/states/00000007.json    the manifest for version 7 of the table

Readers use the latest manifest, so they never see a partial write. A table supports one writer at
a time: a commit fails if another writer has committed since the table was opened.

Row-level updates are merge-on-read. A job writes only the changed rows, as a change set, and reads
apply them with an anti join until `compact` merges them into the base data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkeep.operators.actions import ACTION, DELETE, INSERT
from starkeep.operators.ordering import latest_per_key
from starkeep.operators.skew import is_small
from starkeep.sources.files import HadoopFolder, Journal
from starkeep.sources.scratch import COMPRESSION

_PARTITION_COLUMN = "part"
_CHANGED_IN_VERSION_COLUMN = "changed_in_state"


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table. Version 0 is the empty table before the first write."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None
    label: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    # Change set folders to apply to the partitions, and the merge key columns.
    changes: Sequence[str] = ()
    key: Sequence[str] = ()


class Table:
    """A table made of named partitions, each a folder of Parquet files.

    A writer can tag a commit with a `label`, such as a load or micro-batch ID, to check after a
    restart whether it succeeded. It can also store custom metadata in `notes`. Each entry carries
    over to later versions until it is overwritten.

    Set `sparse` when many tasks each produce only a few rows, to rebalance them before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        sparse: bool = False,
        on_publish: Callable[[], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sparse = sparse
        self._on_publish = on_publish
        self._states = Journal(spark, f"{path}/states")
        self._last_known = self._states.last_number()

    def state(self, version: int | None = None) -> TableVersion:
        """Return the table state at the given version, or at the latest by default."""
        version = self._states.last_number() if version is None else version
        return (
            TableVersion(version, **self._states.read(version))
            if version
            else TableVersion(schema=self.schema)
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later writes don't affect the result."""
        state = self.state(version)
        if state.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.read_parts(state, state.parts)

    def read_written(self) -> DataFrame:
        """Scan the latest version's files for sampling, including superseded rows."""
        state = self.state()
        return self.read_folders([*state.parts.values(), *state.changes], state.schema)

    def read_parts(
        self,
        state: TableVersion,
        partition_names: Iterable[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the named partitions of a version with all of its change sets applied.

        `key_filter` filters rows on key columns before they are joined with the changes.
        """
        base_df = key_filter(
            self.read_folders(map(state.parts.get, partition_names), state.schema)
        )
        if not state.changes:
            return base_df
        changes_df = key_filter(self.read_changes(state))
        stale_keys_df = changes_df.filter(F.col(ACTION) != INSERT).select(*state.key)
        if len(state.changes) > 1:
            # Within a change set, deletes apply before inserts, matching the actions' sort order.
            changes_df = latest_per_key(
                changes_df, state.key, [_CHANGED_IN_VERSION_COLUMN, ACTION]
            )
        upserts_df = changes_df.filter(F.col(ACTION) != DELETE).select(*base_df.columns)
        return (
            base_df.join(stale_keys_df, list(state.key), "left_anti")
            .select(*base_df.columns)
            .union(upserts_df)
        )

    def read_changes(self, state: TableVersion) -> DataFrame:
        """Read a version's change records, including their `action` column."""
        schema = f"{state.schema}, {ACTION} string, {_CHANGED_IN_VERSION_COLUMN} int"
        return self.read_folders(state.changes, schema)

    def has_many_changes(self) -> bool:
        """Return whether the changes are too large to broadcast, forcing a shuffle on every read."""
        state = self.state()
        return bool(state.changes) and not is_small(
            self.read_changes(state).select(*state.key)
        )

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table's contents without copying or modifying it."""
        self.publish({"adopted": HadoopFolder(self.spark, path).uri()}, self.schema)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the new contents, read back from storage."""
        folder = self.write(df)
        self.publish({"all": folder}, df.schema, label, notes)
        return self.read_folders([folder], df.schema)

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append `df` as partition `label` unless it exists, and return that partition's rows."""
        folder = self.state().parts.get(label) or self.write(df)
        self.append_folder(folder, label, df.schema)
        return self.read_folders([folder], df.schema)

    def append_folder(
        self, folder: str, label: str, schema: StructType | None = None
    ) -> None:
        """Commit an already written folder as partition `label` unless that partition exists."""
        state = self.state()
        if label not in state.parts:
            partitions = {**state.parts, label: folder}
            self.publish(
                partitions,
                state.schema or schema,
                label,
                None,
                state.changes,
                state.key,
            )

    def change(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        key_columns: Sequence[str],
        label: str | None = None,
    ) -> None:
        """Delete the keys in `deletes_df`, then insert `inserts_df`, without rewriting other rows.

        `inserts_df` must have one row per key, and only keys that are new or deleted. A delete
        also applies to rows that are appended later.
        """
        changes_df = inserts_df.withColumn(ACTION, F.lit(INSERT))
        if self.state().parts:
            tombstones_df = deletes_df.select(*key_columns, F.lit(DELETE).alias(ACTION))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folders = self.write_changes(changes_df, F.lit("changes"))
        self.publish_changes(
            folders.get("changes"), key_columns, label, schema=inserts_df.schema
        )

    def write_changes(
        self, changes_df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        """Write uncommitted change records (rows with an `action`), partitioned by `partition_expr`."""
        versioned_df = changes_df.withColumns(
            {
                _CHANGED_IN_VERSION_COLUMN: F.lit(self._last_known + 1),
                _PARTITION_COLUMN: partition_expr,
            }
        )
        return self.write_parts(
            versioned_df.hint("rebalance") if self.sparse else versioned_df,
            _PARTITION_COLUMN,
        )

    def publish_changes(
        self,
        folder: str | None,
        key_columns: Sequence[str],
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Commit a folder from `write_changes`, or only the label and notes if `folder` is None."""
        state = self.state()
        partitions = dict(state.parts)
        change_folders = list(state.changes)
        if change_folders and list(key_columns) != state.key:
            raise ValueError(
                f"{self.path} is being changed by {state.key}; compact it first"
            )
        if folder and (partitions or change_folders):
            change_folders.append(folder)
        elif folder:
            # An empty table has nothing to update or delete, so the changes become its base data.
            partitions["all"] = folder
        self.publish(
            partitions,
            state.schema or schema,
            label,
            notes,
            change_folders,
            key_columns,
        )

    def replace_parts(
        self,
        partition_names: Iterable[str],
        df: DataFrame,
        partition_expr: Column,
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace only the named partitions with `df`, partitioned by `partition_expr`."""
        dropped = set(partition_names)
        retained = {
            name: path
            for name, path in self.state().parts.items()
            if name not in dropped
        }
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        written = self.write_parts(
            df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            _PARTITION_COLUMN,
        )
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows fall into parts that were to be kept: {', '.join(conflicts)}"
            )
        self.publish({**retained, **written}, df.schema, label, notes)

    def write(self, df: DataFrame) -> str:
        """Write `df` to a new, uncommitted folder and return its relative path."""
        folder = f"data/{uuid.uuid4().hex}"
        output_df = df.hint("rebalance") if self.sparse else df
        output_df.write.option("compression", COMPRESSION).parquet(
            self._resolve(folder)
        )
        return folder

    def write_parts(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        """Like `write`, with one folder per value of a low-cardinality column of simple values."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.option("compression", COMPRESSION).partitionBy(
            partition_column
        ).parquet(self._resolve(folder))
        return {
            name.removeprefix(f"{partition_column}="): f"{folder}/{name}"
            for name in HadoopFolder(self.spark, self._resolve(folder)).names()
            if name.startswith(f"{partition_column}=")
        }

    def publish(
        self,
        partitions: Mapping[str, str],
        schema: StructType | str,
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
        change_folders: Sequence[str] = (),
        key_columns: Sequence[str] = (),
    ) -> None:
        """Commit the given folders as the table's next version."""
        ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        manifest = {
            "parts": partitions,
            "schema": ddl,
            "label": label,
            "notes": {**self.state(self._last_known).notes, **(notes or {})},
            "changes": change_folders,
            "key": key_columns,
        }
        try:
            self._last_known = self._states.add(manifest, after=self._last_known)
        except FileExistsError as error:
            raise RuntimeError(f"{self.path} was changed by another writer") from error
        if self._on_publish:
            self._on_publish()

    def read_folders(
        self, folders: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        return self.spark.read.schema(schema).parquet(*map(self._resolve, folders))

    def compact(self) -> None:
        """Merge change sets into the base data and consolidate appended partitions.

        The latest partition keeps its name so that retrying its append remains idempotent.
        """
        state = self.state()
        if state.changes:
            df = self.read(state.number)
            # With many changes, the shuffle join has already distributed the rows evenly.
            folder = self.write(df if self.has_many_changes() else df.hint("rebalance"))
            self.publish({list(state.parts)[-1]: folder}, state.schema, state.label)
        elif len(state.parts) > 2:
            *earlier, latest = state.parts.items()
            df = self.read_folders(dict(earlier).values(), state.schema).hint(
                "rebalance"
            )
            partitions = dict([(f"up-to-{state.number}", self.write(df)), latest])
            self.publish(partitions, state.schema, state.label)

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and failed writes, for storage cleanup.

        Deleting them breaks time travel to earlier versions. In-progress writes are also listed.
        """
        state = self.state()
        referenced = {
            "/".join(path.split("/")[:2])
            for path in (*state.parts.values(), *state.changes)
        }
        written = {
            f"data/{name}"
            for name in HadoopFolder(self.spark, f"{self.path}/data").names()
        }
        return sorted(map(self._resolve, written - referenced))

    def _resolve(self, folder: str) -> str:
        # The table's own folders are stored as relative paths so the warehouse can be moved.
        return folder if ":" in folder else f"{self.path}/{folder}"
