"""Warehouse storage layout and table access."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators.calendar import Calendar
from starkeep.operators.dimension import max_surrogate_key
from starkeep.operators.lookups import StoredCalendar
from starkeep.plans.model import DEFAULT_CALENDAR
from starkeep.sources.files import HadoopFolder, Journal
from starkeep.sources.schemas import SCHEMAS, WAREHOUSE_SCHEMAS
from starkeep.sources.source import Source
from starkeep.sources.table import Table

# The date dimension is excluded because every load rebuilds it.
STORED_TABLES = ("dim_products", "dim_customers", "fact_orders")

# Session config key for the root of the warehouse whose tables are registered as temp views.
_NAMED_WAREHOUSE = "starkeep.namedWarehouse"


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root folder, read by name: `warehouse["fact_orders"]`.

    A star-schema table that has never been written reads as empty, so the first load into a new
    folder needs no setup.
    """

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> Table:
        refresh = (
            partial(self._refresh_view, name) if name in WAREHOUSE_SCHEMAS else None
        )
        return Table(
            self.spark, f"{self.root}/{name}", SCHEMAS.get(name), on_publish=refresh
        )

    def publish_views(self) -> None:
        """Register the four star-schema tables as temp views in this session.

        The views replace existing ones and are refreshed after every write by this session.
        """
        self.spark.conf.set(_NAMED_WAREHOUSE, self.root)
        for name in WAREHOUSE_SCHEMAS:
            self._refresh_view(name)

    def calendar(self, default: Calendar | None = None) -> Calendar:
        """Return the calendar of valid fact dates: `dim_dates` if written, else the default."""
        table = self.table("dim_dates")
        if table.state().number:
            return StoredCalendar.of(table.read())
        return default or DEFAULT_CALENDAR

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for a job's rejected rows."""
        name = f"quarantine/{name}"
        return Table(self.spark, f"{self.root}/{name}", SCHEMAS.get(name), sparse=True)

    def attempts(self) -> Journal:
        """Return the journal that records the settings of every load attempt, including restarts."""
        return Journal(self.spark, f"{self.root}/attempts")

    def last_key(self, name: str, key: str) -> int:
        """Return a dimension's highest surrogate key, including retired keys."""
        retired = self._retired_keys(name).latest()
        max_stored_key = max_surrogate_key(self[name], key)
        return max(max_stored_key, retired["up_to"]) if retired else max_stored_key

    def retire_keys(self, name: str, key: str) -> int:
        """Record `last_key` as a high-water mark to prevent key reuse, and return it.

        Call this before removing versions, since facts may still reference their keys.
        """
        last_key = self.last_key(name, key)
        self._retired_keys(name).add({"up_to": last_key})
        return last_key

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables that reference its batches."""
        return f"{self.root}/streams/{name}"

    def adopt(self, folder: str) -> Warehouse:
        """Initialize unwritten `STORED_TABLES` from immutable `<folder>/<name>.parquet` files."""
        paths = {name: f"{folder}/{name}.parquet" for name in STORED_TABLES}
        if missing := [
            path
            for path in paths.values()
            if not HadoopFolder(self.spark, path).exists()
        ]:
            raise FileNotFoundError(", ".join(missing))
        Source(self.spark, folder).check(*STORED_TABLES)
        for name, path in paths.items():
            table = self.table(name)
            if not table.state().number:
                table.adopt(path)
        return self

    def _refresh_view(self, name: str) -> None:
        if self.spark.conf.get(_NAMED_WAREHOUSE, None) == self.root:
            self[name].createOrReplaceTempView(name)

    def _retired_keys(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/{name}/retired_keys")
