"""Read-only access to a set of input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starkeep.sources.files import HadoopFolder, parquet_columns
from starkeep.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"

_FOOTER_READER_THREADS = 32


@dataclass(frozen=True)
class Source:
    """Input tables, read by name with their declared schemas: `source["src_orders"]`.

    `location` is either a folder that holds each table as `<name>.parquet` (a single file or a
    folder of files), or `catalog:<database>` for a database in the Spark catalog.

    Spark fills a column missing from a file with nulls, which a load would treat as deletions. A
    table therefore fails validation unless each of its files has every declared column.
    """

    spark: SparkSession
    location: str
    overrides: Mapping[str, DataFrame | str] = field(default_factory=dict)
    _sound_files: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _streamed: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        override = self.overrides.get(name)
        if isinstance(override, DataFrame):
            return override
        if override is None and self._database:
            df = self.spark.table(f"{self._database}.{name}")
            _require_columns(name, df.columns, self.location)
            return df.to(_get_schema(name))
        path = override or f"{self.location}/{name}.parquet"
        return self._with_checked_files(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(path)
        )

    def check(self, *names: str) -> None:
        """Raise an error if any table is missing or lacks a declared column."""
        for name in names:
            self[name]

    def check_streams(self) -> None:
        """Validate newly arrived files of the streamed tables. Call before each micro-batch."""
        for name in self._streamed:
            if (
                self._database
                or HadoopFolder(self.spark, f"{self.location}/{name}.parquet").exists()
            ):
                self.check(name)

    def with_tables(self, **tables: DataFrame | str) -> Source:
        """Return a copy with the given tables overridden by DataFrames or Parquet paths."""
        return replace(self, overrides={**self.overrides, **tables})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up new files as they arrive."""
        self._streamed.add(name)
        self.check_streams()
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._database:
            return reader.table(f"{self._database}.{name}").to(_get_schema(name))
        # A file stream only accepts a single file as a glob pattern, so wrap the name in braces.
        return reader.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{{{name}.parquet}}"
        )

    def _with_checked_files(self, name: str, df: DataFrame) -> DataFrame:
        new_files = sorted(set(df.inputFiles()) - self._sound_files)
        with ThreadPoolExecutor(_FOOTER_READER_THREADS) as pool:
            map_fn = pool.map if len(new_files) > _FOOTER_READER_THREADS else map
            for uri, columns in zip(
                new_files, map_fn(partial(parquet_columns, self.spark), new_files)
            ):
                _require_columns(name, columns, uri)
        self._sound_files.update(new_files)
        return df

    @property
    def _database(self) -> str | None:
        in_catalog = self.location.startswith(CATALOG_PREFIX)
        return self.location.removeprefix(CATALOG_PREFIX) if in_catalog else None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _require_columns(name: str, actual_columns: Iterable[str], location: str) -> None:
    if missing := set(_get_schema(name).names) - set(map(str.lower, actual_columns)):
        raise ValueError(
            f"{name} lacks the column {', '.join(sorted(missing))} in {location}"
        )


def _get_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])
