"""Helpers for building small tables and for comparing results with SQL."""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.operators import lookups, skew
from starkeep.session import temporary_settings
from starkeep.sources.schemas import EXTRACT_SCHEMAS, FEED_SCHEMAS, SCHEMAS
from starkeep.sources.scratch import create_literal_df

INPUT_TABLES = (
    *EXTRACT_SCHEMAS,
    *FEED_SCHEMAS,
    "dim_products",
    "dim_customers",
    "fact_orders",
)

# Force a multi-partition shuffle even for tiny tables.
UNCOALESCED_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / name)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or a table name in SCHEMAS."""
    return create_literal_df(spark, rows, SCHEMAS.get(schema, schema))


def rows_of(frame: DataFrame) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, frame.collect()))


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    assert rows_of(frame) == Counter(map(tuple, expected))


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under `folder`, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to a Parquet file using the declared schema of `table_name`."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `folder`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    frame: DataFrame, sql: str, folder: str, ignore: Sequence[str] = ()
) -> None:
    """Assert that `frame` and the SQL result have the same schema and rows, including duplicates.

    Columns in `ignore` are excluded from the row comparison only.
    """
    select_list = ", ".join(f'"{name}"' for name in frame.columns if name not in ignore)
    with connect_duckdb(folder) as db:
        db.register("from_spark", frame.toArrow())
        db.execute("CREATE TABLE actual AS SELECT * FROM from_spark")
        db.execute(f"CREATE TABLE expected AS {sql}")

        def get_schema(table_name: str) -> list[tuple]:
            return [
                column[:2] for column in db.sql(f"DESCRIBE {table_name}").fetchall()
            ]

        def except_all(left: str, right: str) -> list[tuple]:
            query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            return db.sql(query).fetchall()

        assert get_schema("actual") == get_schema("expected")
        unexpected = except_all("actual", "expected")
        missing = except_all("expected", "actual")
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def get_physical_plan(frame: DataFrame) -> str:
    output = io.StringIO()
    with redirect_stdout(output):
        frame.explain("formatted")
    return output.getvalue()


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling auto-broadcast and lowering skew thresholds."""
    skew_overrides = {
        "SAMPLE_FRACTION": 1.0,
        "MIN_SAMPLED_ROWS": 2,
        "SLICES_PER_PARTITION": 40,
    }
    with (
        mock.patch.multiple(skew, **skew_overrides),
        mock.patch.object(lookups, "LONG_HISTORY", 3),
        temporary_settings(spark, UNCOALESCED_SHUFFLE_CONFIG),
    ):
        yield
