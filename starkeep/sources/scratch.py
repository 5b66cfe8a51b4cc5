"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They outlive any executor. Each application works in a subfolder that it creates for itself and
that is removed when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.sources.files import HadoopFolder

# Key and name columns are about 50% larger with Spark's default codec, snappy.
COMPRESSION = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starkeep-"))
    return sc.getCheckpointDir()


@cache
def _create_scratch_dir(spark: SparkSession, parent: str) -> str:
    return HadoopFolder(spark, parent).create_temporary("starkeep")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared-storage path, deleted when the application or `scratch_scope` exits."""
    scratch_dir = _scope.get() or _create_scratch_dir(spark, get_checkpoint_dir(spark))
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a `with` block's scratch tables on exit, so they don't accumulate in long runs."""
    with HadoopFolder(
        spark, _create_scratch_dir(spark, get_checkpoint_dir(spark))
    ).temporary("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    df: DataFrame, prefix: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute `df` once, write it to a scratch table and read it back (in `spark`, if given).

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, preserving its partitioning and order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
