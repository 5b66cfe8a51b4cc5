"""Access small metadata files and Parquet footers on any file system supported by Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer."""

    def get_jvm_class(name: str) -> Any:
        return getattr(spark._jvm, name)

    footer = get_jvm_class("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        spark._jsc.hadoopConfiguration(),
        get_jvm_class("org.apache.hadoop.fs.Path")(get_jvm_class("java.net.URI")(uri)),
        get_jvm_class(
            "org.apache.parquet.format.converter.ParquetMetadataConverter"
        ).SKIP_ROW_GROUPS,
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


class HadoopFolder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising `FileExistsError` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        temp_dir = self._create_subfolder(prefix)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subdirectory and delete it when the `with` block exits."""
        temp_dir = self._create_subfolder(prefix)
        try:
            yield temp_dir.toString()
        finally:
            self._fs.delete(temp_dir, True)

    def _create_subfolder(self, prefix: str) -> Any:
        subdir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir

    def _child(self, name: str) -> Any:
        return self._path_type(self._path, name)


class Journal:
    """An append-only log of JSON records in a directory, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopFolder(spark, path)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{sequence_number:08d}.json"))

    def latest(self) -> dict[str, Any] | None:
        sequence_number = self.last_number()
        return self.read(sequence_number) if sequence_number else None

    def add(self, record: dict[str, Any], after: int | None = None) -> int:
        """Append a record and return its sequence number.

        If `after` is given, fail if another record already follows that sequence number.
        """
        sequence_number = (self.last_number() if after is None else after) + 1
        self._folder.create_text(
            f"{sequence_number:08d}.json", json.dumps(record, indent=1)
        )
        return sequence_number
