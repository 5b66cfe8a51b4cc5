"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loads",
    "dimensions",
    "facts",
    "history",
    "feeds",
    "streams",
    "audits",
    "reports",
    "estimates",
    "statements",
    "conversions",
)


def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [import_module(f"{__package__}.{topic}") for topic in TOPICS]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its topic has no SQL module."""
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper())
        if find_spec(module)
        else None
    )
