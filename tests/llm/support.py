"""Synthetic text generators and brute-force reference implementations for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support import rows_of

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` after `num_edits` random word substitutions."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(50)}"
    return " ".join(tokens)


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's connected component (its minimum ID) and degree.

    `has_edge` takes two row indices and returns whether those rows are adjacent.
    """
    nodes = [index for index, id_ in enumerate(ids) if id_ is not None]
    neighbors = {a: [b for b in nodes if a != b and has_edge(a, b)] for a in nodes}
    component_ids: dict[int, int] = {}
    for root in sorted(nodes, key=ids.__getitem__):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += neighbors[node]
    return [
        (component_ids.get(node), len(neighbors.get(node, ())))
        for node in range(len(ids))
    ]


def assert_equals_sql(df: DataFrame, sql: str, folder: str) -> None:
    with duckdb.connect() as db:
        for name in ("documents", "embeddings", "pages"):
            if (path := Path(folder) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        expected = db.sql(sql)
        assert df.columns == expected.columns
        assert rows_of(df) == Counter(expected.fetchall())
