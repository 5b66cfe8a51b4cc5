"""Document keys and hashing of words and shingles."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Composite key: the text hash distinguishes rows that share a `doc_id`.
TEXT_KEY = ("doc_id", "text_hash")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the `TEXT_KEY` columns and `text` for each row."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs_df.select(doc_id, F.xxhash64("text").alias("text_hash"), "text")


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's `width`-word shingles.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than `width`
    words produces one shingle, and a text with no words produces none.
    """
    word_hashes = hash_words((text or "").encode().lower().split())
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
