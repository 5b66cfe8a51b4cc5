"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A histogram counts the open context windows at each fill level. Each document is assigned to the
level that minimizes the sum of squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing", 2006). This keeps gaps of many sizes open, so later documents often fit one exactly.

Each input partition is tokenized and packed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.tasks import map_rows
from starkeep.llm.texts import TEXT_KEY, select_keyed_texts
from starkeep.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, merge_ranks

_SEGMENT_SCHEMA = (
    "doc_id long, doc_tokens long, start long, ids binary, length long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of up to `length` tokens, with `end_id` as the EOS token.

    Open windows are flushed at the end of a stream or when their number reaches `most_open`. The
    fullest are emitted unchanged while their total padding stays within the `padding` fraction of
    all tokens. The rest are concatenated and split into full windows. With `power_of_two_tail`, the
    remainder is split into power-of-two lengths, for trainers that batch those without padding.
    """

    length: int = 2048
    end_id: int = 1
    padding: float = 0.001
    power_of_two_tail: bool = False
    most_open: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.length, self.most_open) < 1 or self.padding < 0:
            raise ValueError(
                "length and most_open must be positive, and padding not negative"
            )


class Segment(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


class OpenWindowIndex:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, length: int) -> None:
        self.length = length
        # Empty and full windows aren't counted, so the first and last entries stay 0.
        self.counts = np.zeros(length + 1, np.int32)
        self.open = 0
        self._windows: dict[int, list[list[Segment]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for a segment (0 for a new window), the highest on a tie."""
        source_counts = self.counts[: self.length - size + 1]
        target_counts = self.counts[size:]
        cost_delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int32).max,
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, segment: Segment) -> list[Segment] | None:
        """Add a segment to the best window, and return that window if it is now full."""
        level = self.best_level(len(segment.ids))
        window = self._take(level) if level else []
        window.append(segment)
        level += len(segment.ids)
        if level == self.length:
            return window
        self._windows[level].append(window)
        self.counts[level] += 1
        self.open += 1
        return None

    def drain(self) -> Iterator[tuple[int, list[Segment]]]:
        """Remove and yield all windows with their fill levels, fullest first."""
        for level in np.repeat(np.arange(self.length + 1), self.counts)[::-1].tolist():
            yield level, self._take(level)

    def _take(self, level: int) -> list[Segment]:
        self.counts[level] -= 1
        self.open -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), pack them into sequences and return one row per segment.

    A segment contains `length` of its document's `doc_tokens` tokens, beginning at `start` and
    encoded as little-endian 32-bit `ids`. It is located at `offset` in `sequence_id`. Null or empty
    text produces only the EOS token. Every row is packed as a separate document, including
    duplicates and rows with a null id. Other columns are ignored. The result depends on how `docs`
    is partitioned, but not on row order.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        (definition, merge_ranks(definition))
    )
    eos = np.array([config.end_id], TOKEN_ID_DTYPE)

    def tokenize(rows: Iterator[Any]) -> Iterator[Segment]:
        encoder = Encoder(*tokenizer.value)
        for doc_id, text in rows:
            ids = np.concatenate(
                (encoder.encode(text or ""), eos), dtype=TOKEN_ID_DTYPE
            )
            yield Segment(doc_id, len(ids), 0, ids)

    def pack_partition(rows: Iterator[Any]) -> Iterator[tuple]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        for sequence_id, window in enumerate(
            pack_sequences(tokenize(rows), config), first_sequence_id
        ):
            offset = 0
            for *metadata, ids in window:
                yield *metadata, ids.tobytes(), len(ids), sequence_id, offset
                offset += len(ids)

    randomized_docs = select_keyed_texts(docs).sortWithinPartitions(
        F.xxhash64(F.lit(config.seed), *TEXT_KEY)
    )
    return map_rows(
        randomized_docs.select("doc_id", "text"), pack_partition, _SEGMENT_SCHEMA
    )


def pack_sequences(
    documents: Iterable[Segment], config: PackingConfig
) -> Iterator[list[Segment]]:
    """Pack a stream of documents, splitting oversized ones into full windows and a remainder."""
    open_windows = OpenWindowIndex(config.length)
    num_tokens = 0
    for document in documents:
        num_tokens += len(document.ids)
        for (segment,) in _split_into_windows([document], repeat(config.length)):
            if full_window := open_windows.place(segment):
                yield full_window
        if open_windows.open >= config.most_open:
            yield from _flush_windows(open_windows, config.padding * num_tokens, config)
            num_tokens = 0
    yield from _flush_windows(open_windows, config.padding * num_tokens, config)


def _flush_windows(
    open_windows: OpenWindowIndex, padding_budget: float, config: PackingConfig
) -> Iterator[list[Segment]]:
    to_repack: list[Segment] = []
    for level, window in open_windows.drain():
        padding_budget -= config.length - level
        if padding_budget >= 0:
            yield window
        else:
            to_repack += window
    num_full_windows, remainder = divmod(
        sum(len(segment.ids) for segment in to_repack), config.length
    )
    powers_of_two = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_sizes = powers_of_two if config.power_of_two_tail else [remainder]
    yield from _split_into_windows(
        to_repack, chain(repeat(config.length, num_full_windows), tail_sizes)
    )


def _split_into_windows(
    segments: Iterable[Segment], sizes: Iterator[int]
) -> Iterator[list[Segment]]:
    """Concatenate segments and split them into windows of the given sizes."""
    window, free_space = [], 0
    for doc_id, doc_tokens, start, ids in segments:
        while len(ids):
            free_space = free_space or next(sizes)
            chunk = ids[:free_space].copy()
            ids = ids[free_space:]
            window.append(Segment(doc_id, doc_tokens, start, chunk))
            start = start + len(chunk)
            free_space = free_space - len(chunk)
            if not free_space:
                yield window
                window = []
    if window:
        yield window
