"""Corpus-wide deduplication of repeated runs of lines, using winnowing.

A window is the shortest run starting or ending at a given line that is long enough to count as a
duplicate. Its fingerprint is its minimum line hash, so two texts that share such a run are
guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Positions are
joined on fingerprint, and each match is extended to the bounds of the windows that selected it.

All matches of a fingerprint are extended together, by grouping on the lines they cover. This avoids
generating pairs, even for a line found in a third of the corpus, and no duplicate is missed because
the line first occurred in a different context. Overlapping or adjacent extended matches are merged
into runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starkeep.llm.tasks import map_rows, stored
from starkeep.llm.texts import TEXT_KEY, hash_words, select_keyed_texts
from starkeep.operators.skew import spread_join


@dataclass(frozen=True)
class LineDedupConfig:
    """Minimum length for a run to count as a duplicate: `min_lines` lines or `min_words` words.

    Lines are compared with leading and trailing whitespace stripped. Blank lines are ignored, and
    are only removed when they fall between two removed lines.
    """

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("min_lines and min_words must be positive")


def winnow(
    hashes: Sequence[int], word_counts: Sequence[int], config: LineDedupConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield the position of each window's minimum hash and the line counts before and after it."""
    num_lines = len(hashes)
    backward_windows = (
        (num_lines - stop, num_lines - start)
        for start, stop in _windows(word_counts[::-1], config)
    )
    for start, stop in {*_windows(word_counts, config), *backward_windows}:
        pos = min(range(stop - 1, start - 1, -1), key=hashes.__getitem__)
        yield pos, pos - start, stop - 1 - pos


def find_repeated_runs(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the runs in `docs` (`doc_id`, `text`) that repeat earlier ones, keyed by `TEXT_KEY`.

    Each run spans `first_line` to `last_line` (zero-based, inclusive). `source_id` is the minimum
    id in which any part of it first occurred. An occurrence is earlier if it has a lower id, or
    ends before the run starts in the same text. Different texts with the same id are ordered by
    ascending hash.
    """
    lines = _fingerprint_lines(docs, config)
    extended = _extend_matches(
        _find_fingerprint_matches(lines).join(lines, list(TEXT_KEY)), config
    )
    occurrences = extended.groupBy("lines_hash").agg(
        F.min(F.struct(*TEXT_KEY, F.col("last_line").alias("line"))).alias("earliest"),
        F.count("*").alias("times"),
    )
    first_occurrences = stored(
        occurrences.filter("times > 1").drop("times"), "earliest"
    )
    is_duplicate = F.struct(*TEXT_KEY, F.col("first_line").alias("line")) > F.col(
        "earliest"
    )
    return _merge_overlapping_runs(
        spread_join(extended, first_occurrences, ["lines_hash"], where=is_duplicate)
    )


def remove_repeated_runs(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove repeated runs from `text` and add their total line count as `lines_removed`.

    All rows are kept, even if their text becomes empty. Rows with a null id or text are unchanged.
    Rows with the same id and text are treated as one document and get the same result. An existing
    `lines_removed` column is replaced, and all other columns are preserved.
    """
    run = F.struct("first_line", "last_line")
    runs_by_doc = (
        find_repeated_runs(docs, config)
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list(run).alias("runs"))
    )
    docs = docs.drop("lines_removed")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    # The runs grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    runs_by_doc = stored(runs_by_doc, "cuts").hint("shuffle_hash")
    docs_with_runs = spread_join(
        rows, runs_by_doc, TEXT_KEY, "left", like=docs.select("doc_id")
    )
    runs = F.sort_array("runs")
    text = F.col("row.text")
    lines_removed = F.aggregate(
        "runs", F.lit(0), lambda acc, run: acc + run.last_line - run.first_line + 1
    )
    cleaned_text = F.when(F.isnull("runs"), text).otherwise(
        _remove_line_ranges(text, runs)
    )
    return docs_with_runs.select(
        F.col("row").withField("text", cleaned_text).alias("row"),
        F.zeroifnull(lines_removed).cast("long").alias("lines_removed"),
    ).select("row.*", "lines_removed")


def _windows(
    word_counts: Sequence[int], config: LineDedupConfig
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for the shortest qualifying run starting at each line, if any."""
    stop = window_words = 0
    for start in range(len(word_counts)):
        while stop - start < config.min_lines and window_words < config.min_words:
            if stop == len(word_counts):
                return
            window_words += word_counts[stop]
            stop += 1
        yield start, stop
        window_words -= word_counts[start]


def _fingerprint_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Hash the non-blank lines of each text and select fingerprint positions by winnowing."""

    def hash_lines(rows: Iterator[Any]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            lines = [line.strip() for line in text.encode().split(b"\n")]
            line_numbers = [i for i, line in enumerate(lines) if line]
            hashes = hash_words(filter(None, lines)).view(np.int64).tolist()
            word_counts = [
                len(line.split(None, config.min_words)) for line in lines if line
            ]
            if positions := {pos for pos, _, _ in winnow(hashes, word_counts, config)}:
                yield doc_id, text_hash, line_numbers, hashes, word_counts, sorted(
                    positions
                )

    schema = (
        "doc_id long, text_hash long, numbers array<int>, hashes array<long>, words array<int>, "
        "chosen array<int>"
    )
    hashed = map_rows(
        select_keyed_texts(docs).dropna(subset=["doc_id", "text"]), hash_lines, schema
    )
    return stored(hashed.dropDuplicates(list(TEXT_KEY)), "lines")


def _find_fingerprint_matches(lines: DataFrame) -> DataFrame:
    """Return each text's selected positions whose fingerprint is also selected elsewhere."""
    positions = lines.select(
        *TEXT_KEY, "hashes", F.explode("chosen").alias("place")
    ).select(*TEXT_KEY, "place", F.get("hashes", "place").alias("fingerprint"))
    fingerprint_counts = positions.groupBy("fingerprint").count()
    shared_fingerprints = stored(
        fingerprint_counts.filter(F.col("count") > 1).drop("count"), "fingerprints"
    )
    matched = spread_join(positions, shared_fingerprints, ["fingerprint"], "left_semi")
    return matched.groupBy(*TEXT_KEY).agg(F.collect_list("place").alias("matched"))


def _extend_matches(matches: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Extend each match to its window bounds and hash the lines it covers."""

    def extend_rows(rows: Iterator[Any]) -> Iterator[tuple]:
        for row in rows:
            matched_positions = set(row.matched.tolist())
            line_numbers = row.numbers.tolist()
            for pos, left, right in winnow(
                row.hashes.tolist(), row.words.tolist(), config
            ):
                if pos in matched_positions:
                    first, last = pos - left, pos + right
                    lines_hash = xxh3_128_digest(row.hashes[first : last + 1])
                    yield *row[:2], first, last, line_numbers[first], line_numbers[
                        last
                    ], lines_hash

    schema = (
        "doc_id long, text_hash long, first int, last int, first_line int, last_line int, "
        "lines_hash binary"
    )
    return stored(map_rows(matches.drop("chosen"), extend_rows, schema), "extended")


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    window = Window.partitionBy(*TEXT_KEY).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_run = F.col("first") > prev_max_end + 1
    return (
        duplicates.withColumn("run", F.count_if(is_new_run).over(window))
        .groupBy(*TEXT_KEY, "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.min("earliest.doc_id").alias("source_id"),
        )
        .drop("run")
    )


def _remove_line_ranges(text: Column, runs: Column) -> Column:
    """Remove the lines covered by `runs` from `text`. The runs must be sorted."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run.last_line + 1), 0)
        stops = F.array_append(runs["first_line"], F.size(lines))
        segments = F.zip_with(
            starts, stops, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    # Wrap in a single-element array so the text is split once rather than once per run.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
