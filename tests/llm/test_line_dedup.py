from __future__ import annotations

import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkeep.llm import line_dedup
from starkeep.llm.line_dedup import LineDedupConfig
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import as_if_huge, assert_rows, table


def brute_force_line_dedup(rows, config):
    """Remove each run of lines that meets a length threshold and has an earlier, non-overlapping copy."""
    first_end_by_run = {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start, (first_line, _) in enumerate(nonblank_lines):
            for stop, (last_line, _) in enumerate(nonblank_lines[start:], start + 1):
                run = tuple(line for _, line in nonblank_lines[start:stop])
                if (
                    len(run) >= config.min_lines
                    or len(" ".join(run).split()) >= config.min_words
                ):
                    if first_end_by_run.setdefault(run, (doc_id, last_line)) < (
                        doc_id,
                        first_line,
                    ):
                        removed.update(range(first_line, last_line + 1))
        for (line_no, _), (next_line_no, _) in pairwise(nonblank_lines):
            if {line_no, next_line_no} <= removed:
                removed.update(range(line_no, next_line_no))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def corpus(seed):
    rng = random.Random(seed)
    line_pool = [
        "",
        "  ",
        "menu",
        " menu\r",
        *(generate_text(rng, rng.choice([1, 2, 5, 12])) for _ in range(9)),
    ]
    texts = ("\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(250))
    return [*enumerate(texts), (300, "\n".join(["again"] * 40))]


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 6)), max_size=20))
def test_winnowing_covers_every_line_and_selects_min_hash_per_window(lines):
    hashes = [line[0] for line in lines]
    word_counts = [line[1] for line in lines]
    fingerprints = list(line_dedup.winnow(hashes, word_counts, LineDedupConfig(4, 9)))
    covered = {
        line
        for pos, left, right in fingerprints
        for line in range(pos - left, pos + right + 1)
    }
    assert len(covered) == (
        len(lines) if len(lines) >= 4 or sum(word_counts) >= 9 else 0
    )
    assert all(
        hashes[pos] == min(hashes[pos - left : pos + right + 1])
        for pos, left, right in fingerprints
    )


@pytest.mark.parametrize("repeats", [LineDedupConfig(3, 12), LineDedupConfig(1, 50)])
def test_line_dedup_matches_brute_force(spark, repeats):
    rows = corpus(0)
    result_df = line_dedup.remove_repeated_runs(
        table(spark, TEXT_SCHEMA, rows), repeats
    )
    assert_rows(result_df, brute_force_line_dedup(rows, repeats))


def test_salting_frequent_lines_preserves_results(spark):
    rows, config = corpus(1), LineDedupConfig(4, 20)
    with as_if_huge(spark):
        result_df = line_dedup.remove_repeated_runs(
            table(spark, TEXT_SCHEMA, rows), config
        )
        assert_rows(result_df, brute_force_line_dedup(rows, config))


def test_match_extends_in_both_directions_and_reports_source_document(spark):
    passage = "\n".join("abcdefgh")
    rows = [
        (1, "\n".join("hgfedcba")),
        (2, f"x\n{passage}"),
        (3, f"y\nz\n{passage}\nend"),
    ]
    runs_df = line_dedup.find_repeated_runs(table(spark, TEXT_SCHEMA, rows))
    assert_rows(runs_df.drop("text_hash"), [(3, 2, 9, 2)])


def test_line_dedup_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    rows = [
        (1, run),
        (1, run),
        (None, run),
        (2, None),
        (3, ""),
        (4, run),
        (4, run),
        (5, long_text),
    ]
    rows += [(6, f"new\n{long_text}\nend")]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"runs": F.lit(7), "lines_removed": F.lit("x")}
    )
    expected = [(*row, 7, 0) for row in (*rows[:5], rows[7])]
    expected += [(4, "", 7, 3), (4, "", 7, 3), (6, "new\nend", 7, 40_000)]
    assert_rows(line_dedup.remove_repeated_runs(docs_df), expected)
    assert_rows(line_dedup.remove_repeated_runs(docs_df.limit(0)), [])
