from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starkeep.llm import packing, queries
from starkeep.llm.packing import OpenWindowIndex, PackingConfig, Segment
from starkeep.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, merge_ranks
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import get_data_folder, get_physical_plan, table


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    assert (ranks := merge_ranks(tokenizer_json))
    return Encoder(tokenizer_json, ranks)


def document(number, size):
    return Segment(number, size, 0, np.arange(size))


def get_sequence_lengths(segments):
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u180e",
    "\u3000",
    "'s",
    "'",
    "a",
    "7",
]
FRAGMENTS += ["word", ".", "é", "漢", "😀", "\0", "<|endoftext|>"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
def test_merge_rank_encoding_matches_reference_tokenizer(encoder, encode, text):
    assert encoder.encode(text).tolist() == encode(text)


def test_encodes_very_long_whitespace_run(encoder, encode):
    text = "\n" * 1_100_000 + "end"
    assert encoder.encode(text).tolist() == encode(text)


def test_encoder_falls_back_to_tokenizer_without_merge_ranks():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    assert merge_ranks(tokenizer_json) is None
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_json, None).encode("Two words").tolist() == expected


def test_each_placement_minimizes_sum_of_squares():
    def compute_placement_cost(level, size):
        counts = window_index.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    rng = random.Random(0)
    window_index = OpenWindowIndex(20)
    for doc_id in range(2000):
        size = rng.randint(1, 20)
        candidate_levels = [
            0,
            *(level for level in range(1, 21 - size) if window_index.counts[level]),
        ]
        min_cost = min(
            compute_placement_cost(level, size) for level in candidate_levels
        )
        window_index.place(document(doc_id, size))
        assert (window_index.counts**2).sum() == min_cost


def test_short_documents_pack_efficiently_without_splitting():
    rng = random.Random(0)
    documents = [document(doc_id, rng.randint(5, 70)) for doc_id in range(5000)]
    windows = list(
        packing.pack_sequences(documents, PackingConfig(length=128, padding=1.0))
    )
    assert sum(map(len, windows)) == len(documents)
    assert sum(segment.doc_tokens for segment in documents) > 0.99 * 128 * len(windows)


@given(st.lists(st.integers(1, 100)), st.integers(1, 9), st.booleans())
def test_packing_without_padding_preserves_tokens_and_length_constraints(
    sizes, max_open, power_of_two_tail
):
    config = PackingConfig(
        length=32, padding=0, power_of_two_tail=power_of_two_tail, most_open=max_open
    )
    windows = list(
        packing.pack_sequences(map(document, range(len(sizes)), sizes), config)
    )
    packed_tokens = [
        (segment.doc_id, token)
        for window in windows
        for segment in window
        for token in segment.ids
    ]
    assert sorted(packed_tokens) == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]
    lengths = [sum(len(segment.ids) for segment in window) for window in windows]
    assert all(
        length <= 32 and (length.bit_count() == 1 or not power_of_two_tail)
        for length in lengths
    )


def test_packs_edge_case_documents_losslessly_without_shuffle(
    spark, tokenizer_file, encode
):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, generate_text(rng, 50_000)),
        rows[5],
        rows[5],
    ]
    rows += [(203, "a" * 50_000), (204, " " * 5000)]
    docs_df = table(spark, TEXT_SCHEMA, rows).withColumns(
        {"start": F.lit("x"), "ids": F.lit(1)}
    )
    packed_df = packing.pack_documents(
        docs_df, tokenizer_file, PackingConfig(length=128)
    )
    segments = packed_df.collect()
    packed_tokens = Counter(
        (segment.doc_id, segment.doc_tokens, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment.ids, TOKEN_ID_DTYPE).tolist(), segment.start
        )
    )
    encoded = ((doc_id, [*encode(text), 1]) for doc_id, text in rows)
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert max(get_sequence_lengths(segments)) == 128
    assert "Exchange" not in get_physical_plan(packed_df)
    assert packing.pack_documents(docs_df.limit(0), tokenizer_file).isEmpty()


def test_query_packs_all_tokens_with_minimal_padding(spark, encode):
    data_dir = get_data_folder("sf0.001")
    segments = queries.packed_pieces(spark, data_dir).orderBy("start").collect()
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], TOKEN_ID_DTYPE) for doc_id, text in rows
    }
    doc_offsets = defaultdict(int)
    for segment in segments:
        assert segment.start == doc_offsets[segment.doc_id]
        doc_offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    padding = sum(
        2048 - length
        for length in get_sequence_lengths(segments)
        if length.bit_count() > 1
    )
    assert padding <= 0.001 * sum(doc_offsets.values())
