"""Encode text to token ids with a `tokenizers` file, treating special tokens as ordinary text."""

from __future__ import annotations

import json
from contextlib import suppress
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Regex used by the byte-level pre-tokenizer to split text.
_BYTE_LEVEL_SPLIT = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return a mapping of token bytes to ids for use as tiktoken merge ranks.

    Return None unless the tokenizer is plain byte-level BPE with ids in merge order.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        config["normalizer"]
        or any(unsupported_options)
        or not required_settings.items() <= pre_tokenizer.items()
    ):
        return None
    if "merges" not in model or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return None
    # Printable bytes map to the same code point; the rest map to code points starting at U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, printable_bytes), *map(chr, codepoint_to_byte), *merged_tokens]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[0x100:] != sorted(set(ids[0x100:])):
        return None
    return dict(
        zip(
            (token.translate(codepoint_to_byte).encode("latin-1") for token in tokens),
            ids,
        )
    )


class Encoder:
    """Encodes texts without truncation, using tiktoken (5x faster) when given `merge_ranks`."""

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        self._definition = tokenizer_json
        self._by_rank = ranks and tiktoken.Encoding(
            "own", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        # tiktoken's regex fails on a million consecutive spaces, so fall back to `tokenizers`.
        with suppress(ValueError):
            if self._by_rank:
                return self._by_rank.encode_to_numpy(text)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer
