"""Vectorized tokenization and word shingling for a batch of texts, backed by flat arrays."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from adtally.llm.batches import (
    build_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spelling(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps a character class to spaces and optionally lowercases ASCII."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower_case else table)


WHITESPACE_SPLIT = spelling(rb"[\x09-\x0D]", lower_case=False)
LOWER_WHITESPACE_SPLIT = spelling(rb"[\x09-\x0D]", lower_case=True)
# All non-ASCII characters are treated as letters.
LOWER_ALPHANUMERIC_SPLIT = spelling(rb"[^0-9a-z\x80-\xFF]", lower_case=True)


@dataclass
class TokenizedTexts:
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> TokenizedTexts:
        """Tokenize binary texts by applying a translation table from ``spelling`` and splitting on spaces."""
        data, text_offsets = get_binary_buffers(texts)
        data = np.frombuffer(data.tobytes().translate(table), np.uint8)
        token_mask = np.concatenate([[False], data != _SPACE, [False]])
        in_token = token_mask[1:]
        prev_in_token = token_mask[:-1]
        is_boundary = in_token != prev_in_token
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_token)
        ends = np.flatnonzero(is_boundary & prev_in_token)
        tokens = build_binary_array(
            data[in_token[:-1]], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            tokens.dictionary,
            tokens.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.distinct()), np.uint64, len(self.vocabulary)
        )[self.codes]


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``size`` words, indexed by the position of its first word."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    return combine_hashes(
        [word_hashes[offset : offset + num_shingles] for offset in range(size)]
    )


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned 64-bit columns into one signed 64-bit hash per row. Column order affects the result."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined ^= column
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined.view(np.int64)
