"""Shingle sets and their circulant MinHash signatures (C-MinHash: Li and Li, 2022)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from adtally.llm.words import (
    LOWER_WHITESPACE_SPLIT,
    TokenizedTexts,
    combine_hashes,
    shingle_hashes,
)

# Size of the shingle hash space. Collisions slightly inflate the estimated similarity.
_PERMUTATION_SIZE = 1 << 21
_SHINGLES_PER_STEP = 512


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each binary text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words, or none if it has no words.
    """
    words = TokenizedTexts.of(texts, LOWER_WHITESPACE_SPLIT)
    shingles = shingle_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                shingle_hashes(words.hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return shingle_sets


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * band_rows`` using only two permutations.

    The first permutation shuffles the set's positions. Signature value k is the minimum, over those positions, of
    the second permutation circularly shifted by k. All values for one position are therefore contiguous in memory.

    Sets with similarity s share no band with probability (1 - s ** band_rows) ** bands. With the defaults, this
    false negative rate is one in eight million at 0.8, and below one in ten billion at 0.85.
    """

    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial_perm, shifted_perms = self.permutations()
        positions = initial_perm[shingles & (_PERMUTATION_SIZE - 1)]
        minima = np.full(shifted_perms.shape[1], _PERMUTATION_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            np.minimum(
                minima,
                shifted_perms[positions[start : start + _SHINGLES_PER_STEP]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with a 64-bit LSH bucket key per band, hashed from the band's index and values."""
        band_values = np.stack(
            [self.signature(shingles) for shingles in shingle_sets]
        ).reshape(-1, self.band_rows)
        indexed_bands = np.column_stack(
            [np.arange(len(band_values)) % self.bands, band_values]
        ).astype(np.uint64)
        return combine_hashes(indexed_bands.T).reshape(-1, self.bands)

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first permutation and a view whose column k is the second permutation shifted by k."""
        return _build_permutations(self.seed, self.bands * self.band_rows)


@lru_cache(maxsize=1)
def _build_permutations(seed: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    # RandomState output is stable across numpy versions, so all executors generate the same permutations.
    rng = np.random.RandomState(seed)
    initial_perm, hash_perm = (
        rng.permutation(_PERMUTATION_SIZE).astype(np.int32) for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([hash_perm, hash_perm[: shifts - 1]]), shifts
    )
