"""Split texts into short fragments so that identical byte windows can be grouped together.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer (Roberts et al., 2004): the
half-length substring with the smallest hash. Identical windows have the same anchor, and adjacent windows usually
share one. A *fragment* is a short run of consecutive windows with the same anchor. Hashes only determine which
fragments are compared, so collisions add work but never affect correctness.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Long texts are hashed in chunks of this many windows. A fragment that crosses a chunk boundary is just split in two.
_CHUNK_SIZE = 1 << 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's anchor hash, start offset and window count, in text order."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def split_into_fragments(text: bytes, window_bytes: int) -> Fragments:
    """Split a text into fragments that cover each window exactly once. A text shorter than a window yields none."""
    n_windows = len(text) - window_bytes + 1
    if n_windows <= 0:
        return Fragments(*[np.empty(0, np.int64)] * 3)
    anchor_bytes = (window_bytes + 1) // 2
    hashes_per_window = window_bytes - anchor_bytes + 1
    anchors = []
    starts = []
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        hashes = _substring_hashes(
            text[chunk_start : chunk_start + _CHUNK_SIZE + window_bytes - 1],
            anchor_bytes,
        )
        min_hashes = _sliding_minimum(hashes, hashes_per_window)
        offsets = _find_fragment_starts(hashes, min_hashes, hashes_per_window)
        anchors.append(min_hashes[offsets])
        starts.append(chunk_start + offsets)
    bounds = np.concatenate([*starts, [n_windows]])
    return Fragments(
        np.concatenate(anchors).view(np.int64), bounds[:-1], bounds[1:] - bounds[:-1]
    )


def _find_fragment_starts(
    hashes: np.ndarray, min_hashes: np.ndarray, hashes_per_window: int
) -> np.ndarray:
    """Return the fragment start offsets, where a smaller hash enters the sliding window or the anchor leaves it.

    In periodic text, an outgoing anchor is immediately replaced by an identical one. The first such fragment is left
    as is, and later ones are merged to roughly the typical length. Only merged fragments can contain duplicate
    windows, and because they are separate from the first, their anchor is always shared with another fragment.
    """
    is_new_anchor = np.ones(len(min_hashes), bool)
    is_new_anchor[1:] = min_hashes[1:] != min_hashes[:-1]
    is_candidate = is_new_anchor.copy()
    is_candidate[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    offsets = np.flatnonzero(is_candidate)
    keep_mask = is_new_anchor[offsets]
    keep_mask[1:] |= is_new_anchor[offsets[:-1]] | (
        np.diff(offsets // hashes_per_window) > 0
    )
    return offsets[keep_mask]


def _substring_hashes(text: bytes, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by combining pairs of shorter substring hashes (prefix doubling)."""
    span = 8 if size > 8 else 1
    hashes = (
        np.ndarray(len(text) - span + 1, f"<u{span}", text, strides=1) * _ODD_MULTIPLIER
    )
    while span < size:
        step = min(span, size - span)
        combined = hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        combined *= _ODD_MULTIPLIER
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
