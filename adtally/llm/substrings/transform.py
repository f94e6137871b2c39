"""Build the Burrows-Wheeler transform (BWT), longest common prefix (LCP) array and suffix array of a set of strings.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo, Rosone and
Sciortino (2016). The strings are left-aligned and processed from the last column to the first. Each iteration inserts
one more suffix per string. Its sorted position follows from the rank of one symbol in the partial BWT, so suffixes
are never compared directly. An iteration scans the previous generation of the index sequentially and writes the next
one. Only the strings, a few integers per string, and a few blocks of rows are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from adtally.llm.batches import lengths_to_offsets
from adtally.llm.files import SpillFile

BLOCK_ROWS = 1 << 18


class SuffixBlock(NamedTuple):
    """Consecutive suffixes in sorted order."""

    # BWT: the symbol preceding the suffix, as its 1-based rank in the alphabet; 0 if the suffix is a whole string.
    symbol: np.ndarray
    # LCP length with the previous row. It never extends past the end of a string.
    common: np.ndarray
    # Offset of the suffix in the concatenated strings; -1 for the empty suffix that ends a string.
    start: np.ndarray


class _Insertions(NamedTuple):
    """Updates for one iteration: the row of each string's new suffix, and the rows whose LCP changes."""

    row: np.ndarray
    string: np.ndarray
    changed_row: np.ndarray
    changed_common: np.ndarray


def sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, folder: str, block_rows: int = BLOCK_ROWS
) -> Iterator[SuffixBlock]:
    """Yield all suffixes of the strings ``data[offsets[i]:offsets[i + 1]]`` in sorted order, block by block.

    Generations larger than one block spill to files in ``folder``.
    """
    lengths = np.diff(offsets)
    max_length = int(lengths.max(initial=0))
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = np.append(
        alphabet.astype(np.min_scalar_type(alphabet[-1]))[data], np.uint8(0)
    )
    empty_block = SuffixBlock(
        symbols[:0], np.empty(0, np.min_scalar_type(max_length)), np.empty(0, np.int32)
    )

    generation = _SpillableGeneration(folder, empty_block)
    pending = _Insertions(*[np.empty(0, np.int64)] * 4)
    for column in range(max_length, -1, -1):
        pending = _insert_empty_suffixes(pending, np.flatnonzero(lengths == column))
        starts = offsets[pending.string] + column
        new_symbols = (
            symbols[starts - 1] if column else np.zeros(len(starts), symbols.dtype)
        )
        new_starts = np.where(lengths[pending.string] == column, -1, starts)
        blocks = _merge_insertions(
            generation, pending, new_symbols, new_starts, block_rows
        )
        if column == 0:
            yield from (block for block, _, _ in blocks)
        else:
            generation = _SpillableGeneration(folder, empty_block)
            tracker = _RankTracker(int(alphabet[-1]) + 1, max_length)
            for block, inserted_rows, string_ids in blocks:
                tracker.scan(block, inserted_rows, string_ids)
                generation.append(block)
            pending = tracker.next_insertions()


def _insert_empty_suffixes(pending: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add the empty suffixes of new strings. They sort after existing empty suffixes and before all other suffixes."""
    rows = len(pending.row) + np.arange(len(string_ids))
    shifted = pending._replace(
        row=pending.row + len(rows), changed_row=pending.changed_row + len(rows)
    )
    return _Insertions(
        *map(
            np.concatenate, zip((rows, string_ids, rows, np.zeros_like(rows)), shifted)
        )
    )


def _merge_insertions(
    generation: _SpillableGeneration,
    pending: _Insertions,
    symbols: np.ndarray,
    starts: np.ndarray,
    block_rows: int,
) -> Iterator[tuple[SuffixBlock, np.ndarray, np.ndarray]]:
    """Yield each block of the next generation with the indices and string ids of its inserted rows."""
    total_rows = generation.size + len(pending.row)
    generation.rewind()
    for block_start in range(0, total_rows, block_rows):
        size = min(block_rows, total_rows - block_start)
        insert_slice = slice(
            *np.searchsorted(pending.row, [block_start, block_start + size])
        )
        update_slice = slice(
            *np.searchsorted(pending.changed_row, [block_start, block_start + size])
        )
        inserted_rows = pending.row[insert_slice] - block_start
        is_existing = np.ones(size, bool)
        is_existing[inserted_rows] = False

        existing = generation.take(size - len(inserted_rows))
        block = SuffixBlock(*(np.empty(size, values.dtype) for values in existing))
        for target, values in zip(block, existing):
            target[is_existing] = values
        block.symbol[inserted_rows], block.start[inserted_rows] = (
            symbols[insert_slice],
            starts[insert_slice],
        )
        block.common[pending.changed_row[update_slice] - block_start] = (
            pending.changed_common[update_slice]
        )
        yield block, inserted_rows, pending.string[insert_slice]


class _RankTracker:
    """Computes the next iteration's insertions in a single pass over a generation.

    By LF mapping, if suffix S is in the row of the k-th occurrence of symbol c, then cS is the k-th suffix starting
    with c. Its LCP with the preceding suffix is 1 (for c) plus the minimum LCP of the rows since the previous c.
    """

    def __init__(self, alphabet_size: int, max_length: int) -> None:
        self._longest = max_length
        self._seen = np.zeros(alphabet_size, np.int64)
        self._least_since = np.full(alphabet_size, -1)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(
        self, block: SuffixBlock, inserted_rows: np.ndarray, string_ids: np.ndarray
    ) -> None:
        size = len(block.symbol)
        alphabet = np.arange(len(self._seen), dtype=block.symbol.dtype)
        symbol_order = np.argsort(block.symbol, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(block.symbol, alphabet, sorter=symbol_order), size
        )
        counts = np.diff(bucket_offsets)

        # An insertion changes the LCP of the new suffix and of its successor, which may start a later block's bucket.
        is_new = np.zeros(size, bool)
        is_new[inserted_rows] = True
        is_new = is_new.take(symbol_order)
        is_changed = np.append(is_new, False)
        is_changed[1:] |= is_new
        is_changed[bucket_offsets] = True
        changed_idx = np.flatnonzero(is_changed[:size])

        rows = symbol_order[changed_idx]
        symbols = block.symbol[rows]
        ranks = changed_idx - bucket_offsets[symbols]
        bucket_heads = np.flatnonzero(ranks == 0)
        range_starts = symbol_order[changed_idx - 1] + 1
        range_starts[bucket_heads] = 0
        lcp = np.append(block.common, block.common.dtype.type(self._longest))
        min_lcp = _range_minima(lcp, range_starts, rows + 1).astype(np.int64)
        min_lcp[bucket_heads] = np.minimum(
            min_lcp[bucket_heads], self._least_since[symbols[bucket_heads]]
        )
        string_id_by_row = np.empty(size, np.int32)
        string_id_by_row[inserted_rows] = string_ids
        self._found.append(
            (
                symbols,
                self._seen[symbols] + ranks,
                min_lcp + 1,
                np.where(is_new[changed_idx], string_id_by_row[rows], -1),
            )
        )

        present_symbols = np.flatnonzero(counts)
        tail_starts = symbol_order[bucket_offsets[present_symbols + 1] - 1] + 1
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present_symbols] = _range_minima(
            lcp, tail_starts, np.full(len(present_symbols), size)
        )
        self._seen += counts

    def next_insertions(self) -> _Insertions:
        symbols, ranks, lcp, string_ids = map(np.concatenate, zip(*self._found))
        symbol_order = np.argsort(symbols, kind="stable")
        string_ids = string_ids[symbol_order]
        is_new = string_ids >= 0
        rows = (
            np.count_nonzero(is_new) + lengths_to_offsets(self._seen)[symbols] + ranks
        )[symbol_order]
        return _Insertions(rows[is_new], string_ids[is_new], rows, lcp[symbol_order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``values[start:end].min()`` for each range. Reversing ascending ranges lets ``reduceat`` skip the gaps."""
    return np.minimum.reduceat(values, np.column_stack([starts, ends])[::-1].ravel())[
        ::2
    ][::-1]


class _SpillableGeneration:
    """A sequential write-once, read-once row buffer. All blocks except the last are spilled to a file."""

    def __init__(self, folder: str, empty_block: SuffixBlock) -> None:
        self.size = 0
        self._folder = folder
        self._file: SpillFile | None = None
        self._filed: list[int] = []
        self._last = self._unread = empty_block

    def append(self, block: SuffixBlock) -> None:
        if self.size:
            self._file = self._file or SpillFile(self._folder)
            for values in self._last:
                self._file.write(values.data)
            self._filed.append(len(self._last.symbol))
        self._last = block
        self.size += len(block.symbol)

    def rewind(self) -> None:
        if self._file:
            self._file.rewind()

    def take(self, count: int) -> SuffixBlock:
        """Read the next ``count`` rows. ``count`` must not exceed the block size."""
        if len(self._unread.symbol) < count:
            block = self._next_block()
            self._unread = (
                SuffixBlock(*map(np.concatenate, zip(self._unread, block)))
                if len(self._unread.symbol)
                else block
            )
        result = SuffixBlock(*(values[:count] for values in self._unread))
        self._unread = SuffixBlock(*(values[count:] for values in self._unread))
        return result

    def _next_block(self) -> SuffixBlock:
        if not self._filed:
            return self._last
        size = self._filed.pop(0)
        block = SuffixBlock(
            *(
                np.frombuffer(self._file.read(size * array.itemsize), array.dtype)
                for array in self._last
            )
        )
        if not self._filed:
            self._file.delete()
        return block
