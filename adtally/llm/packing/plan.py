"""Best-fit decreasing bin packing over a length histogram (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

Sequences with the same layout so far are interchangeable, so they are tracked as one range of ids. Time and memory
depend only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slots for pieces of one length, ranked from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    They fill consecutive sequences starting at ``first_sequence``. Each sequence holds ``per_sequence`` of them,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    free: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield slots for a ``{length: count}`` histogram, placing pieces longest first in the fullest sequence with room."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    open_groups: list[_SequenceGroup] = []
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            best_fit = bisect_left(open_groups, (length,))
            if best_fit < len(open_groups):
                free_space, first_id, n_available = open_groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = n_sequences
                n_available = -(-n_remaining // (capacity // length))
                n_sequences += n_available
            # A sequence remains the best fit until it has no room for another piece of this length.
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(n_available, n_remaining // per_sequence)
            yield SlotRange(
                length,
                n_placed,
                n_placed + n_used * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            n_placed += n_used * per_sequence
            insort(
                open_groups,
                _SequenceGroup(free_space - per_sequence * length, first_id, n_used),
            )
            if n_used < n_available:
                insort(
                    open_groups,
                    _SequenceGroup(free_space, first_id + n_used, n_available - n_used),
                )
