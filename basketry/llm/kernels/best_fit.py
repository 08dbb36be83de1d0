"""Best-fit-decreasing bin packing over a length histogram. Cost depends on the capacity, not the number of items."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Slot assignments for items of one length with ranks ``first_rank <= rank < end_rank``.

    Consecutive sequences each receive ``per_sequence`` items, packed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[SlotRange]:
    """Assign items, longest first, to the sequence with the least free space that still fits them.

    Identically packed sequences share one ``(free_space, first_sequence, n_available)`` entry and are filled in bulk.
    """
    open_groups: list[tuple[int, int, int]] = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_available = open_groups.pop(
                bisect_left(open_groups, (length,))
            )
            # Once selected, a sequence remains the best fit until the next item no longer fits.
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_available, (count - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + n_used * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += n_used * per_sequence
            insort(
                open_groups,
                (free_space - per_sequence * length, first_sequence, n_used),
            )
            if n_used < n_available:
                insort(
                    open_groups,
                    (free_space, first_sequence + n_used, n_available - n_used),
                )
