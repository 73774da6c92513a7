"""Bin packing over a histogram of sizes.

Items of equal size are interchangeable, so the problem is fully described by the number of items of each size. Its
size depends on the capacity alone, not on the number of items. A solution is a list of patterns: how many bins hold
which sizes.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# A pattern: (size, number of items of that size), ... in the order in which they lie in the bin.
Pattern = tuple[tuple[int, int], ...]


def pack_histogram(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """Bins for ``counts[s]`` items of each size s, as (number of bins, pattern).

    Sets of up to three items that provably dominate every other set with the same largest item are fixed first. The
    rest goes by best fit, largest items first.
    """
    counts = np.asarray(counts, dtype=np.int64).copy()
    fixed: list[tuple[int, Pattern]] = []
    changed = True
    while changed:
        changed = False
        for size in range(capacity, 0, -1):
            while counts[size]:
                others = dominant_partners(counts, size, capacity)
                if others is None:
                    break
                items = [size, *others]
                bins = min(int(counts[x]) // items.count(x) for x in items)
                for x in items:
                    counts[x] -= bins
                fixed.append((bins, tuple((x, items.count(x)) for x in dict.fromkeys(items))))
                changed = True
    return fixed + _best_fit(counts, capacity)


def dominant_partners(counts: np.ndarray, size: int, capacity: int) -> list[int] | None:
    """What to put beside an item of ``size`` such that no other choice can need fewer bins; None if unknown.

    A set dominates another if each item of it has room for its own share of the other's items: exchanging the two
    never needs another bin.
    """
    left = counts[:capacity - size + 1].copy()
    if size < len(left):
        left[size] -= 1
    there = np.flatnonzero(left)
    if not len(there):
        return []
    room, largest = capacity - size, int(there[-1])
    smallest = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [largest]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two partners fit. For each possible smaller partner, the largest that fits beside it.
    beside = there[np.searchsorted(there, room - there, side="right") - 1]
    fits = (there + there[0] <= room) & (beside >= there) & ((beside > there) | (left[there] > 1))
    # The only one of its size can't stand beside itself; the next smaller one would be the smaller partner then.
    small, large = there[fits], beside[fits]
    if not len(small) or (small + large).max() <= largest:
        return [largest]
    rest = left[:room - largest + 1].copy()
    if largest < len(rest):
        rest[largest] -= 1
    fitting = np.flatnonzero(rest)
    if len(fitting) and fitting[-1] >= small.max():
        return [largest, int(fitting[-1])]
    return None


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, Pattern]]:
    """Largest items first, each into the fullest bin that has room for it; equal bins are filled together."""
    open_bins: dict[int, list[tuple[int, Pattern]]] = {}
    rooms: list[int] = []

    def add(room: int, bins: int, pattern: Pattern) -> None:
        if bins:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append((bins, pattern))

    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, bins, pattern = capacity, left, ()
            else:
                room = rooms[at]
                bins, pattern = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            # A bin that still has room after an item is now the fullest, so it takes as many as fit.
            each = min(room // size, left)
            filled = min(bins, left // each)
            add(room - each * size, filled, (*pattern, (size, each)))
            add(room, bins - filled, pattern) if pattern else None
            left -= filled * each
    return [group for groups in open_bins.values() for group in groups]
