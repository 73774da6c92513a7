"""Exact nearest entries of a small codebook by intersecting bit masks.

For each component the entries are sorted, and a mask of the first one, two, three and so on is kept. The entries within a
radius of a point in one component are then the difference of two masks. Those within it in all components are what the
masks of the components have in common; only for them are distances computed.
"""

from __future__ import annotations

import numpy as np

# Share of the entries whose nearest other entry lies within the first radius.
FIRST_SHARE = 0.75


class EntrySearch:
    """Search among up to 64 entries of whole numbers, given as rows."""

    def __init__(self, entries: np.ndarray):
        count, width = entries.shape
        if count > 64:
            raise ValueError(f"a mask holds 64 entries, not {count}")
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.masks = np.vstack([np.zeros((1, width), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        apart = ((entries[:, None] - entries) ** 2).sum(-1).astype(np.float64)
        np.fill_diagonal(apart, np.inf)
        usual = np.sqrt(np.quantile(apart.min(1), FIRST_SHARE)) if count > 1 else 1
        self.first_radius = max(1, int(usual))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point the mask of entries that differ by at most its radius in every component."""
        found = np.full(len(points), ~np.uint64(0))
        for i in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, i], points[:, i] - radius, side="left")
            high = np.searchsorted(self.sorted[:, i], points[:, i] + radius, side="right")
            found &= self.masks[high, i] ^ self.masks[low, i]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to each point, the least of equals, and its squared distance.

        A found entry is the nearest if it lies within the radius itself, since no entry outside the masks can be as near.
        Otherwise its distance becomes the radius. Points without any entry look twice as far.
        """
        index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        open_points, radius = np.arange(len(points)), np.full(len(points), self.first_radius)
        while len(open_points):
            masks = self.within(points[open_points], radius)
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            place, entry = np.nonzero(bits)
            apart = ((points[open_points[place]] - self.entries[entry]) ** 2).sum(1)
            starts = np.flatnonzero(np.diff(place, prepend=-1))
            hit = place[starts]
            radius *= 2
            if len(hit):
                least = np.minimum.reduceat(apart, starts)
                # Entries are in order within a point, so the first of equals has the least index.
                equal = np.flatnonzero(apart == np.repeat(least, np.diff(starts, append=len(place))))
                first = equal[np.flatnonzero(np.diff(place[equal], prepend=-1))]
                index[open_points[hit]], distance[open_points[hit]] = entry[first], least
                done = np.zeros(len(open_points), bool)
                done[hit] = least <= (radius[hit] // 2) ** 2
                radius[hit] = np.ceil(np.sqrt(least)).astype(np.int64) + 1
                open_points, radius = open_points[~done], radius[~done]
        return index, distance
