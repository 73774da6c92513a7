"""Sparse tables of numbers as quadtrees, compared row by row without visiting their empty parts.

A table is cut into four quadrants again and again; only quadrants that hold any value are kept. Two tables over the same
columns are walked together from the whole down to single values. Where both have an empty quadrant, each pair of rows
differs by the same amount in every column of it, so only the number of columns is noted.
"""

from __future__ import annotations

import numpy as np

# Pairs of quadrants looked at together.
MOST_TOGETHER = 1 << 20


class CountTree:
    """A table with ``values`` at ``rows`` and ``columns``, each place at most once; elsewhere a row has its ``usual``.

    ``side`` is at least the number of rows and of columns. Trees can be compared if it is the same.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, usual: np.ndarray, width: int,
                 side: int):
        self.usual, self.width, self.depth = usual, width, max(side - 1, 1).bit_length()
        leaves = (rows.astype(np.int64) << 32) | columns
        order = np.argsort(leaves)
        self.values = np.append(values[order], 0)
        # Filled quadrants of each level, from the whole table to single values.
        self.levels = [leaves[order]]
        for up in range(1, self.depth + 1):
            self.levels.insert(0, np.unique(((rows.astype(np.int64) >> up) << 32) | (columns >> up)))

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each quadrant of a level holds a value, and its number among those that do."""
        filled, wanted = self.levels[level], (rows << 32) | columns
        at = np.searchsorted(filled, wanted)
        if not len(filled):
            return np.zeros(len(wanted), bool), at
        return filled[np.minimum(at, len(filled) - 1)] == wanted, at

    def prices(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Single values, or the usual one of the row."""
        found, at = self.find(self.depth, rows, columns)
        return np.where(found, self.values[np.where(found, at, -1)], self.usual[rows])


def row_distances(left: CountTree, right: CountTree) -> np.ndarray:
    """Sum of absolute differences over all columns, for each row of ``left`` with each row of ``right``.

    Both trees must have the same width and side.
    """
    shape = len(left.usual), len(right.usual)
    distances, empty_columns = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    start = np.zeros(1, np.int64)
    waiting = [(0, start, start, start)]
    while waiting:
        level, a, b, columns = waiting.pop()
        if len(a) > MOST_TOGETHER:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half], columns[:half]), (level, a[half:], b[half:], columns[half:])]
            continue
        size = left.depth - level
        filled = left.find(level, a, columns)[0] | right.find(level, b, columns)[0]
        if not filled.all():
            # Empty on both sides: noted once for the pair of quadrants, then for each pair of their rows.
            spans = np.minimum((columns + 1) << size, left.width) - (columns << size)
            noted = np.zeros((((shape[0] - 1) >> size) + 1, ((shape[1] - 1) >> size) + 1), np.int64)
            np.add.at(noted, (a[~filled], b[~filled]), spans[~filled])
            empty_columns += noted[np.arange(shape[0])[:, None] >> size, np.arange(shape[1]) >> size]
            a, b, columns = a[filled], b[filled], columns[filled]
        if not size:
            np.add.at(distances, (a, b), np.abs(left.prices(a, columns) - right.prices(b, columns)))
        elif len(a):
            a, b, columns = (np.concatenate([2 * x + (part >> bit & 1) for part in range(8)])
                             for bit, x in enumerate((a, b, columns)))
            inside = ((a << (size - 1)) < shape[0]) & ((b << (size - 1)) < shape[1]) & (
                (columns << (size - 1)) < left.width)
            waiting.append((level + 1, a[inside], b[inside], columns[inside]))
    return distances + empty_columns * np.abs(left.usual[:, None] - right.usual)
