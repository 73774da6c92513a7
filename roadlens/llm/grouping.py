"""Spanning links of small graphs inside one task."""

from __future__ import annotations

import numpy as np


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` points the smallest point that it reaches over the links ``left[i] - right[i]``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            return root
