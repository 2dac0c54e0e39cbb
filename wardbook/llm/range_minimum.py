"""Sparse table for range minimum queries in two lookups (Bender and Farach-Colton, 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Sparse table whose row ``k`` stores the minimum of ``2**k`` values starting at each index.

    All query methods are vectorized: they take arrays and return one result per query.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._size = len(values)
        self._rows = np.tile(values, (max(self._size.bit_length(), 1), 1))
        for k in range(1, len(self._rows)):
            half, prev_row = 1 << (k - 1), self._rows[k - 1]
            self._rows[k, :-half] = np.minimum(prev_row[:-half], prev_row[half:])

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum over each inclusive range ``[left, right]``."""
        k = np.frexp(right - left + 1)[1] - 1
        return np.minimum(self._rows[k, left], self._rows[k, right + 1 - (1 << k)])

    def run_up_to(self, right: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Count consecutive values >= ``threshold`` ending at ``right``, using binary search."""
        length = np.zeros_like(right)
        for k in reversed(range(len(self._rows))):
            start = right + 1 - length - (1 << k)
            length += (
                (start >= 0) & (self._rows[k].take(start, mode="clip") >= threshold)
            ) << k
        return length

    def run_from(self, left: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Count consecutive values >= ``threshold`` starting at ``left``, using binary search."""
        length = np.zeros_like(left)
        for k in reversed(range(len(self._rows))):
            start = left + length
            in_bounds = start + (1 << k) <= self._size
            length += (
                in_bounds & (self._rows[k].take(start, mode="clip") >= threshold)
            ) << k
        return length
