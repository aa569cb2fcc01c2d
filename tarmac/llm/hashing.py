"""Fingerprints of every byte string inside a text, and the smallest in each window of them."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers after which every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block met."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, b, np.uint64)])
                                for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up[:n], cls.down[:n]


class BlockHashes:
    """Fingerprints of any byte string inside a block; equal strings have equal ones."""

    def __init__(self, block: np.ndarray):
        up, self._down = _Powers.to(len(block) + 1)
        self._sums = np.r_[np.uint64(0), np.cumsum(_LETTERS[block] * up[:-1])]

    def between(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return scramble((self._sums[stop] - self._sums[start]) * self._down[start])

    def each(self, length: int) -> np.ndarray:
        """Fingerprints of the strings of ``length`` bytes at every position."""
        return self.between(slice(0, len(self._sums) - length), slice(length, None))


def smallest_in_window(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    full = np.r_[values, np.full(-len(values) % size, ~np.uint64(0))].reshape(-1, size)
    before = np.minimum.accumulate(full, axis=1).ravel()
    after = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - size + 1], before[size - 1:len(values)])
