"""Vectorised hashes of words and of windows over them.

All arithmetic is modulo 2**64 on numpy arrays.  Two independent hashes together
make 128 bits, so that unequal windows sharing both do not occur in practice.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = [mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(m)) for m in _MULTIPLIERS]


class _Powers:
    """Powers of an odd number and of its inverse, computed as far as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(
                np.full(size, b, np.uint64))]) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(m) for m in _MULTIPLIERS]


def window_hashes(values: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash per window of ``size`` consecutive 64-bit values; empty if too few."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _POWERS[which].reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * down[:n])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of UTF-8 bytes: runs without ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACES[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                which: int = 0) -> np.ndarray:
    """A 64-bit hash per word."""
    up, down = _POWERS[which].reach(len(data) + 1)
    values = _BYTES[which][data]
    values *= up[:-1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
