"""Suffix sorting by induction with queues on disk.

The order of the leftmost S-type suffixes (those that begin a rise after a fall)
induces that of all others: scanning suffixes in order, each one places its
predecessor behind those of the same first character.  The queue of pending
suffixes is one queue per character, since a character's suffixes arrive in order;
queues move to disk when they grow.  Every step handles a whole run of suffixes as
an array.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Pending suffixes held in memory by all queues of a pass together.
IN_MEMORY = 1 << 22


class BucketQueues:
    """First-in-first-out queues of positions, one per character."""

    def __init__(self, symbols: int, folder: str, in_memory: int = IN_MEMORY):
        self._parts: list[list] = [[] for _ in range(symbols)]
        self._folder, self._limit, self._held, self._files = folder, in_memory, 0, 0

    def put(self, symbol: int, positions: np.ndarray) -> None:
        if self._held + len(positions) > self._limit:
            self._files += 1
            path = os.path.join(self._folder, f"queue-{id(self)}-{self._files}.npy")
            np.save(path, positions)
            self._parts[symbol].append(path)
        else:
            self._held += len(positions)
            self._parts[symbol].append(positions)

    def take(self, symbol: int) -> np.ndarray | None:
        """Everything that waits under a character, in order of arrival."""
        parts, self._parts[symbol] = self._parts[symbol], []
        if not parts:
            return None
        arrays = []
        for part in parts:
            if isinstance(part, str):
                arrays.append(np.load(part))
                os.remove(part)
            else:
                self._held -= len(part)
                arrays.append(part)
        return np.concatenate(arrays)


def _place_predecessors(text, rising, queues: BucketQueues, suffixes, want_rising: bool) -> None:
    before = suffixes[suffixes > 0] - 1
    before = before[rising[before] == want_rising]
    if not len(before):
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    cuts = np.flatnonzero(np.diff(first)) + 1
    for part in np.split(before, cuts):
        queues.put(int(text[part[0]]), part)


def _induce(text, rising, seeds: np.ndarray, symbols: int, folder: str, in_memory: int) -> np.ndarray:
    """All suffixes in order, from the ordered seeds."""
    bounds = np.searchsorted(text[seeds], np.arange(symbols + 1))
    queues = BucketQueues(symbols, folder, in_memory)
    falling: list[np.ndarray] = []
    for c in range(symbols):
        done = []
        while (ready := queues.take(c)) is not None:
            done.append(ready)
            _place_predecessors(text, rising, queues, ready, False)
        falling.append(np.concatenate(done) if done else seeds[:0])
        _place_predecessors(text, rising, queues, seeds[bounds[c]:bounds[c + 1]], False)
    order: list[np.ndarray] = []
    for c in range(symbols - 1, -1, -1):
        done = []
        while (ready := queues.take(c)) is not None:
            done.append(ready)
            _place_predecessors(text, rising, queues, ready, True)
        if c == 0:
            done.append(np.array([len(text) - 1], seeds.dtype))  # the end has no successor
        order += [*done, falling[c][::-1]]
        _place_predecessors(text, rising, queues, falling[c][::-1], True)
    return np.concatenate(order)[::-1]


def suffix_order(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> np.ndarray:
    """Positions of a text ordered by the ``depth`` symbols that follow, at least.

    ``text`` holds small non-negative integers.  Zeros separate its parts: it ends
    with one, and no two stand side by side.
    """
    n, symbols = len(text), int(text.max()) + 1
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run = np.repeat(np.arange(len(changes)), np.diff(changes, prepend=-1))
    up = np.append(text[changes[:-1]] < text[changes[:-1] + 1], True)
    rising = up[run]
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(seeds):
        seeds = np.array([n - 1])
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        # Seeds by their first symbol induce the order of the stretches between seeds.
        rough = seeds[np.argsort(text[seeds], kind="stable")]
        order = _induce(text, rising, rough, symbols, folder, in_memory)
        ranks = _stretch_ranks(text, seeds, order)
        # Each round doubles the number of stretches that a rank covers.
        span = 1
        while 2 * span <= 2 * depth and ranks.max() + 1 < len(ranks):
            following = np.append(ranks[span:], np.zeros(min(span, len(ranks)), ranks.dtype) - 1)
            keys = ranks * (len(ranks) + 1) + following[:len(ranks)] + 1
            ranks = np.unique(keys, return_inverse=True)[1]
            span *= 2
        return _induce(text, rising, seeds[np.argsort(ranks, kind="stable")], symbols, folder,
                       in_memory)


def _stretch_ranks(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of each seed's stretch up to and with the next seed; equal ones share it."""
    where = np.full(len(text), -1, np.int64)
    where[seeds] = np.arange(len(seeds))
    ordered = where[order]
    ordered = ordered[ordered >= 0]
    ends = np.append(seeds[1:] + 1, len(text))
    lengths = ends - seeds
    a, b = ordered[:-1], ordered[1:]
    same = lengths[a] == lengths[b]
    # Compare neighbours symbol by symbol; those that differ or end drop out.
    left = np.flatnonzero(same)
    offset = 0
    while len(left):
        differ = text[seeds[a[left]] + offset] != text[seeds[b[left]] + offset]
        same[left[differ]] = False
        offset += 1
        left = left[~differ & (lengths[a[left]] > offset)]
    ranks = np.empty(len(seeds), np.int64)
    ranks[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return ranks
