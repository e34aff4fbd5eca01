"""A sorted list of integers in compact memory-mapped arrays, searchable in bulk.

Elias-Fano coding splits every number. The low bits are stored as they are; the
high bits become a bit string in which each number sets one bit and each
possible high part ends with a zero. The zeros therefore act as pointers to
where each high part's numbers begin and end.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


def write(folder: str, parts: Iterable[np.ndarray], count: int, universe: int) -> None:
    """Store ``count`` ascending integers below ``universe``, arriving as ascending parts."""
    low_bits = max(0, (universe // max(count, 1)).bit_length() - 1)
    kind = next(t for t, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if low_bits <= bits)
    low = np.lib.format.open_memmap(f"{folder}/low.npy", "w+", kind, (max(count, 1),))
    words = (count + (universe >> low_bits) + 64) // 64 + 1
    high = np.lib.format.open_memmap(f"{folder}/high.npy", "w+", np.uint64, (words,))
    done = 0
    for part in parts:
        low[done : done + len(part)] = part & ((1 << low_bits) - 1)
        at = (part >> low_bits) + np.arange(done, done + len(part))
        word, first = np.unique(at >> 6, return_index=True)
        if len(word):
            high[word] |= np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first)
        done += len(part)
    zeros = 64 - np.bitwise_count(high).astype(np.int64)
    np.save(f"{folder}/zeros.npy", np.concatenate([[0], np.cumsum(zeros)[:-1]]))
    np.save(f"{folder}/meta.npy", np.array([count, low_bits]))


class SortedInts:
    """The stored integers; arrays stay on disk and are mapped into memory."""

    def __init__(self, folder: str) -> None:
        self.low, self.high, self.zeros = (np.load(os.path.join(folder, f"{n}.npy"), mmap_mode="r") for n in ("low", "high", "zeros"))
        self.count, self.low_bits = np.load(os.path.join(folder, "meta.npy")).tolist()

    def _up_to(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have at most this high part: the place of its closing zero, less the zeros before."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        left = high - self.zeros[word]
        bits = ~self.high[word]
        place = np.zeros(len(high), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = left >= inside
            place += step * beyond
            left -= inside * beyond
            bits = np.where(beyond, bits >> np.uint64(step), bits)
        return word * 64 + place - high

    def lower_bound(self, values: np.ndarray) -> np.ndarray:
        """Number of stored integers below each value."""
        if not self.count:
            return np.zeros(len(values), np.int64)
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        end = self._up_to(high)
        start = np.where(high > 0, self._up_to(np.maximum(high - 1, 0)), 0)
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) >> 1
            below = self.low[middle].astype(np.int64) < low[active]
            start[active[below]] = middle[below] + 1
            end[active[~below]] = middle[~below]
            active = active[start[active] < end[active]]
        return start

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, -1 where it isn't stored. Values must lie below the universe; negative ones are absent."""
        found = np.full(len(values), -1, np.int64)
        known = np.flatnonzero(values >= 0)
        if not self.count or not len(known):
            return found
        asked = values[known]
        at = self.lower_bound(asked)
        # The high part of position p is the place of its set bit less p; comparing counts avoids looking it up.
        safe = np.minimum(at, self.count - 1)
        same = (self.low[safe].astype(np.int64) == (asked & ((1 << self.low_bits) - 1))) & (at < self._up_to(asked >> self.low_bits))
        found[known[same]] = at[same]
        return found
