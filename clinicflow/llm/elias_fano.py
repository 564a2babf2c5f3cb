"""Ascending numbers in little memory, searched many at a time.

Elias-Fano coding keeps the low bits of every number side by side and marks the
high ones in a bit vector with one bit for each number and one for each step
of the high part.  All arrays live in a memory-mapped file.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

MOST_LOW_BITS = 56  # a number's low bits and the bits before them in its first byte fit in 64


class MappedFile:
    """Arrays written one after another to an unnamed file and read through the page cache."""

    def __init__(self):
        self._file = tempfile.TemporaryFile()

    def keep(self, values: np.ndarray) -> np.ndarray:
        if not values.size:
            return values
        start = -(-self._file.seek(0, 2) // mmap.ALLOCATIONGRANULARITY) * mmap.ALLOCATIONGRANULARITY
        self._file.seek(start)
        values.tofile(self._file)
        self._file.flush()
        return np.memmap(self._file, values.dtype, "r", start, values.shape)


def _nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the ``n``-th set bit (from 0) of every 64-bit word, by halving."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
        up = n >= below
        n = n - below * up
        words = words >> (up * width).astype(np.uint64)
        place += up * width
    return place


class Ascending:
    """An ascending sequence of whole numbers from 0 to 2^63 - 1."""

    def __init__(self, values: np.ndarray, file: MappedFile):
        self.size = n = len(values)
        top = int(values[-1]) if n else 0
        self.low_bits = low = min(MOST_LOW_BITS, max(0, (top // max(n, 1)).bit_length() - 1))
        self.steps = top >> low
        packed = []
        for i in range(0, n, 1 << 16):  # a multiple of 8 numbers fills whole bytes
            part = np.ascontiguousarray(values[i: i + (1 << 16)]).astype(">u8").view(np.uint8).reshape(-1, 8)
            packed.append(np.packbits(np.unpackbits(part, axis=1)[:, 64 - low:]))
        self._low = file.keep(np.concatenate([*packed, np.zeros(8, np.uint8)]))
        marks = np.zeros(-(-(n + self.steps + 1) // 64) * 64, np.uint8)
        marks[(values >> low) + np.arange(n)] = 1
        words = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self._marks, self._ones = file.keep(words), file.keep(ones)
        self._zeros = file.keep(64 * np.arange(len(ones)) - ones)

    def _lows(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.int64)
        bit = i * self.low_bits
        eight = np.ndarray(len(self._low) - 7, ">u8", self._low, strides=(1,))[bit >> 3].astype(np.uint64)
        moved = eight >> (64 - self.low_bits - (bit & 7)).astype(np.uint64)
        return (moved & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._ones, i, "right") - 1
        place = 64 * word + _nth_bit(self._marks[word], i - self._ones[word])
        return (place - i << self.low_bits) + self._lows(i)

    def _begins(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``high``."""
        step = np.maximum(high - 1, 0)
        word = np.searchsorted(self._zeros, step, "right") - 1
        return np.where(high > 0, 64 * word + _nth_bit(~self._marks[word], step - self._zeros[word]) - step, 0)

    def successor(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value the place of the first number from it on between ``first`` and ``end``, and whether it is equal."""
        high = values >> self.low_bits
        inside = (high <= self.steps) & (first < end)
        at = np.where(inside, high, 0)
        low = values & ((1 << self.low_bits) - 1)
        left, right = np.maximum(self._begins(at), first), np.minimum(self._begins(at + 1), end)
        limit = right.copy()
        left = np.where(inside, left, end)
        open_ = np.flatnonzero(inside & (left < right))
        while len(open_):
            middle = (left[open_] + right[open_]) // 2
            below = self._lows(middle) < low[open_]
            left[open_[below]] = middle[below] + 1
            right[open_[~below]] = middle[~below]
            open_ = open_[left[open_] < right[open_]]
        equal = inside & (left < limit)
        equal[equal] = self._lows(left[equal]) == low[equal]
        return left, equal
