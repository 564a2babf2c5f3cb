"""Word positions, hashes and n-grams of many texts at once, on Arrow string buffers.

A word is a maximal run of bytes other than space and the controls 9 to 13, so
no character is ever split.  Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows, at most ``max_bytes`` unless one row is longer.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    off = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(off, off[row] + max_bytes, "right")) - 1)
        yield row, data[off[row]: off[stop]], off[row: stop + 1] - off[row]
        row = stop


def run_starts(keep: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Where maximal runs of kept bytes begin; no run crosses from one text into the next."""
    start = keep.copy()
    start[1:] &= ~keep[:-1]
    firsts = off[off < len(keep)]
    start[firsts] = keep[firsts]
    return np.flatnonzero(start)


def hash_runs(buf: np.ndarray, keep: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the kept bytes of each run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    begin = starts[0]
    lengths = np.diff(starts, append=len(buf))
    place = np.arange(len(buf) - begin) - np.repeat(starts - begin, lengths)
    values = (buf[begin:].astype(np.uint64) + np.uint64(1)) * keep[begin:]
    values *= _powers_to(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - begin))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds (0 for an empty range)."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_hashes(buf: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the bounds of each text's words among them."""
    keep = ~SPACE[buf]
    starts = run_starts(keep, off)
    return hash_runs(buf, keep, starts), np.searchsorted(starts, off)


def ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words inside one text, and the index of each one's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(np.arange(len(words)) + n <= ends)
    out = words[at]
    for k in range(1, n):
        out = out * _MULTIPLIER + words[at + k]
    return mix(out), at
