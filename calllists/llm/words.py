"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes that are not ASCII white space, so a word never splits
a multi-byte character. Texts are taken in blocks of a few megabytes, which
bounds the memory of a task whatever the batch size; a text is never cut.

Word hashes come from one running polynomial sum over the block: the hash of a
stretch of bytes is the difference of the sum at its ends, moved to the
origin. They are 64 bits wide, mixed, and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Block:
    """Some whole texts: their bytes, and where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, byte after the last, words before each text and in all)."""
        n = len(self.data)
        solid = np.zeros(n + 2, bool)
        solid[1:-1] = ~SPACE[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes."""
        n = len(self.data)
        size = 1 << max(20, int(n).bit_length())
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * _powers(_BASE, size)[:n], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, size)[starts])


def blocks(texts: pa.Array, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, in blocks of at most ``limit`` bytes or one text. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        yield Block(LOWER[part] if lower else part, bounds[first : last + 1] - bounds[first])
        first = last


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and whether each lies within one text.

    ``counts`` are the words before each text and in all.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    whole = np.ones(n, bool)
    for k in range(1, size):
        inner = counts[1:-1] - k
        whole[inner[(inner >= 0) & (inner < n)]] = False
    return mix(total), whole
