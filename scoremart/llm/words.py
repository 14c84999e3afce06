"""Words of texts as 64-bit hashes, computed for whole Arrow columns at once.

A word is a longest run of bytes outside the six ASCII white-space characters.
Hashing works on the column's bytes in slices of bounded size, so neither many
rows nor one very long text needs more than a few megabytes of scratch space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's start, with one end offset more; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Hashes words by a polynomial over their bytes, taken as differences of prefix sums."""

    def __init__(self, fold_case: bool = False):
        table = np.arange(256, dtype=np.uint64)
        if fold_case:
            table[65:91] += np.uint64(32)
        self.codes = mix(table + np.uint64(_ODD))
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self._grow(SLICE_BYTES)

    def _grow(self, n: int) -> None:
        self.up = np.full(n + 1, _ODD, np.uint64)
        self.down = np.full(n + 1, pow(_ODD, -1, 1 << 64), np.uint64)
        self.up[0] = self.down[0] = 1
        np.cumprod(self.up, out=self.up)
        np.cumprod(self.down, out=self.down)

    def _slice(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the words in ``data``; no word crosses a position in ``breaks``."""
        n = len(data)
        if n >= len(self.up):
            self._grow(n)
        gap = self.space[data]
        before, after = np.ones(n, bool), np.ones(n, bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        before[breaks[breaks < n]] = True
        after[breaks[breaks > 0] - 1] = True
        starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in order, and where each text's words start, with one end offset more."""
        data, offsets = text_bytes(column)
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = self._cut(data, offsets, at)
            inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at
            found, where = self._slice(data[at:end], inside)
            hashes.append(found)
            starts.append(where + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int) -> int:
        """Where to end the slice that starts at ``at``: between two texts or two words."""
        end = at + SLICE_BYTES
        if end >= len(data):
            return len(data)
        text = int(offsets[np.searchsorted(offsets, end, "right") - 1])
        if text > at:
            return text
        gaps = np.flatnonzero(self.space[data[at:end]])
        if len(gaps) and gaps[-1]:
            return at + int(gaps[-1])
        while end < len(data) and not self.space[data[end]]:
            end += 1
        stop = int(offsets[np.searchsorted(offsets, at, "right")])
        return min(end, stop) if stop > at else end


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words; a shorter text has one shingle of all its words."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_ODD) + hashes[k:len(hashes) - width + 1 + k]
    return mix(out)


def slices(column: pa.Array, most_bytes: int = 4 << 20) -> list[pa.Array]:
    """``column`` cut between texts into parts of about ``most_bytes``, to bound scratch space."""
    _, offsets = text_bytes(column)
    out, at = [], 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        out.append(column.slice(at, min(end, len(column)) - at))
        at = end
    return out
