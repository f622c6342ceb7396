"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All work is vectorized over the bytes of a
slice of rows, so a task needs no Python object per word.  Equal words always
get equal hashes; different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE_BYTES = 4_000_000
PIECE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
WINDOW_BASE = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """Words of consecutive rows; row ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        used = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, used + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span of a piece, from running sums over its bytes."""
    up, down = _powers(1 << max(18, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array, lower: bool = False, hashed: bool = True, breaks: np.ndarray = SPACE) -> Words:
    """Words of every text; null counts as empty.  ``lower`` folds A-Z first; without ``hashed`` all hashes are 0.

    ``breaks`` marks the bytes that part words; the newline must be one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()),
                                        pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    space = breaks[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while hashed and at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, side="right")))
        low, high = starts[at], ends[to - 1]
        hashes[at:to] = _hash_spans(data[low:high], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of every ``n`` consecutive values, by doubling."""
    part, size, out, done = values, 1, None, 0
    while True:
        if n & 1:
            if out is None:
                out, done = part, size
            else:
                keep = max(0, len(values) - done - size + 1)
                out = out[:keep] * np.uint64(pow(WINDOW_BASE, size, 1 << 64)) + part[done:done + keep]
                done += size
        n >>= 1
        if not n:
            return mix(out)
        keep = max(0, len(values) - 2 * size + 1)
        part = part[:keep] * np.uint64(pow(WINDOW_BASE, size, 1 << 64)) + part[size:size + keep]
        size *= 2


def window_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Positions whose next ``n`` words lie in one row."""
    counts = np.diff(offsets)
    ends = np.repeat(offsets[1:], counts)
    return np.flatnonzero(np.arange(len(ends)) + n <= ends)
