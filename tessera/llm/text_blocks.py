"""Words of many texts at once, as offsets into one byte buffer.

An Arrow string column keeps its texts in one UTF-8 buffer.  The helpers here
find word boundaries and hash words on that buffer with NumPy, so that a
million words cost a few array operations instead of a million Python calls.
Texts are handled in blocks of bounded size; a text longer than a block is a
block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

# Arrow's own allocator keeps what it has freed.  Python workers outlive their stage, so memory must go back.
pa.set_memory_pool(pa.system_memory_pool())

_BYTES = np.arange(256)
# A-Z become a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Word bytes after lower-casing: digits, letters and every byte of a non-ASCII character.
ALNUM = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
# Word bytes of a split on blanks: all but space and the controls from tab to carriage return.
NOT_BLANK = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for runs of whole texts of about ``size`` bytes; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def as_array(rows: Iterable, kind: pa.DataType) -> pa.Array:
    """An Arrow array of Python values, converted a few rows at a time so that few are held as objects."""
    parts = [pa.array(part, kind) for part in batched(rows, 200)]
    return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 1, np.bool_)
    inside[:-1] = kind[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    opens[edges] = inside[edges]  # a word never runs from one text into the next
    starts = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, np.bool_)
    closes[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0]
    closes[edges] = inside[edges - 1]
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**1 .. base**n modulo 2**64."""
    return np.cumprod(np.full(n, base, np.uint64))


class PowerTable:
    """Powers of an odd base and of its inverse, grown as longer blocks come."""

    def __init__(self, base: int = _BASE):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = powers(n, self._base), powers(n, self._inverse)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> _SHIFT)
    h = h * _MIX
    h ^= h >> _SHIFT
    h *= _MIX
    h ^= h >> _SHIFT
    return h


def prefix_hash(data: np.ndarray, table: PowerTable) -> np.ndarray:
    """Running polynomial hash of the bytes, one entry more than there are bytes."""
    table.reach(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * table.up[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PowerTable) -> np.ndarray:
    """64-bit hash of each span of bytes, the same wherever the span stands."""
    return mixed((prefix[ends] - prefix[starts]) * table.down[starts])


def gram_hash(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_BASE)
        out += words[j:j + n]
    return mixed(out)


def window_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value in every window of ``width`` values; the first one on a tie.

    Values are compared by their upper 32 bits, so the choice depends on the
    window's own content alone.  Minima of blocks of ``width`` values, taken
    from the left and from the right, give every window's minimum in two
    look-ups.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    if width == 1:
        return np.arange(n)
    low = np.uint64(2**32 - 1)
    keys = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    keys[:len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    rows = keys.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(right[:n], left[width - 1:width - 1 + n]) & low).astype(np.int64)
