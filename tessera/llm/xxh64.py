"""XXH64 of many short spans of one byte buffer at once."""

from __future__ import annotations

import numpy as np

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _lane(acc, value: np.ndarray) -> np.ndarray:
    return _rotl(acc + value * P2, 31) * P1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """Hash ``data[start:start + length]`` for each span.

    All spans advance together: a step is applied to those that still have
    enough bytes for it, so the number of NumPy calls follows the longest span.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    four = np.ndarray((len(data) + 1,), "<u4", padded, strides=(1,))
    start = lambda p: np.uint64((seed + p) % 2**64)
    out = np.full(len(starts), start(int(P5)), np.uint64)
    at = starts.astype(np.int64)
    left = lengths.astype(np.int64)

    long = np.flatnonzero(left >= 32)
    if len(long):
        lanes = [np.full(len(long), start(p)) for p in (int(P1) + int(P2), int(P2), 0, -int(P1))]
        live = np.arange(len(long))
        while len(live):
            rows = long[live]
            for j in range(4):
                lanes[j][live] = _lane(lanes[j][live], eight[at[rows] + 8 * j])
            at[rows] += 32
            left[rows] -= 32
            live = live[left[rows] >= 32]
        h = _rotl(lanes[0], 1) + _rotl(lanes[1], 7) + _rotl(lanes[2], 12) + _rotl(lanes[3], 18)
        for lane in lanes:
            h = (h ^ _lane(np.uint64(0), lane)) * P1 + P4
        out[long] = h

    out += lengths.astype(np.uint64)
    for _ in range(3):
        rows = np.flatnonzero(left >= 8)
        if not len(rows):
            break
        h = out[rows] ^ _lane(np.uint64(0), eight[at[rows]])
        out[rows] = _rotl(h, 27) * P1 + P4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    h = out[rows] ^ (four[at[rows]].astype(np.uint64) * P1)
    out[rows] = _rotl(h, 23) * P2 + P3
    at[rows] += 4
    left[rows] -= 4
    for _ in range(3):
        rows = np.flatnonzero(left > 0)
        h = out[rows] ^ (padded[at[rows]].astype(np.uint64) * P5)
        out[rows] = _rotl(h, 11) * P1
        at[rows] += 1
        left[rows] -= 1

    out ^= out >> np.uint64(33)
    out *= P2
    out ^= out >> np.uint64(29)
    out *= P3
    out ^= out >> np.uint64(32)
    return out
