"""Hashes of words and of runs of consecutive values, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive values; none if there are fewer values.

    Runs of twice the length are made of two neighbours, so the work grows with
    the logarithm of the length.
    """
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered, block, size = np.zeros(n, np.uint64), 0, values, 1
    while length:
        if length & 1:
            out = out * np.uint64(pow(BASE, size, MASK + 1)) + block[covered : covered + n]
            covered += size
        length >>= 1
        if length:
            block = block[:-size] * np.uint64(pow(BASE, size, MASK + 1)) + block[size:]
            size *= 2
    return mixed(out)


def lowest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each ``window`` consecutive values."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
