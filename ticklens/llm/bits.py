"""Bit arrays over tables of positions: built in parallel, brought to the driver once, never above a set size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_array(positions: DataFrame, bits: int) -> np.ndarray:
    """An array of bytes with the bits at all values of ``position`` set, which must be below ``bits``.

    Positions are joined into words of 64 bits where they are and then across
    tasks, so the driver gets each word once.
    """
    word = F.shiftright("position", 6).alias("word")
    bit = F.expr("shiftleft(1L, cast(position & 63 AS int))")
    words = positions.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(-(-bits // 64), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint8)


def is_set(array: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the bit at each position is set."""
    return (array[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
