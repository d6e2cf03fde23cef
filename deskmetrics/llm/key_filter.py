"""A filter of fixed size for 64-bit keys, small enough to send to every task.

It lets all keys of a set pass and few others, whatever the set's size, so rows can be
thinned out before an exact join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24
"""The filter has 2**BITS bits (2 MB)."""


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter of the first column of ``keys``, 64-bit hashes. At most 2**(BITS - 6) numbers reach the driver."""
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - BITS)
    words = keys.select(F.shiftright(slot, 6).cast("int").alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
    found = words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys can be in the set."""
    slot = keys >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
