"""Fixed-size bitmaps over hashed keys: a filter that fits any task, however many keys there are.

A bitmap has no false negatives. With very many keys it fills up and lets more rows pass,
so whoever filters with one must still join on the keys themselves afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^25 bits take 4 MB.
BITS = 25


def build(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of all values of a bigint column, by their lowest ``bits`` bits."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()  # at most 2^bits / 32768 rows of 4 KB
    )
    out = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for bucket, part in parts:
        start = (bucket - 1) * 4096
        out[start : start + 4096] = np.frombuffer(part, dtype=np.uint8)[: len(out) - start]
    return out


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the bitmap."""
    slot = keys.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
