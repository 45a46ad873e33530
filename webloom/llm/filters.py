"""Sets of 64-bit hashes as filters of fixed size, small enough for every task.

A filter never misses a hash that it holds; the more it holds, the more often it
also reports one that it does not.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps come in buckets of so many bits.
BUCKET = 2**15


def make_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``2 ** bits`` bits that holds all values of the column ``hash``."""
    place = F.shiftrightunsigned("hash", 64 - bits) + 1
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    kept = np.zeros((2**bits // BUCKET, BUCKET // 8), np.uint8)
    for bucket, held in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        kept[bucket - 1] = np.frombuffer(held, np.uint8)
    return kept.reshape(-1)


def within(kept: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``kept`` holds each hash."""
    place = hashes >> np.uint64(64 - (8 * len(kept)).bit_length() + 1)
    return (kept[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
