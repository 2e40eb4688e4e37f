"""A bit set of fixed size that tells which 64-bit keys a table may hold.

It is never wrong about a key that the table has, so it can drop rows ahead of an
exact step without losing any. Its size is set by ``BITS`` alone: more keys only
let more rows through to the exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  # 16 MB
_BLOCK = 1 << 15  # bits in each value of Spark's bitmap functions


def build(keys: DataFrame) -> Broadcast:
    """Share the bit set of the first column, a long, with all tasks."""
    spot = F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1
    blocks = keys.groupBy(F.bitmap_bucket_number(spot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    held = np.zeros(BITS // 8, np.uint8)
    for block, bits in blocks.collect():  # BITS / _BLOCK rows at most
        at = (block - 1) * _BLOCK // 8
        held[at: at + len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(held)


def may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spot = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (held[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
