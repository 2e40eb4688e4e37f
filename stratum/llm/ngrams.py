"""Hashed byte n-grams of lower-cased texts, and bounded samples to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ngram_slots(text: bytes, size: int, bits: int) -> np.ndarray:
    """One slot below ``2**bits`` for each ``size`` successive bytes (up to 8), padded by spaces."""
    values = np.frombuffer(b" " + text.lower() + b" " * size, np.uint8)
    packed = np.zeros(len(values) - size, np.uint64)
    for i in range(size):
        packed = (packed << np.uint64(8)) | values[i: len(values) - size + i]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of a column's text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0))


def sample_rows(df: DataFrame, key: str, rows: int, among: DataFrame | None = None) -> DataFrame:
    """At most ``rows`` whole rows, spread over ``df`` by a hash of ``key``; reruns agree.

    Picks keys first, so that only the picked rows' other columns are moved. ``among``
    holds the keys to pick from, if not all of them; each must be in ``df``.
    """
    keys = (df if among is None else among).select(F.col(key).alias("_key")).distinct().orderBy(F.xxhash64("_key"), "_key").limit(rows)
    return df.join(F.broadcast(keys), df[key].eqNullSafe(F.col("_key"))).drop("_key").limit(rows)
