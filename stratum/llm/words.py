"""Hashes of words and of runs of words, computed per text inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def text_bytes(text: str | Column = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is NULL: ``bytes.split()`` then
    cuts exactly at ASCII white space and ``bytes.lower()`` changes only A-Z."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def word_count(text: str | Column = "text") -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words, in order; none if there are fewer."""
    global _powers, _inverses
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    if len(_powers) < len(hashes):
        n = 2 * len(hashes)
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(_BASE, -1, 2**64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers[: len(hashes)])]
    return mix((sums[size:] - sums[:-size]) * _inverses[: len(hashes) - size + 1])


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` consecutive hashes, the position of the smallest.

    Equal stretches of text select the same positions, wherever they stand.
    """
    if len(hashes) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return views.argmin(axis=1) + np.arange(len(views))


def intervals(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
