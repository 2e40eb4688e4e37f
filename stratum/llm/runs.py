"""Periodic runs in texts: stretches in which the same words come round again and again.

Words are appended to a ``SquareCatcher``, many or few at a time. Every completed block of
a power of two of words has a catcher, which waits for a copy of its block between two and
four block lengths further on. Each appended word completes one suffix of every such length,
which is compared with the two catchers that can still claim it. A copy at distance p is
part of a square of period p, two equal halves in a row; the copies of neighbouring blocks
at one distance merge into a run. Hashes only find the places: a run is reported after its
words have been compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import intervals, mix, run_hashes, text_bytes

CHUNK = 1 << 16  # words of a text that are appended at a time


class SquareCatcher:
    """Finds the runs of a growing text that repeat their first words ``repeats`` times or more."""

    def __init__(self, repeats: int = 2) -> None:
        if repeats < 2:
            raise ValueError("a run repeats its first words at least twice")
        self.repeats = repeats
        self.names: defaultdict[bytes, int] = defaultdict()
        self.names.default_factory = self.names.__len__
        self.words = np.empty(0, np.int64)
        self.hashes = np.empty(0, np.uint64)
        self.blocks: list[np.ndarray] = []  # by level: hashes of the completed blocks
        self.chains: list[np.ndarray] = []  # by level: period, start and end of copied blocks that may go on
        self.cover = np.empty(0, np.int64)  # last run found at each word
        self.found: list[tuple[int, int, int]] = []
        self.ends: dict[tuple[int, int], int] = {}  # by start and period

    def append(self, words: Iterable[bytes]) -> None:
        old = len(self.words)
        new = np.fromiter(map(self.names.__getitem__, words), np.int64)
        self.words = np.concatenate([self.words, new])
        self.hashes = np.concatenate([self.hashes, mix(mix(new.view(np.uint64) + np.uint64(1)))])
        self.cover = np.concatenate([self.cover, np.full(len(new), -1)])
        level = 0
        while self.repeats * (2 << level if level else 1) <= len(self.words):  # there is room for a run of this level
            if level == len(self.blocks):
                self.blocks.append(np.empty(0, np.uint64))
                self.chains.append(np.empty((3, 0), np.int64))
                self._advance(level, 0)
            else:
                self._advance(level, max(old - (1 << level) + 1, 0))
            level += 1

    def _advance(self, level: int, first: int) -> None:
        """Compare the stretches of ``2**level`` words from word ``first`` on with their catchers."""
        size = 1 << level
        suffixes = run_hashes(self.hashes[first:], size)
        blocks = self.blocks[level] = np.concatenate([self.blocks[level], suffixes[-first % size::size]])
        found = [self.chains[level]]
        for back in (2, 3) if level else (1, 2, 3):
            start = max(first, back * size)  # the first stretch with a block so far back
            own = (np.arange(start, first + len(suffixes)) >> level) - back
            hits = np.flatnonzero(suffixes[start - first:] == blocks[own])
            if len(hits):
                at = own[hits] << level
                found.append(np.stack([hits + start - at, at, at + size]))
        period, start, end = np.concatenate(found, axis=1)
        if not len(period):
            return
        order = np.lexsort((start, period))
        period, start, end = period[order], start[order], end[order]
        apart = (period[1:] != period[:-1]) | (start[1:] != end[:-1])
        first_blocks, last_blocks = np.append(True, apart), np.append(apart, True)
        period, start, end = period[first_blocks], start[first_blocks], end[last_blocks]
        going_on = end + period + size > len(self.words)
        self.chains[level] = np.stack([period, start, end])[:, going_on]
        # beyond its first and last block a run goes on for less than a block
        long = end - start + 2 * (size - 1) >= (self.repeats - 1) * period
        for p, a, b in zip(period[long].tolist(), start[long].tolist(), end[long].tolist(), strict=True):
            self._check(p, max(a - size + 1, 0), a, b, min(b + size - 1, len(self.words) - p))

    def _check(self, period: int, low: int, start: int, end: int, high: int) -> None:
        """Compare the words around the copied blocks from ``start`` to ``end``, and keep the runs."""
        known = self.cover[(start + end + period) // 2]
        if known >= 0:
            a, b, shorter = self.found[known]
            if period % shorter == 0 and period > shorter and a <= start and end + period <= b:
                return  # the same run, counted by several of its periods
        for a, b in intervals(self.words[low:high] == self.words[low + period: high + period]):
            if b - a >= (self.repeats - 1) * period:
                a, b = low + a, low + b + period
                self.cover[a:b] = len(self.found)
                self.found.append((a, b, period))
                self.ends[a, period] = b

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of each run so far, in order."""
        least: dict[tuple[int, int], int] = {}
        for (start, period), end in self.ends.items():
            least[start, end] = min(period, least.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in least.items())


def find_runs(words: list[bytes], repeats: int) -> list[tuple[int, int, int]]:
    catcher = SquareCatcher(repeats)
    for at in range(0, len(words), CHUNK):
        catcher.append(words[at: at + CHUNK])
    return catcher.runs()


def collapse_periodic_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4, output: str = "periodic") -> DataFrame:
    """Add the struct column ``output``: ``runs``, an array of ``start``, ``length`` and
    ``period``, and ``text``, in which only the first period of each run is left.

    A run is a stretch of consecutive words in which words ``period`` apart are equal, and
    which no neighbouring word extends. It counts if it has ``min_words`` words and
    ``repeats`` times its smallest period, or more. Words are numbered from 0 and cut at
    ASCII white space; kept words are joined by one space. A word goes if any run holds it
    after that run's first period. A NULL or blank text has no runs and becomes empty.
    All other columns and all rows stay; a column named like ``output`` is replaced.
    Texts are looked at one by one, so equal rows get equal results.
    """

    @F.pandas_udf("text string, start array<long>, length array<long>, period array<long>")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.split()
            runs = [r for r in find_runs(words, repeats) if r[1] >= min_words]
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period: start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            rows.append((b" ".join(words).decode(errors="replace"), *([r[i] for r in runs] for i in range(3))))
        return pd.DataFrame(rows, columns=["text", "start", "length", "period"])

    found = docs.withColumn(output, collapse(text_bytes(docs.text)))
    runs = F.arrays_zip(*(F.col(f"{output}.{c}").alias(c) for c in ("start", "length", "period")))
    return found.withColumn(output, F.struct(runs.alias("runs"), F.col(f"{output}.text").alias("text")))
