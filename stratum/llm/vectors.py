"""Near-duplicate vectors by an inverted multi-index.

The two halves of a vector are quantised by separate codebooks, whose pairs of codes
form a grid of cells. Each vector visits the cells nearest to it, in order of
distance, until its near neighbours are inside with the wanted probability. Every
vector met there is compared by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.tables import stored

SAMPLE = 20_000  # vectors that the codebooks are fitted on, at most
CELL_ROWS = 200  # wanted in a cell, on average
BLOCK_ROWS = 2048  # of a cell that one group of comparisons holds


@dataclass(frozen=True)
class MultiIndex:
    books: tuple[np.ndarray, np.ndarray]
    reach: float  # how much farther than the nearest cell a visited cell may be

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to each code, less that to the nearest."""
        half = self.books[0].shape[1]
        found = []
        for part, book in zip((vectors[:, :half], vectors[:, half:]), self.books, strict=True):
            d = (book**2).sum(axis=1) - 2 * part @ book.T
            found.append(d - d.min(axis=1, keepdims=True))
        return found

    def visited(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Multi-sequence traversal: cells by growing distance, up to ``reach``."""
        one, two = first.argsort(), second.argsort()
        heap, cells = [(0.0, 0, 0)], []
        while heap:
            far, i, j = heappop(heap)
            if far > self.reach:
                break
            cells.append(int(one[i]) * len(two) + int(two[j]))
            if j + 1 < len(two):
                heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
        return cells


def _codebook(rows: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    book = rows[rng.permutation(len(rows))[:codes]]
    for _ in range(8):
        own = ((book**2).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
        book = np.stack([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(book)])
    return book


def fit_index(sample: np.ndarray, total: int, min_cosine: float, recall: float) -> MultiIndex:
    """Codebooks for ``total`` vectors, and the reach that finds a share of ``recall`` of
    neighbours at the least cosine that counts, tried out on random neighbours."""
    rng = np.random.default_rng(7)
    half = sample.shape[1] // 2
    codes = min(max(2, round((total / CELL_ROWS) ** 0.5)), 1024, len(sample))
    index = MultiIndex((_codebook(sample[:, :half], codes, rng), _codebook(sample[:, half:], codes, rng)), 0.0)
    near = sample[:2000]
    away = rng.normal(size=near.shape)
    away -= (away * near).sum(axis=1, keepdims=True) * near
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cells = [d.argmin(axis=1) for d in index.distances(min_cosine * near + (1 - min_cosine**2) ** 0.5 * away)]
    row = np.arange(len(near))
    extra = sum(d[row, c] for d, c in zip(index.distances(near), cells, strict=True))
    return MultiIndex(index.books, float(np.quantile(extra, recall)) + 1e-12)


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``min_cosine`` or more.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers, all of one length)
    and ``label``. Returns one row per vector: ``vec_id``, ``n_links`` (other vectors
    linked directly) and ``component_id`` (smallest ``vec_id`` reachable). A vector that
    is NULL, zero, or has NULL or non-finite parts, or has no label, links with nothing.
    Equal vectors are compared once, as a class. At least ``recall`` of all links are
    expected; no pair below ``min_cosine`` is ever linked.
    """
    numbers = F.col("embedding").cast("array<double>")
    whole = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                       & F.exists(numbers, lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = stored(vectors.select("vec_id", "label", F.when(whole, numbers).alias("vector")), "vectors")
    classes = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("label_key", F.xxhash64("label")), "vector-classes")
    total = classes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = classes.orderBy(F.xxhash64("first")).limit(SAMPLE).select("vector").toArrow()
    index = fit_index(_unit(sample.column(0)), total, min_cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with its own cell, and with the cells that it visits."""
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = index.distances(_unit(batch.column("vector")))
            own = first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own), pa.array([index.visited(a, b) for a, b in zip(first, second, strict=True)],
                                                         pa.list_(pa.int64()))],
                [*batch.schema.names, "cell", "visits"])

    fields = ["label_key", "first", "copies", "vector"]
    placed = stored(classes.select(fields).mapInArrow(
        place, "label_key long, first long, copies long, vector array<double>, cell long, visits array<long>"), "cells")
    blocks = placed.groupBy("label_key", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    held = placed.join(blocks, ["label_key", "cell"]).select(
        *fields, F.col("cell").alias("own"), "cell", F.pmod(F.xxhash64("first"), F.col("blocks")).alias("block"),
        F.lit(0).alias("asks"))
    asking = placed.select(*fields, F.col("cell").alias("own"), F.explode("visits").alias("cell")).join(
        blocks, ["label_key", "cell"]).select(
        *fields, "own", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(1).alias("asks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of links, and links enough to connect what they connect."""
        group, base = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            data = {n: batch.column(n).to_numpy() for n in ("label_key", "first", "copies", "own", "cell", "block", "asks")}
            units = _unit(batch.column("vector"))
            keys = np.stack([data[n] for n in ("label_key", "cell", "block", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True):
                own = [data["first"][start:end], data["copies"][start:end], data["own"][start:end], units[start:end]]
                key = tuple(keys[start, :3])
                if not keys[start, 3]:
                    base = [np.concatenate(x) for x in zip(base, own, strict=True)] if key == group else own
                    group = key
                    continue
                if key != group:
                    continue
                for at in range(0, end - start, BLOCK_ROWS):
                    yield from _links([x[at: at + BLOCK_ROWS] for x in own], base, index, min_cosine)

    order = ["label_key", "cell", "block", "asks"]
    found = stored(held.unionByName(asking).repartition(*order[:3]).sortWithinPartitions(*order).mapInArrow(
        compare, "first long, n long, near long"), "vector-links")
    counts = found.groupBy("first").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("near is not null").select("first", "near"))
    known = classes.select("label", "vector", "first", "copies").join(counts, "first", "left").join(
        groups, F.col("first") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    linked = rows.where("vector is not null").join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.union(rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id"))


def _links(asking: list[np.ndarray], base: list[np.ndarray], index: MultiIndex, min_cosine: float) -> Iterator[pa.RecordBatch]:
    ids, copies, cells, units = asking
    base_ids, base_copies, _, base_units = base
    near = (units @ base_units.T >= min_cosine) & (ids[:, None] != base_ids)
    if not near.any():
        return
    # A pair counts for both sides, but once: where the other side won't find it itself, count it here.
    first, second = index.distances(base_units)
    codes = second.shape[1]
    unseen = near & (first[:, cells // codes] + second[:, cells % codes] > index.reach).T
    roots = base_ids.copy()
    while True:
        least = np.where(near, roots, np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(roots, np.where(near, least[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (lower == roots).all():
            break
        roots = lower
    ask, held = near.any(axis=1), near.any(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[ids[ask], base_ids[held]]), pa.array(np.r_[(near @ base_copies)[ask], (copies @ unseen)[held]]),
         pa.array(np.r_[least[ask], roots[held]])], ["first", "n", "near"])
