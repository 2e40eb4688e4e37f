"""Exact k-means clusters of whole-number vectors, with few distances computed.

The distances of every vector to some pivots are stored once. By Ptolemy's inequality
two pivots p and q bound the distance of a vector x to a centroid c from below:
|xp * cq - xq * cp| / pq. A centroid whose bound lies above the distance to a promising
one can't be the nearest. Bounds are lowered by more than rounding can have raised them,
and the distances to all centroids left are computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored

LIMIT = 1 << 26  # of a component, so that squared distances fit into a long
PAIRS = 8  # of pivots
ROWS = 2048  # compared at a time


def _distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each of ``vectors`` to each of ``others``."""
    found = np.empty((len(vectors), len(others)), np.int64)
    for i, other in enumerate(others):
        found[:, i] = ((vectors - other) ** 2).sum(axis=1)
    return found


@dataclass(frozen=True)
class Pivots:
    points: np.ndarray  # first those on the left of each pair, then those on the right
    apart: np.ndarray  # distance between the two of each pair

    @staticmethod
    def choose(points: np.ndarray) -> Pivots:
        """Disjoint pairs of ``points``, the farthest apart first."""
        far = _distances(points, points)
        left, right = [], []
        for flat in np.argsort(-far, axis=None, kind="stable"):
            a, b = divmod(int(flat), len(points))
            if len(left) == PAIRS or not far[a, b]:
                break
            if not {a, b} & {*left, *right}:
                left.append(a)
                right.append(b)
        return Pivots(points[left + right], np.sqrt(far[left, right]))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(_distances(vectors, self.points))

    def bounds(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bounds of the distances between two sets, from their distances to the pivots."""
        n = len(self.apart)
        best = np.zeros((len(vectors), len(centroids)))
        for i in range(n):
            one = vectors[:, i, None] * centroids[None, :, n + i]
            two = vectors[:, n + i, None] * centroids[None, :, i]
            np.maximum(best, (np.abs(one - two) - 1e-12 * (one + two)) / self.apart[i], out=best)
        return best


def nearest(vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the one with the smaller number in a tie, its
    squared distance, and how many distances had to be computed."""
    bounds = pivots.bounds(cached, pivots.distances(centroids))
    row = np.arange(len(vectors))
    guess = bounds.argmin(axis=1)
    reach = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    rows, left = np.nonzero(bounds * (1 - 1e-12) <= np.sqrt(reach)[:, None] * (1 + 1e-12))
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    found[rows, left] = ((vectors[rows] - centroids[left]) ** 2).sum(axis=1)
    best = found.argmin(axis=1)
    return best, found[row, best], len(rows)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign vectors to ``clusters`` centroids, which are moved ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Those with exactly
    ``size`` components, none NULL or non-finite, take part; all others are left out. A
    component x counts as floor(scale * x), held within ``LIMIT``. The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are
    fewer. Each round assigns every vector to its nearest centroid (in a tie, that with the
    smaller number) and moves each centroid to the floor of its vectors' mean; one without
    vectors stays. Repeated rows count each time. Returns one row per vector taken:
    ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (sums
    over the cluster and over all; NULL beyond a long), and ``centroid_sha256``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    taken = vectors.where((F.size("embedding") == size) & finite).select(F.col("vec_id"), whole.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = taken.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow().column(0).combine_chunks()
    centroids = _matrix(first, np.int64) if len(first) else np.empty((0, size), np.int64)
    pivots = Pivots.choose(centroids)

    def cache(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = pivots.distances(_matrix(batch.column(1), np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "vector", "pivots"])

    kind = taken.schema["vec_id"].dataType.simpleString()
    rows = stored(taken.mapInArrow(cache, f"vec_id {kind}, vector array<int>, pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Position, vectors, clusters and distances of some rows at a time."""
        whole, far = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("pivots"), np.float64)
        for at in range(0, len(whole), ROWS):
            part = whole[at: at + ROWS]
            yield at, part, *nearest(part, far[at: at + ROWS], centroids, pivots)[:2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's sum of each component of each cluster, and in the last column its vectors."""
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for _, part, own, _ in assigned(batch):
                    np.add.at(sums, own, np.c_[part, np.ones(len(part), np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "n"])

    for _ in range(rounds if len(centroids) else 0):
        totals = rows.select("vector", "pivots").mapInArrow(add_up, "place long, n long").groupBy("place").agg(
            F.sum("n").alias("n")).orderBy("place").toArrow()  # one row per number of the centroids
        sums = totals.column("n").to_numpy().reshape(len(centroids), size + 1)
        used = sums[:, -1] > 0
        centroids = np.where(used[:, None], sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = list(assigned(batch))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(np.concatenate([f[2] for f in found]), pa.int32()),
                     pa.array(np.concatenate([f[3] for f in found]))], ["vec_id", "cluster", "distance"])

    found = stored(rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()  # one row per cluster
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(s for _, s in sums)
    clusters_known = found.sparkSession.createDataFrame(
        [(c, *(int(n) if n < 1 << 63 else None for n in (s, total)), digests[c]) for c, s in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters_known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
