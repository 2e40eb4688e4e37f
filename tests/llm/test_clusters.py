"""Clusters against plain k-means in whole numbers, on made-up vectors."""

from hashlib import sha256

import numpy as np
import pytest

from stratum.llm.clusters import LIMIT, Pivots, cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, k, rounds, scale):
    whole = [(i, np.floor(scale * np.array(v)).astype(np.int64)) for i, v in rows]
    first = sorted(whole, key=lambda r: (sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:k]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        far = [[int(((v - c) ** 2).sum()) for c in centroids] for _, v in whole]
        own = [min(range(len(centroids)), key=lambda c, d=d: (d[c], c)) for d in far]
        if turn < rounds:
            for c in range(len(centroids)):
                held = [v for (_, v), o in zip(whole, own, strict=True) if o == c]
                centroids[c] = sum(held) // len(held) if held else centroids[c]
    total = sum(d[o] for d, o in zip(far, own, strict=True))
    inertia = {c: sum(d[o] for d, o in zip(far, own, strict=True) if o == c) for c in own}
    return sorted((i, o, d[o], inertia[o], total, sha256(",".join(map(str, centroids[o].tolist())).encode()).hexdigest())
                  for (i, _), d, o in zip(whole, far, own, strict=True))


@pytest.mark.parametrize("k", [1, 5, 30])
def test_clusters_equal_plain_k_means(spark, k):
    rng = np.random.default_rng(k)
    middles = rng.normal(size=(4, 6))
    rows = [(i, (middles[i % 4] + rng.normal(size=6) / 9).tolist()) for i in range(120)]
    rows += [rows[3], rows[3], (500, rows[7][1]), (501, [0.0] * 6), (502, [0.0] * 6)]  # repeated rows and ties
    odd = [(600, None), (601, []), (602, [1.0] * 5), (603, [None, *[1.0] * 5]), (604, [float("nan")] * 6), (605, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)
    found = cluster_vectors(vectors, clusters=k, rounds=3, size=6, scale=100)
    assert sorted(map(tuple, found.collect())) == plain(rows, k, 3, 100)


def test_empty_and_far_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    far = spark.createDataFrame([(1, [1e300], ""), (2, [-1e300], "")], SCHEMA)
    found = cluster_vectors(far, clusters=1, rounds=0, size=1).collect()
    assert sorted(r.distance for r in found) == [0, (2 * LIMIT) ** 2]


def test_bounds_never_exceed_distances_and_save_most():
    rng = np.random.default_rng(3)
    middles = rng.integers(-2000, 2000, (40, 16))
    vectors = middles[rng.integers(0, 40, 3000)] + rng.integers(-60, 60, (3000, 16))
    pivots = Pivots.choose(middles)
    cached = pivots.distances(vectors)
    exact = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (pivots.bounds(cached, pivots.distances(middles)) <= np.sqrt(exact) * (1 + 1e-12)).all()
    own, distance, computed = nearest(vectors, cached, middles, pivots)
    assert (own == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < exact.size / 4
