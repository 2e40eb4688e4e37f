"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by links from every node to the smallest it reaches there."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["src", "dst"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = links.union(links.select("dst", "src"))
    least = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
    return (both.join(least, both.src == least.node).where("dst > src")
            .select(F.col("dst").alias("src"), F.least("least", "node").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
    near = links.join(least, links.src == least.node).where("dst > least")
    return near.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link.

    ``links`` has two long columns, in any direction; links of a node to itself and
    links with a NULL end are ignored. Alternates large and small stars until the
    links no longer change, which takes about log(nodes) turns, not a path's length.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = (links.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
             .mapInArrow(_contract, "src long, dst long"))
    before = None
    links = stored(links, "links")
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                links.select("dst", "dst").distinct())
        before = state
        links = stored(_small_star(_large_star(links)), "links")
