"""Removal of passages that an earlier document already has.

Each run of ``window`` words is an edge of a de Bruijn graph, leading from its first
``window - 1`` words to its last. Edges that follow each other in a document are joined
into paths before anything is compared, so a shared passage costs one row per path and
document instead of one per word. Paths are cut where an edge's hash says so, not where
the graph branches: equal passages are then cut alike without a look at other documents.
Edges and paths are equal if their 64-bit hashes are; their words are not compared again.
Source coordinates lead from the paths back to the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.llm import keyfilter
from stratum.llm.tables import stored
from stratum.llm.words import hash_words, intervals, minimisers, mix, run_hashes, text_bytes

SEED_WORDS = 16  # length of the runs that show where repeats may be
PATH_EDGES = 32  # edges in a path, on average


def repeated_seeds(texts: DataFrame, seed_words: int, spacing: int) -> DataFrame:
    """Hashes of the selected ``seed_words``-word runs that two documents or more hold.

    ``texts`` has ``doc_id`` and ``bytes``. Of every ``spacing`` successive runs one is
    selected by content, so every shared passage of ``seed_words + spacing - 1`` words
    holds a selected run.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = run_hashes(hash_words(text.as_py().split()), seed_words)
                found.append(np.unique(runs[np.unique(minimisers(runs, spacing))]))
                ids.append(np.full(len(found[-1]), doc, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(ids))], ["seed", "doc_id"])

    return (texts.select("doc_id", "bytes").mapInArrow(seeds, "seed long, doc_id long")
            .groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
            .where("low < high").select("seed"))


def _paths(texts: DataFrame, window: int) -> DataFrame:
    """The paths of edges that may be repeated: ``path`` (hash of its edges), ``doc_id``,
    ``text_id``, ``start`` (the first edge's word position) and ``edges``."""
    spacing = window - SEED_WORDS + 1
    held = keyfilter.build(repeated_seeds(texts, SEED_WORDS, spacing))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2),
                                          strict=True):
                words = hash_words(text.as_py().split())
                seeds = run_hashes(words, SEED_WORDS)
                maybe = keyfilter.may_hold(held.value, seeds)[minimisers(seeds, spacing)]
                if not maybe.any():
                    continue
                edges = run_hashes(words, window)
                cuts = np.flatnonzero(mix(edges) % np.uint64(PATH_EDGES) == 0)
                for start, end in intervals(maybe):
                    at = [start, *cuts[np.searchsorted(cuts, start + 1): np.searchsorted(cuts, end)].tolist(), end]
                    for a, b in zip(at, at[1:], strict=False):
                        path = edges[a:b]
                        rows.append((xxh64_intdigest(path.tobytes()) - 2**63, doc, text_id, a, path.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                ["path", "doc_id", "text_id", "start", "edges"])

    return texts.select("doc_id", "text_id", "bytes").mapInArrow(
        compact, "path long, doc_id long, text_id long, start long, edges array<long>")


def repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``start`` and ``n`` for each run of ``n`` edges that a
    document with a smaller ``doc_id`` also has. Rows with a NULL ``doc_id`` take no part."""
    paths = stored(_paths(texts.where("doc_id is not null"), window), "paths")
    owners = stored(paths.groupBy("path").agg(F.min("doc_id").alias("owner")), "owners")
    owned = paths.join(owners, "path")
    whole = owned.where("doc_id > owner").select("doc_id", "text_id", "start", F.size("edges").cast("long").alias("n"))

    # A path of its own may still share some edges with other paths, where two texts part.
    own = stored(owned.where("doc_id = owner").drop("owner"), "own-paths")
    first = own.select(F.explode("edges").alias("edge"), "doc_id").groupBy("edge").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("edge", "low")
    first = stored(first, "shared-edges")
    held = keyfilter.build(first)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch.column("edges")
            sizes = np.diff(edges.offsets.to_numpy())
            flat = edges.flatten().to_numpy()
            hit = np.flatnonzero(keyfilter.may_hold(held.value, flat))
            row = np.repeat(np.arange(len(sizes)), sizes)[hit]
            start = batch.column("start").to_numpy()[row] + hit - (np.cumsum(sizes) - sizes)[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat[hit]), batch.column("doc_id").take(pa.array(row)),
                 batch.column("text_id").take(pa.array(row)), pa.array(start)], ["edge", "doc_id", "text_id", "start"])

    parts = own.select("doc_id", "text_id", "start", "edges").mapInArrow(
        shared, "edge long, doc_id long, text_id long, start long")
    single = parts.join(first, "edge").where("doc_id > low").select("doc_id", "text_id", "start", F.lit(1).cast("long").alias("n"))
    return whole.unionByName(single)


def remove_repeated_passages(docs: DataFrame, window: int = 50, output: str = "kept") -> DataFrame:
    """Add the struct column ``output``: ``text`` without the repeated words, ``n_words``
    and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts in a document
    with a smaller ``doc_id``; runs are judged on the texts as given. Kept words are
    joined by one space. NULL texts have no words. Rows that share a ``doc_id`` take
    nothing from each other, and rows without one keep all words. All other columns
    and all rows stay; a column named like ``output`` is replaced.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), text_bytes().alias("bytes"))
    found = repeated_edges(texts, window).groupBy("doc_id", "text_id").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("n").alias("_lengths"))
    found = stored(found, "removals").select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_starts", "_lengths")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, n in zip(texts, starts, lengths, strict=True):
            words = text.split()
            total = len(words)
            if begin is not None:
                ends = np.zeros(total + 1, np.int64)
                np.add.at(ends, begin, 1)
                np.add.at(ends, np.asarray(begin) + n + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(ends[:-1]) == 0)]
            rows.append((b" ".join(words).decode(errors="replace"), total, total - len(words)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    # the documents' own columns wait inside one, so that their names meet no others
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    joined = packed.join(found.hint("shuffle_hash"), (F.col("_row.doc_id") == found._doc) & (F.xxhash64("_row.text") == found._text), "left")
    kept = cut(text_bytes(F.col("_row.text")), "_starts", "_lengths")
    return joined.select(*(F.col(f"_row.`{c}`") for c in docs.columns if c != output), kept.alias(output))
