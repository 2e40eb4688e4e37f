"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that start at content-selected positions are kept. Sorted over the
whole corpus, suffixes that begin alike stand side by side, so each is compared with
its nearest neighbours from other documents and the match extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm import keyfilter
from stratum.llm.passages import SEED_WORDS, repeated_seeds
from stratum.llm.tables import stored
from stratum.llm.words import hash_words, minimisers, run_hashes, text_bytes

SPACING = 20  # at least one of so many successive positions is kept
ROW = "suffix binary, prefix binary, doc_id long, start long"
MATCH = "doc_id long, start long, n long, match_doc_id long, match_start long"


def _suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Kept suffixes that may repeat, each as 4-byte word hashes: ``suffix`` has the next
    ``min_words`` words, ``prefix`` the words before it, nearest first."""
    held = keyfilter.build(repeated_seeds(texts, SEED_WORDS, SPACING))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = hash_words(text.as_py().split())
                seeds = run_hashes(words, SEED_WORDS)
                kept = np.unique(minimisers(seeds, SPACING))
                short = words.astype(">u4")
                for at in kept[keyfilter.may_hold(held.value, seeds[kept])].tolist():
                    rows.append((short[at: at + min_words].tobytes(), short[max(0, at - min_words): at][::-1].tobytes(),
                                 doc, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
                ["suffix", "prefix", "doc_id", "start"])

    return texts.select("doc_id", "bytes").mapInArrow(cut, ROW)


def _common(rows: list[bytes], others: list[bytes], width: int) -> np.ndarray:
    """The number of words with which each row and its counterpart begin alike."""
    a, b = (np.frombuffer(b"".join(x[: 4 * width].ljust(4 * width, b"\0") for x in side), np.uint32).reshape(-1, width)
            for side in (rows, others))
    alike = np.where((a == b).all(axis=1), width, (a != b).argmax(axis=1))
    return np.minimum(alike, [min(len(x), len(y)) // 4 for x, y in zip(rows, others, strict=True)])


def _compare(rows: list[tuple[bytes, bytes, int, int]], min_words: int) -> list[np.ndarray]:
    """Match each suffix with the nearest one of another document before and after it."""
    docs = np.array([r[2] for r in rows], np.int64)
    starts = np.array([r[3] for r in rows], np.int64)
    new = np.r_[True, docs[1:] != docs[:-1]]
    run = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    found = []
    for other in (first[run] - 1, np.r_[first[1:], len(rows)][run]):
        i = np.flatnonzero((other >= 0) & (other < len(rows)))
        if not len(i):
            continue
        j = other[i]
        right, left = (_common([rows[x][side] for x in i], [rows[x][side] for x in j], min_words) for side in (0, 1))
        far = left + right >= min_words
        i, j, left, right = i[far], j[far], left[far], right[far]
        found.append(np.stack([docs[i], starts[i] - left, left + right, docs[j], starts[j] - left]))
    return found


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per longest stretch of a document that other documents repeat.

    Columns: ``doc_id``, ``start_word`` (from 0), ``n_words``, and ``match_doc_id`` with
    ``match_start``, one place where the stretch's first match stands. A stretch joins
    matches of ``min_words`` words or more that touch or overlap; they may come from
    several documents. Every passage of ``min_words + SPACING`` words or more that two
    documents share is found in both; a shorter one can be missed only where each of
    its kept suffixes continues longer in yet another text that differs before it.
    Repeats within one document, NULL texts and rows without ``doc_id`` give no rows.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_bytes().alias("bytes"))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Matches, and the rows at both ends, whose neighbours other tasks hold."""
        names = ["doc_id", "start", "n", "match_doc_id", "match_start", "suffix", "prefix"]
        rest: list[tuple[bytes, bytes, int, int]] = []
        head: list[tuple[bytes, bytes, int, int]] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                new = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
                if len({r[2] for r in head}) < 2:
                    change = next((i for i, r in enumerate(new) if r[2] != (head or new)[0][2]), len(new))
                    head += new[: change + 1]
                rest += new
                matches = np.concatenate([np.empty((5, 0), np.int64), *_compare(rest, min_words)], axis=1)
                cut = next((i for i in range(len(rest) - 1, -1, -1) if rest[i][2] != rest[-1][2]), 0)
                rest = rest[cut:]
                empty = pa.nulls(matches.shape[1], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, matches), empty, empty], names)
            else:
                ends = head + rest
                none = pa.nulls(len(ends), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[2] for r in ends], pa.int64()), pa.array([r[3] for r in ends], pa.int64()), none, none, none,
                     pa.array([r[0] for r in ends], pa.binary()), pa.array([r[1] for r in ends], pa.binary())], names)

    order = ["suffix", "doc_id", "start"]
    schema = f"{MATCH}, suffix binary, prefix binary"
    found = stored(_suffixes(texts, min_words).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(neighbours, schema), "matches")
    ends = found.where("suffix is not null").select("suffix", "prefix", "doc_id", "start")
    between = ends.distinct().coalesce(1).sortWithinPartitions(*order).mapInArrow(neighbours, schema)
    matches = found.unionByName(between).where("n is not null")

    @F.pandas_udf("array<struct<start_word:long,n_words:long,match_doc_id:long,match_start:long>>")
    def join(rows: pd.Series) -> pd.Series:
        results = []
        for matches in rows:
            spans: list[dict[str, int]] = []
            for m in sorted(matches, key=lambda m: (m["start"], -m["n"], m["match_doc_id"], m["match_start"])):
                if spans and m["start"] <= spans[-1]["start_word"] + spans[-1]["n_words"]:
                    spans[-1]["n_words"] = max(spans[-1]["n_words"], m["start"] + m["n"] - spans[-1]["start_word"])
                else:
                    spans.append({"start_word": m["start"], "n_words": m["n"], "match_doc_id": m["match_doc_id"],
                                  "match_start": m["match_start"]})
            results.append(spans)
        return pd.Series(results)

    grouped = matches.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n", "match_doc_id", "match_start")).alias("m"))
    return grouped.select("doc_id", F.inline(join("m")))
