"""Near-duplicate documents by SimHash fingerprints.

All pairs of fingerprints within a few differing bits are found by a generalised
pigeonhole: the 64 bits are split into parts, and each part gets its own number of
allowed differences. If the allowances add up to ``max_bits - parts + 1``, any
close pair stays within the allowance of at least one part. Only such pairs are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.llm.components import connected_components
from stratum.llm.tables import stored
from stratum.llm.words import mix, text_bytes

SAMPLE = 4096  # fingerprints that the choice of parts is based on
COMPARE_COST = 0.01  # of one comparison, in units of one key sent through the shuffle


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is 1 where over half of the shingles' hashes have it set; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), ">u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        part = hashes[start: start + 65536]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(text_bytes(text))


def _group_bits(prints: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, each grown from the bits most correlated with it."""
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8)).reshape(-1, 64)[:, ::-1].astype(np.float64)
    bits = bits - bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    likeness = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for left in range(parts, 0, -1):
        group = [min(free, key=lambda b: (-likeness[b, sorted(free)].sum(), b))]
        free -= {group[0]}
        while len(group) < (len(free) + len(group)) // left:
            group.append(min(free, key=lambda b: (-likeness[b, group].sum(), b)))
            free -= {group[-1]}
        groups.append(sorted(group))
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> np.ndarray:
    return np.array([sum(1 << b for b in bits)], np.uint64)


def plan_parts(prints: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest exact choice of parts and their allowances, as (bits, allowance).

    ``prints`` is a sample of ``total`` fingerprints. The number of compared pairs
    of each part and allowance is estimated from the sample's pairs, and dynamic
    programming gives out the allowances. An allowance of -1 leaves a part out.
    """
    if not len(prints):
        return []
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    scale = (total / max(len(prints), 1)) ** 2
    pairs = max(len(prints) * (len(prints) - 1) / 2, 1)
    for parts in range(1, max_bits + 2):
        # allowances so far -> least cost and the choice behind it; sums start at -1 for each part
        reach: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in _group_bits(prints, parts):
            kept = prints & _mask(group)
            near = np.zeros(max_bits + 1)
            for i in range(1, len(kept)):  # truly close pairs are compared under any choice
                far = np.bitwise_count(prints[:i] ^ prints[i]) > max_bits
                near += np.bincount(np.minimum(np.bitwise_count(kept[:i] ^ kept[i]), max_bits + 1)[far],
                                    minlength=max_bits + 2)[: max_bits + 1]
            # pairs that the sample is too small to show are taken as spread evenly
            near = np.cumsum(near) + [pairs * sum(comb(len(group), i) for i in range(t + 1)) / 2 ** len(group)
                                      for t in range(max_bits + 1)]
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (cost, chosen) in reach.items():
                for allowed in range(-1, max_bits + 1):
                    more = 0.0 if allowed < 0 else comb(len(group), allowed) * total + COMPARE_COST * scale * near[allowed]
                    key = spent + allowed + 1
                    if key <= max_bits + 1 and cost + more < step.get(key, (np.inf,))[0]:
                        step[key] = (cost + more, chosen + [(group, allowed)] * (allowed >= 0))
            reach = step
        if reach[max_bits + 1][0] < best[0]:
            best = reach[max_bits + 1]
    return best[1]


def _tree(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links enough to connect all members of a bucket that close pairs connect."""
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                left = left[~near]
    return links


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints of ``prints`` just as
    all pairs within ``max_bits`` differing bits would."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64(*prints.columns)).limit(SAMPLE).toPandas().iloc[:, 0].to_numpy(np.int64)
    parts = [(_mask(group), [~_mask(bits) for bits in combinations(group, allowed)])
             for group, allowed in plan_parts(sample.view(np.uint64), total, max_bits)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for group, wildcards in parts:
                for wildcard in wildcards:
                    key = mix(mix((values & group & wildcard) ^ mix(group)) ^ mix(wildcard))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(values.view(np.int64))],
                                                     ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):  # None: the end
            if batch is not None:
                rest_key = np.r_[rest_key, batch.column(0).to_numpy()]
                rest = np.r_[rest, batch.column(1).to_numpy().view(np.uint64)]
            cuts = np.flatnonzero(np.diff(rest_key)) + 1
            ends = np.r_[cuts, len(rest_key)] if batch is None else cuts
            starts = np.r_[0, ends[:-1]] if len(ends) else ends
            links = []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                links += _tree(rest[start:end], max_bits)
            done = int(ends[-1]) if len(ends) else 0
            rest_key, rest = rest_key[done:], rest[done:]
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["src", "dst"])

    return (prints.mapInArrow(keys, "key long, print long").repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "src long, dst long"))


def near_duplicate_classes(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly
    or through other documents.

    ``fingerprints`` has the columns ``doc_id`` and ``fingerprint``. Returns one row
    per distinct fingerprint: ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of its group (NULL if all are NULL). Copies are never expanded into pairs.
    """
    prints = stored(fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "prints")
    groups = connected_components(close_links(prints.select("fingerprint"), max_bits))
    joined = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    first = joined.groupBy(F.col("component").alias("of")).agg(F.min("first_doc").alias("component_id"))
    return joined.join(first, F.col("component") == F.col("of")).select("fingerprint", "component_id")


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    NULL, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated. An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    return prints.join(near_duplicate_classes(prints, max_bits), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
