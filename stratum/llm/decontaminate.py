"""Documents that hold a benchmark item, exactly or with a few edits.

An item with an error budget of e characters is split into e + 1 pieces. Within e
edits at least one piece stays whole, so exact piece hits lead to every place where
the item may stand; the edit distance there decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import stored
from stratum.llm.words import text_bytes

MAX_BLOCK_CHARS = 4_000_000  # of benchmark text that tasks hold at a time
HIT = "doc_id long, item_id long, distance int, start_char long, end_char long"


def normalise(text: str) -> str:
    """Lower-case text with one space for each run of white space."""
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and that part's
    end: Myers' algorithm, with a whole column of differences held in one integer."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    up, down, distance, best = full, 0, size, (size, 0)
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | ~(zero | up) & full, up & zero
        distance += bool(plus & top) - bool(minus & top)
        if distance < best[0]:
            best = distance, end
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(zero | plus) & full, plus & zero
    return best


def _find(items: list[tuple[int, str]], error_share: float):
    """A function that looks for all ``items`` in batches of ``doc_id`` and text bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[tuple[int, int]]] = {}
        budgets = [int(len(text) * error_share) for _, text in items]
        for number, (_, text) in enumerate(items):
            parts = budgets[number] + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, start))
        index = ahocorasick.Automaton()
        for piece, places in pieces.items():
            index.add_word(piece, (len(piece), places))
        index.make_automaton()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = normalise(text.as_py().decode(errors="replace"))
                spots: dict[int, set[int]] = {}
                for last, (length, places) in index.iter(text):
                    for number, start in places:
                        spots.setdefault(number, set()).add(last + 1 - length - start)
                for number, begins in spots.items():
                    item_id, item = items[number]
                    budget, found, until = budgets[number], None, -1
                    for begin in sorted(begins):
                        if begin + len(item) + budget <= until:  # lies in what was compared before
                            continue
                        low, until = max(0, begin - budget), begin + len(item) + 2 * budget
                        distance, end = best_match(item, text[low:until])
                        if distance <= budget and (found is None or distance < found[0]):
                            found = distance, max(0, low + end - len(item)), low + end
                    if found:
                        rows.append((doc, item_id, *found))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["doc_id", "item_id", "distance", "start_char", "end_char"])

    return scan


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05, min_chars: int = 20) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: ``doc_id``, ``item_id``, ``distance`` (edits in the best place) and
    ``start_char`` and ``end_char``, about where it stands in the text with white space
    collapsed. An item is found if at most ``error_share`` of its characters are edited;
    case and white space don't count. ``docs`` has ``doc_id`` and ``text``, ``benchmark``
    has ``item_id`` and ``text``. Items of fewer than ``min_chars`` characters are never found,
    as they would turn up in clean texts by chance; neither are NULL and blank ones. An empty
    benchmark finds nothing, and blank texts hold nothing.
    Benchmarks of any size are taken in blocks of about ``MAX_BLOCK_CHARS``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("bytes"))
    items = benchmark.where("trim(text) <> ''").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // MAX_BLOCK_CHARS
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        cleaned = [(item_id, text) for item_id, raw in rows if len(text := normalise(raw)) >= max(min_chars, 1)]
        if cleaned:
            found.append(stored(texts.mapInArrow(_find(cleaned, error_share), HIT), "benchmark-hits"))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], HIT)
