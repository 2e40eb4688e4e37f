"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-gram counts, weighted by how few texts have the n-gram
and normalised. Each language's sampled texts are clustered, so that one language may
have several styles. A text far from every centroid can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.ngrams import ngram_slots, sample_rows
from stratum.llm.words import text_bytes

SIZE, BITS = 3, 14
CENTROIDS = 4  # per language
MAX_TEXTS = 1000  # per language, that the centroids are fitted on


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    rarity: np.ndarray

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The slots in use and their normalised weights."""
        counts = np.bincount(ngram_slots(text, SIZE, BITS), minlength=1 << BITS)
        slots = np.flatnonzero(counts)
        weights = np.log1p(counts[slots]) * self.rarity[slots]
        return slots, weights / (np.sqrt((weights**2).sum()) or 1.0)

    def nearest(self, text: bytes) -> tuple[str | None, float]:
        """The language of the nearest centroid and the cosine with it."""
        if not self.languages:
            return None, 0.0
        slots, weights = self.vector(text)
        likeness = self.centroids[:, slots] @ weights
        best = int(likeness.argmax())
        return self.languages[best], float(np.clip(likeness[best], 0, 1))


def _rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held[np.unique(ngram_slots(text.as_py(), SIZE, BITS))] += 1
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[np.arange(1 << BITS), -1]), pa.array(np.r_[held, texts])], ["slot", "n"])

    counts = np.zeros((1 << BITS) + 1)
    sums = docs.select(text_bytes()).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    for slot, n in sums.collect():  # one row per slot
        counts[slot] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _cluster(vectors: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(turns):
        own = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``. N-gram statistics cover all rows; the
    centroids of each language come from ``MAX_TEXTS`` sampled texts at most. Rows
    without a language or text are not learned from."""
    known = docs.where("lang is not null and trim(text) <> ''").select("doc_id", "text", "lang")
    model = LanguageModel([], np.empty((0, 1 << BITS)), _rarity(known))

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        rows = np.zeros((len(texts), 1 << BITS), np.float16)
        for row, text in zip(rows, texts, strict=True):
            slots, weights = model.vector(text)
            row[slots] = weights
        return pd.Series([row.tobytes() for row in rows])

    languages, centroids = [], []
    for (lang,) in sorted(known.select("lang").distinct().collect()):
        rows = sample_rows(known.where(F.col("lang") == lang), "doc_id", MAX_TEXTS).select(vector(text_bytes()).alias("v"))
        found = _cluster(np.stack([np.frombuffer(v, np.float16).astype(np.float32) for (v,) in rows.collect()]), CENTROIDS)
        centroids.append(found)
        languages += [lang] * len(found)
    return LanguageModel(languages, np.concatenate(centroids) if centroids else model.centroids, model.rarity)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", min_similarity: float = 0.0) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with the nearest centroid.

    ``lang`` is ``und`` and the score 0 for a NULL text or one without any letter, and
    ``lang`` is ``und`` where the score is below ``min_similarity``. A model that knows no
    language gives NULL and 0 to all other texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["lang", "score"])

    found = nearest(text_bytes(text))
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    far = F.struct(F.lit("und").alias("lang"), found.score.alias("score"))
    return F.when(~F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), unknown).when(
        found.score < min_similarity, far).otherwise(found)
