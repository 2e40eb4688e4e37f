"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear model over byte n-grams is fitted by non-negative positive-unlabelled
learning: no text is taken as clean. The loss on unlabelled text is corrected by the
share of toxic texts expected in it, and never falls below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.ngrams import ngram_slots, sample_rows
from stratum.llm.tables import stored
from stratum.llm.words import text_bytes

SIZE, BITS = 5, 20
FEATURES = 512  # n-grams that tell toxic texts best
PASSAGE = 600  # bytes that are judged together
MAX_TOXIC, MAX_UNLABELLED = 4000, 8000  # texts that the model is fitted on, at most


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one value for each n-gram slot, most of them zero."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The score of the worst passage. Passages overlap by half, so that long texts don't
        gather a high score from single n-grams far apart."""
        slots = ngram_slots(text, SIZE, BITS)
        at = np.flatnonzero(self.weights[slots])
        half = at // (PASSAGE // 2)
        found = np.unique(np.r_[half, half + 1] << BITS | np.r_[slots[at], slots[at]])
        sums = np.bincount(found >> BITS, self.weights[found & (1 << BITS) - 1])
        return float(1 / (1 + np.exp(-np.clip(self.bias + sums.max(initial=0), -30, 30))))


def _sampled_slots(docs: DataFrame, rows: int, among: DataFrame | None = None) -> DataFrame:
    """The distinct ``slots`` of each text in a sample, of the documents ``among`` names or all."""

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(ngram_slots(t, SIZE, BITS)).astype(np.int32) for t in texts])

    return sample_rows(docs, "doc_id", rows, among).select(slots(text_bytes()).alias("slots"))


def _telling_slots(sample: DataFrame, toxic_texts: int, other_texts: int) -> np.ndarray:
    """The ``FEATURES`` slots that set toxic texts apart best, in ascending order."""
    in_toxic = F.count_if("toxic") / toxic_texts
    in_others = F.count_if(~F.col("toxic")) / other_texts
    gain = (in_toxic - in_others) / F.sqrt(in_toxic + in_others + 1 / toxic_texts)
    slots = sample.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(gain.alias("gain"))
    return np.sort([r.slot for r in slots.orderBy(F.desc("gain"), "slot").limit(FEATURES).collect()])


def _feature_table(texts: DataFrame, chosen: np.ndarray) -> np.ndarray:
    """One row per text: 1 for each chosen slot that it has, and a last 1 for the bias."""
    present = F.array_intersect("slots", F.lit(chosen.tolist()))
    found = texts.select(present.alias("present")).toArrow().column(0).combine_chunks()
    table = np.zeros((len(found), len(chosen) + 1), np.float32)
    table[:, -1] = 1
    rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
    table[rows, np.searchsorted(chosen, found.flatten().to_numpy())] = 1
    return table


def _minimise(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 300) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk with logistic loss."""
    weights = np.zeros(toxic.shape[1], np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_toxic, on_mixed = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (toxic, mixed))
        clean_risk = np.logaddexp(0, mixed @ weights).mean() - prior * np.logaddexp(0, toxic @ weights).mean()
        as_clean = mixed.T @ on_mixed / len(mixed) - prior * (toxic.T @ on_toxic) / len(toxic)
        if clean_risk >= 0:
            slope = prior * (toxic.T @ (on_toxic - 1)) / len(toxic) + as_clean
        else:  # the model has begun to fit single unlabelled texts: step back
            slope = -as_clean
        slope[:-1] += 1e-5 * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
        weights[:-1] = np.maximum(weights[:-1], 0)  # harmless words can't outweigh toxic ones
    return weights


def fit_toxicity(docs: DataFrame, toxic: DataFrame, prior: float) -> ToxicityModel:
    """Fit on ``doc_id`` and ``text`` of ``docs``, of which a share of ``prior`` is expected
    to be toxic. ``toxic`` has the ``doc_id`` of those confirmed to be.

    Samples at most ``MAX_TOXIC`` and ``MAX_UNLABELLED`` rows. Without toxic examples
    every text scores ``prior``.
    """
    sample = stored(_sampled_slots(docs, MAX_TOXIC, toxic).withColumn("toxic", F.lit(True)).unionByName(
        _sampled_slots(docs, MAX_UNLABELLED).withColumn("toxic", F.lit(False))), "toxicity-sample")
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BITS, np.float32)
    prior = min(max(prior, 1e-3), 0.5)
    if len(texts) < 2:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    chosen = _telling_slots(sample, texts[True], texts[False])
    fitted = _minimise(*(_feature_table(sample.where(side), chosen) for side in ("toxic", "not toxic")), prior)
    weights[chosen] = fitted[:-1]
    return ToxicityModel(weights, float(fitted[-1]))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A score from 0 to 1 for each whole text of ``docs``; NULL and empty texts get the
    score of a text without any telling n-gram."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text_bytes(text))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts that ``labels`` (``doc_id``, ``toxic``) marks with 1, against all
    texts of ``docs``; the labelled rows' share of ones is the prior."""
    marked = labels.where("toxic is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    prior = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return fit_toxicity(docs.select("doc_id", "text"), marked.where("toxic = 1"), prior)
