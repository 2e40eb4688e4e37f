"""Log probabilities of texts under a log-bilinear language model.

A word's probability is that of its class in this context times its share of the class.
Frequent words are classes of their own; the rest are classed by how they begin. The
context's representation is the sum of its words' vectors, each transformed by its
position, and its product with all class vectors gives normalised class probabilities.
The vectors are trained by noise-contrastive estimation: first on a sample, then by
every task on all tokens of its own texts, and the tasks' results are averaged. Word
counts cover all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.ngrams import sample_rows
from stratum.llm.tables import stored
from stratum.llm.words import hash_words, text_bytes

OWN, SPELLED = 128, 128  # classes of one frequent word each, and classes by spelling
CLASSES = OWN + SPELLED
CONTEXT, WIDTH = 3, 24  # words before a word, and numbers in a vector
HEAD = 1 << 18  # most frequent words, whose counts every task holds
SAMPLE_TEXTS = 4000  # for the first training
NOISE, BATCH = 8, 2048
SHUFFLED = 1 << 19  # tokens that a task holds and trains on in random order
PLACES = np.arange(CONTEXT) * CLASSES  # where each position's vectors begin among those of all positions
END = b" "  # no word has a space

Parameters = list[np.ndarray]  # context vectors by position, class vectors, class biases


class Tokens(dict):
    """Numbers the different tokens of some texts, so that each is hashed and looked up once."""

    def __missing__(self, token: bytes) -> int:
        number = self[token] = len(self)
        return number

    def read(self, text: bytes) -> np.ndarray:
        """The numbers of a text's words and of its end."""
        return np.fromiter(map(self.__getitem__, [*text.lower().split(), END]), np.int64)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and spelling class of each token."""
        starts = np.frombuffer(b"".join([w[:2].ljust(2) for w in self]), np.uint16).astype(np.uint32)
        return hash_words(list(self)).view(np.int64), (starts * np.uint32(2654435761) >> np.uint32(25)).astype(np.int64) % SPELLED


def _count(docs: DataFrame) -> DataFrame:
    """``word``, ``spelled`` and ``n`` for each distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens = Tokens()
                read = [tokens.read(t.as_py()) for t in batch.column(0)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, tokens.hashes()), pa.array(np.bincount(np.concatenate(read)))], ["word", "spelled", "n"])

    return docs.select(text_bytes()).mapInArrow(count, "word long, spelled long, n long").groupBy("word", "spelled").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts and classes of the most frequent words, and the size of every class."""

    def __init__(self, counts: DataFrame) -> None:
        steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
        least, held = 1 << 62, 0
        for step, words in steps:  # the lowest count above which there are HEAD words at most
            if (held := held + words) > HEAD:
                break
            least = step
        head = counts.where(F.floor(F.log2("n") * 16) >= least).toArrow()
        words, spelled, n = (head.column(c).to_numpy() for c in ("word", "spelled", "n"))
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.classes = (OWN + spelled[order]).astype(np.int16)
        own = np.lexsort((self.words, -self.n))[:OWN]
        self.classes[own] = np.arange(len(own))
        sums = counts.groupBy("spelled").agg(F.sum("n"), F.count("*")).collect()  # SPELLED rows at most
        self.tokens, self.distinct = np.zeros(CLASSES), np.zeros(CLASSES)
        for spelled_class, n, words in sums:
            self.tokens[OWN + spelled_class], self.distinct[OWN + spelled_class] = n, words
        for i, at in enumerate(own):  # words with a class of their own leave the class of their spelling
            old = OWN + spelled[order][at]
            self.tokens[[i, old]] += [self.n[at], -self.n[at]]
            self.distinct[[i, old]] += [1, -1]
        self.total, self.size = int(self.tokens.sum()), int(self.distinct.sum())

    def look_up(self, words: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is 0 for those outside the head."""
        if not len(self.words):
            return OWN + spelled, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.classes[at], OWN + spelled), np.where(known, self.n[at], 0)


def _contexts(classes: np.ndarray) -> np.ndarray:
    """The classes of the words before each token; before the text stands its end."""
    padded = np.r_[np.full(CONTEXT, classes[-1]), classes]
    return np.stack([padded[CONTEXT - 1 - i: len(padded) - 1 - i] for i in range(CONTEXT)], axis=1)


def _train(parts: Parameters, speeds: Parameters, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray, rate: float) -> None:
    """Tell each true class from ``NOISE`` classes drawn from ``noise``, one batch after another
    in random order. Changes ``parts``, and ``speeds``, the sums of their squared slopes."""
    rng = np.random.default_rng(len(targets))
    order = rng.permutation(len(targets))
    log_noise = np.log(NOISE * noise).astype(np.float32)
    for at in range(0, len(order), BATCH):
        chosen = order[at: at + BATCH]
        before, true = contexts[chosen] + PLACES, targets[chosen]
        rows = np.arange(len(true))[:, None]
        drawn = np.repeat(np.arange(CLASSES), rng.multinomial(len(true) * NOISE, noise))
        asked = np.c_[true, rng.permutation(drawn).reshape(-1, NOISE)]
        meaning = parts[0].reshape(-1, WIDTH).take(before, axis=0).sum(axis=1)
        held = parts[1].take(asked, axis=0)
        scores = (held @ meaning[:, :, None])[:, :, 0] + (parts[2] - log_noise).take(asked)
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        error[:, 0] -= 1
        spread = np.zeros(len(true) * CLASSES, np.float32)
        np.add.at(spread, (rows * CLASSES + asked).ravel(), error.ravel())
        back = (error[:, None, :] @ held)[:, 0]
        sums = np.zeros((CONTEXT * CLASSES, WIDTH), np.float32)
        for words in before.T.astype(np.uint16):  # add up the slopes of each class, one position after another
            by_class = words.argsort(kind="stable")
            words = words[by_class]
            first = np.flatnonzero(np.diff(words.astype(np.int64), prepend=-1))
            sums[words[first]] = np.add.reduceat(back[by_class], first, axis=0)
        slopes = [sums.reshape(CONTEXT, CLASSES, WIDTH), spread.reshape(-1, CLASSES).T @ meaning,
                  np.bincount(asked.ravel(), error.ravel(), CLASSES)]
        for part, speed, slope in zip(parts, speeds, slopes, strict=True):
            speed += (slope / len(true)) ** 2
            part -= rate * slope / len(true) / np.sqrt(speed)


def _copies(parts: Parameters) -> tuple[Parameters, Parameters]:
    """Parameters to train, and the speeds they start with."""
    return [p.astype(np.float32) for p in parts], [np.full(p.shape, 1e-6, np.float32) for p in parts]


def _log_shares(parameters: Parameters, classes: np.ndarray, room: np.ndarray) -> float:
    """Sum of the normalised log10 probabilities of a text's classes in their contexts.
    ``room`` is overwritten; it has a row for each token that is scored at a time."""
    total = 0.0
    contexts = _contexts(classes) + PLACES
    for at in range(0, len(classes), len(room)):
        true = classes[at: at + len(room)]
        meaning = parameters[0].reshape(-1, WIDTH).take(contexts[at: at + len(room)], axis=0).sum(axis=1)
        scores = np.matmul(meaning, parameters[1].T, out=room[:len(true)])
        scores += parameters[2]
        own = scores[np.arange(len(true)), true].astype(np.float64)
        sums = np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32)
        total += float((own - np.log(sums.astype(np.float64))).sum())
    return total / np.log(10)


def _fit(texts: DataFrame, vocabulary) -> Parameters:
    """Learn from all tokens of ``texts``, which have ``doc_id`` and ``classes``."""
    noise = (vocabulary.value.tokens + 1) / (vocabulary.value.tokens + 1).sum()
    rng = np.random.default_rng(3)
    start = [rng.normal(0, 0.1, (CONTEXT, CLASSES, WIDTH)), rng.normal(0, 0.1, (CLASSES, WIDTH)), np.log(noise)]
    sample = sample_rows(texts, "doc_id", SAMPLE_TEXTS).select("classes").toArrow().column(0)
    first, speeds = _copies(start)
    if not len(sample):
        return first
    held = [np.frombuffer(t.as_py(), np.int16) for t in sample]
    _train(first, speeds, np.concatenate([_contexts(t) for t in held]), np.concatenate(held), noise, 0.1)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on all tokens of this task's texts; give every number with the tokens behind it."""
        parts, speeds = _copies(first)
        held, waiting, n = [], 0, 0
        for text in chain((t for batch in batches for t in batch.column(0)), [None]):  # None: the end
            if text is not None:
                held.append(np.frombuffer(text.as_py(), np.int16))
                waiting += len(held[-1])
            if waiting >= SHUFFLED or (text is None and waiting):
                _train(parts, speeds, np.concatenate([_contexts(t) for t in held]), np.concatenate(held), noise, 0.02)
                held, waiting, n = [], 0, n + waiting
        if n:
            flat = np.concatenate([p.ravel() for p in parts]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))],
                                             ["place", "weighted", "n"])

    sums = texts.select("classes").mapInArrow(refine, "place long, weighted double, n long").groupBy("place").agg(
        (F.sum("weighted") / F.sum("n")).alias("mean")).toArrow()  # one row per number of the model
    if not sums.num_rows:
        return first
    flat = np.zeros(sum(p.size for p in first), np.float32)
    flat[sums.column("place").to_numpy()] = sums.column("mean").to_numpy()
    return [part.reshape(p.shape) for part, p in zip(np.split(flat, np.cumsum([p.size for p in first])[:-1]), first, strict=True)]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) by a model learned from those rows
    for which ``learn`` is true.

    Words count without regard to the case of A-Z; each text ends in one more token, so a
    NULL or empty text has one. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability by single-word
    counts with one added) and ``score`` (log10 probability by the model). One row per row.
    """
    counts = stored(_count(docs.where(learn)), "word-counts")
    context = docs.sparkSession.sparkContext
    vocabulary = context.broadcast(Vocabulary(counts))
    known = vocabulary.value

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of each text's tokens, what their counts add up to, and the words outside the head."""
        for batch in batches:
            tokens = Tokens()
            texts = [tokens.read(text.as_py()) for text in batch.column(2)]
            words, spelled = tokens.hashes()
            classes, n = vocabulary.value.look_up(words, spelled)
            classes, known, logs = classes.astype(np.int16), n > 0, np.log10(n + 1)
            rows = [(len(t), int(known[t].sum()), float(logs[t].sum()), classes[t].tobytes(), words[t[~known[t]]]) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64()))))],
                ["doc_id", "learn", "n_tokens", "n_head", "counts", "classes", "rare"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), text_bytes()).mapInArrow(
        classify, "doc_id long, learn boolean, n_tokens long, n_head long, counts double, classes binary, rare array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "token-classes")
    parameters = context.broadcast(_fit(rows.where("learn"), vocabulary))

    @F.pandas_udf("double")
    def shares(texts: pd.Series) -> pd.Series:
        classes_room = np.log10(vocabulary.value.tokens + vocabulary.value.distinct + 1)  # one more word of each class, for unseen ones
        room = np.empty((BATCH // 2, CLASSES), np.float32)
        found = (np.frombuffer(t, np.int16) for t in texts)
        return pd.Series([_log_shares(parameters.value, c, room) - float(classes_room[c].sum()) for c in found], dtype=float)

    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy(F.col("row").alias("of")).agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"))
    sums = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    base = float(np.log10(max(known.total + known.size + 1, 1)))
    scored = rows.select("doc_id", "row", "n_tokens", "n_head", "counts", shares("classes").alias("shares"))
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), (sums - F.col("n_tokens") * base).alias("base_score"),
        (sums + F.col("shares")).alias("score"))
