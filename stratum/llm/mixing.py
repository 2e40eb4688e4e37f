"""Mix sources to target weights, counted in words.

Every document first gets the whole copies that are certain, the same for all
documents of a source with equal appeal. The rest of a source's target is filled by
Pareto order sampling: documents are ranked by random odds divided by their inclusion
odds and taken in that order until the words are reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import broadcast_if_small, stored
from stratum.llm.words import word_count

BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` to ``source`` and ``source_size`` (one row per source).

    The targets share the sum of all sizes by weight. None is above ``max_repeats``
    times its source's size; what is cut off is shared again among the others.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    caps = sizes.withColumn("w", F.get(cycle, place % len(weights))).withColumn("most", F.col("source_size") * max_repeats)
    by_need = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("w").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = caps.withColumn("level", (F.sum("source_size").over(every) - before) / after)
    # the level at the first source that stays under its limit holds for all after it
    level = F.min(F.when(F.col("level") * F.col("w") <= F.col("most"), F.struct(F.col("most") / F.col("w"), "level"))).over(every)
    return levels.select("source", "source_size", F.least(
        F.col("most").cast("double"), F.coalesce(level["level"] * F.col("w"), F.col("most").cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                appeal: Column | None = None, seed: int = 1, output: str = "mix") -> DataFrame:
    """Add the struct column ``output``: ``size`` (words), ``source_size``, ``target`` (both
    of the document's source) and ``copies``, from 0 to ``max_repeats``.

    Sources take their weights in code-point order, NULL last, the weights repeating.
    Whole documents are taken, so a source's words come near its target, not always
    up to it. ``appeal`` is a positive number per document that its
    expected copies are in proportion to; by default all are equal. Reruns agree, and
    rows equal in ``doc_id`` and text are taken alike. NULL and empty texts have no words
    and no effect on the sizes. All rows and other columns stay, whatever their copies.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    luck = (F.shiftrightunsigned(key, 12) + 0.5) / float(1 << 52)
    # the documents' own columns wait inside one, so that their names meet no others
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "source", word_count().alias("_size"),
                         luck.alias("_luck"), (F.lit(1.0) if appeal is None else appeal).alias("_appeal"))
    rows = stored(marked.select("source", "_size", "_luck", "_appeal"), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("_size").alias("source_size"), F.sum(F.col("_size") * F.col("_appeal")).alias("_pull"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats).withColumnRenamed("source", "_source")
    rates = targets.join(sources.select("source", "_pull"), F.col("_source").eqNullSafe(F.col("source"))).select(
        "_source", "source_size", "target", F.when(F.col("_pull") > 0, F.col("target") / F.col("_pull")).otherwise(0.0).alias("_rate"))
    rates = stored(rates, "mix-rates")

    def ranked(df: DataFrame, by: DataFrame) -> DataFrame:
        """Certain copies, and the place in the Pareto order as a number from 0 to 1."""
        expected = F.least(F.col("_rate") * F.col("_appeal"), F.lit(float(max_repeats)))
        df = df.join(broadcast_if_small(by), df.source.eqNullSafe(by._source), "left").withColumn("_certain", F.floor(expected))
        odds = (expected - F.col("_certain")) / (1 - expected + F.col("_certain"))
        rank = F.col("_luck") / (1 - F.col("_luck")) / odds
        return df.withColumn("_rank", F.when(odds > 0, rank / (1 + rank)))

    order = stored(ranked(rows, rates).select("_source", "_size", "_certain", "_rank", "target"), "mix-order")
    certain = order.groupBy("_source").agg(
        (F.first("target") - F.sum(F.col("_certain") * F.col("_size"))).alias("_left"))
    order = order.where("_rank is not null").select("_source", "_size", "_rank")
    cuts = stored(_cut_ranks(order, stored(certain, "mix-certain"), 1.0), "mix-cuts")
    limits = rates.join(cuts.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")
    # A long document may not fit any more: smaller ones after it fill the gap.
    gaps = order.join(broadcast_if_small(cuts.withColumnRenamed("_source", "_of")), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    gap = gaps.groupBy("_source").agg((F.first("_left") - F.coalesce(
        F.sum(F.when(F.col("_rank") <= F.col("_cut"), F.col("_size"))), F.lit(0))).alias("_gap"))
    gap = stored(gap, "mix-gaps").withColumnRenamed("_source", "_in")
    after = gaps.join(broadcast_if_small(gap), F.col("_source").eqNullSafe(F.col("_in"))).where("_rank > _cut and _size <= _gap")
    fill = _cut_ranks(after.select("_source", "_size", "_rank"), gap.select(F.col("_in").alias("_source"), F.col("_gap").alias("_left")), 0.5)
    fill = fill.select(F.col("_source").alias("_in"), F.col("_left").alias("_gap"), F.col("_cut").alias("_fill"))
    limits = limits.join(fill, F.col("_source").eqNullSafe(F.col("_in")), "left").drop("_in", "_left")
    taken = (F.col("_rank") <= F.col("_cut")) | (F.col("_rank") <= F.col("_fill")) & (F.col("_size") <= F.col("_gap"))
    copies = F.col("_certain") + F.when(taken, 1).otherwise(0)
    return ranked(marked, stored(limits, "mix-limits")).withColumn(output, F.struct(
        F.col("_size").alias("size"), F.col("source_size").alias("source_size"), F.col("target").alias("target"),
        copies.cast("int").alias("copies"))).select(*(F.col(f"_doc.`{c}`") for c in docs.columns if c != output), output)


def _cut_ranks(order: DataFrame, left: DataFrame, share: float) -> DataFrame:
    """The last rank to take in each source (``_cut``) so that its words reach ``_left``:
    the last document is taken if a ``share`` of it still fits.

    Sums over fine slices of the ranks find the slice where the words are reached; only
    that slice's rows are put in order, so a large source is never ordered in one task.
    """
    part, slices = order.withColumn("_slice", F.lit(0)), left
    for scale in (BUCKETS, BUCKETS**2):
        part = part.withColumn("_slice", F.floor(F.col("_rank") * scale))
        sums = part.groupBy("_source", "_slice").agg(F.sum("_size").alias("words"))
        slices = slices.withColumnsRenamed({"_source": "_of"})
        running = F.sum("words").over(Window.partitionBy("_source").orderBy("_slice"))
        found = sums.withColumn("_upto", running).join(
            broadcast_if_small(slices), F.col("_source").eqNullSafe(F.col("_of"))).where("_upto >= _left")
        first = found.groupBy("_source").agg(F.min(F.struct("_slice", (F.col("_left") - F.col("_upto") + F.col("words")).alias("_left"))).alias("s"))
        first = stored(first.select("_source", "s.*"), "mix-slices")
        slices = first.select("_source", "_left")
        at = first.select(F.col("_source").alias("_of"), F.col("_slice").alias("_in"))
        part = part.join(broadcast_if_small(at), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_in"))).drop("_of", "_in")
    upto = F.sum("_size").over(Window.partitionBy("_source").orderBy("_rank"))
    last = part.withColumn("_upto", upto).join(broadcast_if_small(slices.withColumnRenamed("_source", "_of")),
                                               F.col("_source").eqNullSafe(F.col("_of")))
    start = F.min(F.col("_slice")).cast("double") / BUCKETS**2
    cut = last.groupBy("_source").agg(
        F.coalesce(F.max(F.when(F.col("_upto") - F.col("_size") * (1 - share) <= F.col("_left"), F.col("_rank"))), start).alias("_cut"))
    # where even all documents don't reach the words, take them all
    return left.join(cut.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")), "left").select(
        "_source", "_left", F.coalesce("_cut", F.lit(1.0)).alias("_cut"))
