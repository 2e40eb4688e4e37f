"""Scores by rank among all rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

BUCKETS = 64


def rank_score(df: DataFrame, measure: str, output: str, scores: int = 5) -> DataFrame:
    """Add ``output``, from 1 to ``scores``: 1 plus the whole part of ``scores`` times the
    share of rows with a smaller ``measure``. Equal rows score alike; ``measure`` is not NULL.

    Rows are first counted per value. The values are then dealt into buckets by size, each
    summed up in a task of its own, so neither many values nor a frequent one is a burden."""
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    cuts = sorted(set(values.select(F.col(measure).cast("double")).approxQuantile(measure, [i / BUCKETS for i in range(1, BUCKETS)], 0.002)))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < F.col(measure)))
    values = values.withColumn("_bucket", bucket)

    def sum_before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = values.groupBy("_bucket").agg(F.sum("_n").alias("_size"))  # BUCKETS rows at most
    offsets = sizes.select("_bucket", sum_before("_size", Window.orderBy("_bucket")).alias("_before"),
                           F.sum("_size").over(Window.partitionBy()).alias("_all"))
    within = sum_before("_n", Window.partitionBy("_bucket").orderBy(measure))
    scored = (values.withColumn("_within", within).join(F.broadcast(offsets), "_bucket")
              .select(measure, F.expr(f"int((_before + _within) * {scores} div _all) + 1").alias(output)))
    return df.join(scored, measure)
