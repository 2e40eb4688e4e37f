"""Left lookup join of facts to a dimension with one row per key.

Spark chooses the join strategy from the dimension's size: it broadcasts a
side only when its estimated or, under adaptive execution, measured size is
below the broadcast threshold, and otherwise shuffles both sides. For the
shuffled case, fact keys that hold a large share of the rows are salted over
several tasks and the matching dimension rows are replicated to each salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_SALTS = 32


def lookup_left_join(fact: DataFrame, dim: DataFrame, key: str, defaults: dict[str, str] | None = None,
                     hot: list | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Every fact row once, with the dimension's columns for an exact key
    match; unmatched rows take ``defaults`` for the named columns."""
    defaults = defaults or {}
    dim_cols = [c for c in dim.columns if c != key]
    if hot:
        k = F.col(key)
        row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
        fact_s = fact.withColumn("_salt", F.when(k.isin(hot), F.pmod(row_hash, F.lit(salts)).cast("int")).otherwise(F.lit(0)))
        # Hot keys are at most a bounded list, so replicating their dimension
        # rows ``salts`` times adds at most len(hot) * salts rows.
        replicas = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        dim_s = dim.withColumn("_salt", F.explode(replicas))
        joined = fact_s.join(dim_s, [key, "_salt"], "left").drop("_salt")
    else:
        joined = fact.join(dim, key, "left")
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in dim_cols}
    return joined.withColumns(fills) if fills else joined
