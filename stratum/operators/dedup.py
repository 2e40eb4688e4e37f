"""Ranking rows of a key by arrival, and keeping the first row per key.

``arrival_rank`` numbers every row of each key and keeps them all. Rows whose
key is NULL are not ranked; they are spread over tasks by a row hash so they
never pile up in one window partition. Keys that hold a large share of the
rows are ranked in blocks of fixed column values, so a single hot key is split
over many tasks and its numbering stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# A key with more rows than this is ranked block by block.
DEFAULT_HOT_ROWS = 2_000_000
# Upper bound on the number of hot keys kept on the driver.
MAX_HOT_KEYS = 10_000
_NULL_SPREAD = 4096
# 64-bit words of the bit set that stands for a list of keys.
_WORDS = 1 << 20


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int, total_rows: int | None = None) -> list[list]:
    """For each column of ``keys``, its values with more than ``hot_rows`` rows.

    One frequent-items pass names the candidates of all columns, and an exact
    count keeps the hot ones. Above ``hot_rows * MAX_HOT_KEYS`` rows, only values
    with a share of 1 / MAX_HOT_KEYS or more count as hot."""
    n = df.count() if total_rows is None else total_rows
    if n <= hot_rows:
        return [[] for _ in keys]
    found = df.select(*keys).stat.freqItems(keys, max(hot_rows / n, 1.0 / MAX_HOT_KEYS)).first()
    return [[r[0] for r in df.where(F.col(key).isin([v for v in values if v is not None]))
             .groupBy(key).count().where(F.col("count") > hot_rows).collect()]
            for key, values in zip(keys, found, strict=True)]


def arrival_rank(df: DataFrame, key: str, order: list[str | Column], rank_col: str = "dup_rank",
                 hot_rows: int | None = DEFAULT_HOT_ROWS, hot: list | None = None,
                 blocks: list[str] | None = None) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... per non-NULL key in ``order`` (ascending,
    NULLs first, as given); NULL for rows with a NULL key. Every row is kept.

    ``blocks`` names the columns that ``order`` starts with. A hot key's rows are
    ranked within each of their values, then moved up by the rows of the values
    before, so that one key is split over many tasks. Without it no key is split."""
    order_cols = [_asc(c) if isinstance(c, str) else c for c in order]
    if hot is None:
        hot = hot_keys(df, [key], hot_rows)[0] if hot_rows is not None and blocks else []
    k = F.col(key)
    salt = F.when(k.isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(_NULL_SPREAD))) \
        .otherwise(F.lit(0))
    w = Window.partitionBy(k, salt).orderBy(*order_cols)
    plain_rank = F.when(k.isNotNull(), F.row_number().over(w))
    if not hot or not blocks:
        return df.withColumn(rank_col, plain_rank)

    is_hot = F.coalesce(k.isin(hot), F.lit(False))
    cold = df.where(~is_hot).withColumn(rank_col, plain_rank)
    within = F.row_number().over(Window.partitionBy(k, *blocks).orderBy(*order_cols))
    names = {c: f"_at_{c}" for c in [key, *blocks]}
    before = Window.partitionBy(names[key]).orderBy(*[_asc(names[c]) for c in blocks]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.where(is_hot).groupBy(*[F.col(c).alias(n) for c, n in names.items()]).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()]
    hot_ranked = (df.where(is_hot).withColumn("_within", within).join(offsets, same)
                  .withColumn(rank_col, (F.col("_before") + F.col("_within")).cast("int")))
    return cold.unionByName(hot_ranked.select(*cold.columns))


def split_by_hash(df: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key surely has none of ``hashes``, all others). ``hashes`` has one column,
    with values of ``xxhash64``. They set bits in a set of fixed size that goes to every
    task, so ``df`` stays where it is, and a few other rows come with those that match."""
    spot, given = F.xxhash64(key), hashes.toDF("_spot")
    bits = (given.groupBy(F.pmod(F.shiftright("_spot", 6), F.lit(_WORDS)).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(_spot & 63 as int)))").alias("_bits")))
    marked = df.join(F.broadcast(bits), F.pmod(F.shiftright(spot, 6), F.lit(_WORDS)) == F.col("_word"), "left")
    matches = F.coalesce(F.getbit("_bits", spot.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    return marked.where(~matches).select(*df.columns), marked.where(matches).select(*df.columns)


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key surely occurs once or is NULL, all others). Only hashes of the keys
    are moved to find the repeated ones."""
    repeated = (df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_spot"))
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    return split_by_hash(df, key, repeated.select("_spot"))


def first_per_key(df: DataFrame, key: str, order: list[Column], keep: list[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the first in ``order``. Filtering the row
    number to 1 lets Spark keep only each task's local winner before the
    shuffle, so a hot key costs one row per task."""
    w = Window.partitionBy(key).orderBy(*order)
    out = (df.where(F.col(key).isNotNull())
           .withColumn("_first", F.row_number().over(w))
           .where(F.col("_first") == 1)
           .drop("_first"))
    return out.select(*keep) if keep else out
