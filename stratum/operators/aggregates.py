"""Sales totals over any grouping keys.

A distinct count beside sums is planned by Spark as a two-level aggregation:
first per (keys, order id), then per keys, each with a partial aggregation
before its shuffle, so a group holding most rows is spread by order id
before it is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratum.operators.dedup import split_repeated

GOLD_REQUIRED = ["order_id", "order_date", "quantity", "unit_price", "order_amount"]


def countable_rows(df: DataFrame, required: list[str] = GOLD_REQUIRED) -> DataFrame:
    """Rows with every required measure present; status is not filtered.
    NaN values count as present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def round_half_up(c: Column, digits: int = 2) -> Column:
    return F.round(c, digits)


def sales_totals(df: DataFrame, keys: list[str | Column], count_type: str = "int",
                 order_col: str = "order_id", quantity_col: str = "quantity",
                 amount_col: str = "order_amount",
                 names: tuple[str, str, str] = ("total_orders", "total_quantity", "total_sales"),
                 mostly_single: bool = False) -> DataFrame:
    """Distinct orders, units and revenue (rounded half up to two places after
    summing) per group. ``count_type`` 'int' keeps the gold tables' 32-bit
    totals, so an overflowing sum raises rather than wrapping. With ``mostly_single``, for
    stored rows, ``df`` is read again to find repeated order ids. All other rows are summed
    up without being moved by order id first."""
    if mostly_single:
        single, repeated = split_repeated(df, order_col)
        measures = [F.col(quantity_col).cast("long").alias("_quantity"), F.col(amount_col).alias("_amount")]
        counted = F.col(order_col).isNotNull().cast("long").alias("_orders")
        per_order = repeated.groupBy(*keys, order_col).agg(F.sum(quantity_col).alias("_quantity"), F.sum(amount_col).alias("_amount"))
        parts = single.select(*keys, counted, *measures).unionAll(per_order.select(*keys, counted, "_quantity", "_amount"))
        return parts.groupBy(*keys).agg(
            F.sum("_orders").cast(count_type).alias(names[0]),
            F.sum("_quantity").cast(count_type).alias(names[1]),
            round_half_up(F.sum("_amount")).alias(names[2]),
        )
    qty = F.sum(quantity_col)
    return df.groupBy(*keys).agg(
        F.count_distinct(order_col).cast(count_type).alias(names[0]),
        qty.cast(count_type).alias(names[1]),
        round_half_up(F.sum(amount_col)).alias(names[2]),
    )
