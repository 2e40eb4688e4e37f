"""Silver to gold: daily product sales and daily category sales.

Both tables are aggregated from curated order rows; rows lacking an order id,
date, quantity, price or amount are skipped, and every status counts. A full
rebuild replaces both tables, so dates that left silver disappear; a refresh
replaces only the order dates it recomputes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum import schemas
from stratum.operators.aggregates import countable_rows, sales_totals
from stratum.sources import catalog, storage

PRODUCT_KEYS = ["order_date", "product_id", "product_name", "category"]
CATEGORY_KEYS = ["order_date", "category"]


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_layer(spark, path, schemas.CURATED_ORDERS)


def daily_product_sales(curated: DataFrame, mostly_single: bool = False) -> DataFrame:
    return sales_totals(countable_rows(curated), PRODUCT_KEYS, mostly_single=mostly_single)


def category_sales(curated: DataFrame, mostly_single: bool = False) -> DataFrame:
    """Computed from order rows, not from the product table, so an order is
    counted once per category and unknown products pool together."""
    return sales_totals(countable_rows(curated), CATEGORY_KEYS, mostly_single=mostly_single)


def silver_to_gold(spark: SparkSession, curated_path: str, daily_path: str, category_path: str,
                   dates: list[dt.date] | None = None, rebuild: bool = False,
                   database: str | None = None) -> None:
    """Compute both gold tables, or only the order ``dates`` given, and replace the
    partitions of the order dates in the result. ``rebuild`` replaces the whole
    tables, so that order dates no longer in silver disappear. SQL sees the new order dates
    at once if ``database`` names where both tables are registered."""
    curated = read_curated(spark, curated_path)
    write_gold(curated, daily_path, category_path, dates, rebuild, database)


def write_gold(curated: DataFrame, daily_path: str, category_path: str,
               dates: list[dt.date] | None = None, rebuild: bool = False, database: str | None = None) -> None:
    if dates is not None:
        curated = curated.where(F.col("order_date").isin(list(dates)))
    storage.overwrite_partitioned(daily_product_sales(curated, True), daily_path, "order_date", dynamic=not rebuild)
    storage.overwrite_partitioned(category_sales(curated, True), category_path, "order_date", dynamic=not rebuild)
    if database:
        catalog.refresh_gold(curated.sparkSession, database)


def read_gold(spark: SparkSession, path: str, schema=schemas.CATEGORY_SALES) -> DataFrame:
    return storage.read_layer(spark, path, schema)


def refresh_dates(spark: SparkSession, curated_path: str, daily_path: str, category_path: str,
                  changed: DataFrame, database: str | None = None) -> None:
    """Recompute the order dates present in ``changed`` (such as newly appended
    curated rows) from all of silver and replace only those partitions. The
    dates, of which there are as many as calendar days, go to every task, so that
    silver needn't be moved to match them."""
    touched = F.broadcast(countable_rows(changed).select("order_date").distinct())
    curated = read_curated(spark, curated_path).join(touched, "order_date", "left_semi")
    storage.overwrite_partitioned(daily_product_sales(curated), daily_path, "order_date", dynamic=True)
    storage.overwrite_partitioned(category_sales(curated), category_path, "order_date", dynamic=True)
    if database:
        catalog.refresh_gold(spark, database)
