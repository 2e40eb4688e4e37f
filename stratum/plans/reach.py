"""How many different customers a category reaches, from small daily summaries.

Distinct counts of days don't add up, so each order date and category keeps a sketch of
its customers beside the gold tables. Sketches can be merged: any period is answered from
them, within about 2%, without reading orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stratum import schemas
from stratum.operators.aggregates import countable_rows
from stratum.sources import storage

SUMMARIES = StructType([schemas.CATEGORY_SALES["order_date"], schemas.CATEGORY_SALES["category"],
                        StructField("customers", BinaryType())])
SKETCH_SIZE = 12  # log2 of a sketch's registers: 4 KB at most


def customer_summaries(curated: DataFrame) -> DataFrame:
    """A sketch of the customers of each order date and category that gold has."""
    return countable_rows(curated).groupBy("order_date", "category").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def write_customer_summaries(curated: DataFrame, path: str, dates: list[dt.date] | None = None) -> None:
    """Store the summaries of all order dates, or replace those of ``dates`` alone."""
    rows = curated if dates is None else curated.where(F.col("order_date").isin(list(dates)))
    storage.overwrite_partitioned(customer_summaries(rows), path, "order_date", dynamic=dates is not None)


def read_customer_summaries(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_layer(spark, path, SUMMARIES)


def rolling_customers(summaries: DataFrame, days: int) -> DataFrame:
    """``approx_customers`` in the ``days`` days that end on each order date, per category
    that sold on that date."""
    ends = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    spread = summaries.select("category", "customers", F.col("order_date").alias("sold"), ends.alias("order_date"))
    merged = spread.groupBy("order_date", "category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"), F.max("sold").alias("last_sold"))
    return merged.where("last_sold = order_date").drop("last_sold")
