"""Every version of each product, with the period in which it applied.

The history is stored in two partitions: periods that have ended, to which loads only
add, and current ones, one per product, which each load replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from stratum.plans import silver
from stratum.sources import storage
from stratum.sources.commits import Change

DETAILS = ["product_name", "category", "brand"]
HISTORY = StructType()
for _name in ["product_id", *DETAILS, "valid_from", "valid_to", "last_load_date"]:
    HISTORY.add(_name, StringType())
HISTORY.add("is_current", BooleanType())


class EarlierLoad(ValueError):
    """Records of a load that the history has already passed: build it anew from all loads."""


def _last_of_each_load(bronze_products: DataFrame) -> DataFrame:
    record = F.struct("source_file_name", "ingestion_timestamp", *DETAILS)
    return (silver.complete_products(bronze_products).groupBy("product_id", "load_date").agg(F.max(record).alias("last"))
            .select("product_id", F.col("load_date").alias("valid_from"), *(f"last.{c}" for c in DETAILS),
                    F.col("load_date").alias("last_load_date")))


def _periods(versions: DataFrame) -> DataFrame:
    """Join versions that follow each other without a change, and end each where the next begins."""
    product = Window.partitionBy("product_id")
    in_order = product.orderBy(F.col("valid_from").asc_nulls_first())
    details = F.struct(*DETAILS)
    changed = (versions.withColumns({"before": F.lag(details).over(in_order), "last_load_date": F.max("last_load_date").over(product)})
               .where(~F.col("before").eqNullSafe(details)))
    ended = changed.withColumn("valid_to", F.lead("valid_from").over(in_order))
    return ended.withColumn("is_current", F.col("valid_to").isNull()).select(HISTORY.names)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_layer(spark, path, HISTORY, missing_ok=True)


def add_products(spark: SparkSession, bronze_products: DataFrame, path: str) -> None:
    """Take the product records of one or more new loads into the history at ``path``.

    A period begins on the load date of its version (NULL if unknown) and ends on that of the
    next. Of several records with the same load date the last one counts. A load must be later
    than those that the history has of the same product, else ``EarlierLoad`` is raised."""
    current = read_history(spark, path).where("is_current")
    arrived = _last_of_each_load(bronze_products)
    known = current.select("product_id", F.col("last_load_date").alias("known_until"))
    late = arrived.join(known, "product_id").where("valid_from is null or valid_from <= known_until")
    if not late.isEmpty():
        raise EarlierLoad(f"records of product {late.first().product_id} come from a load before its last")
    periods = _periods(current.select(arrived.columns).unionByName(arrived)).checkpoint()
    change = Change(spark)
    change.append(periods.where("not is_current"), path, "is_current", rebalance=True)
    change.replace_partitions(periods.where("is_current"), path, "is_current")
    change.commit()
