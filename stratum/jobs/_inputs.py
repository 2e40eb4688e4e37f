from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum import schemas
from stratum.sources.tables import read_table

RUN_ID = "run_20260408_01"


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_orders", schemas.BRONZE_ORDERS)


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_products", schemas.BRONZE_PRODUCTS)


def curated_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "curated_orders", schemas.CURATED_ORDERS)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")
