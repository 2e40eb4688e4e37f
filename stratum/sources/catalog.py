"""Registering gold folders as named, partitioned catalog tables.

A table created over an existing partitioned folder lists no partitions until
they are recovered, so registration always recovers them, and so must every
later gold write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratum import schemas

GOLD_TABLES = ["daily_product_sales", "category_sales"]


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_col: str) -> None:
    """(Re)create ``name`` as an external Parquet table over ``path`` and recover
    its partitions. Dropping an external table never deletes its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet PARTITIONED BY ({partition_col}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Make ``name`` list the partitions its folder has now, no more and no fewer."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def refresh_gold(spark: SparkSession, database: str) -> None:
    for table in GOLD_TABLES:
        refresh_partitions(spark, f"{database}.{table}")


def register_gold(spark: SparkSession, database: str, daily_path: str, category_path: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    register_table(spark, f"{database}.daily_product_sales", daily_path, schemas.DAILY_PRODUCT_SALES, "order_date")
    register_table(spark, f"{database}.category_sales", category_path, schemas.CATEGORY_SALES, "order_date")


def run_sql(spark: SparkSession, text: str, database: str | None = None) -> DataFrame:
    """Run SQL text as it is; tables named without a database are those of ``database``."""
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(before)
