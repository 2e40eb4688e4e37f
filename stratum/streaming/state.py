"""Per-batch state folders: batch ``b`` writes ``<root>/batch=<b>``; reading the
state before batch ``b`` prunes to the earlier batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratum.sources import filesystem


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_before(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
    if not filesystem.has_data_files(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    return df.where(F.col("batch") < batch_id).drop("batch")


def read_all(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return read_before(spark, root, schema, 1 << 62)
