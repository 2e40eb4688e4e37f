"""Partitioned Parquet layer tables.

Appends add files and rewrite none. A dynamic overwrite replaces only the
partitions present in the written data; a static overwrite replaces the whole
table, which is how full rebuilds drop partitions that no longer have rows.
They work in place on plain folders. A table that has been changed by a
``commits.Change`` keeps to such changes, which take effect whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stratum.sources import commits, filesystem


NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # stands for NULL in the name of a partition's folder


def _balanced(df: DataFrame, partition_col: str, rebalance: bool) -> DataFrame:
    # A rebalance on the partition column lets adaptive execution split large
    # partitions and merge small ones, so each value gets a few well-sized files
    # instead of one file per task and value.
    return df.hint("rebalance", partition_col) if rebalance else df


def _has_commits(df: DataFrame, path: str) -> bool:
    return commits.folders_of(df.sparkSession, path) is not None


def append_partitioned(df: DataFrame, path: str, partition_col: str, rebalance: bool = False) -> None:
    if _has_commits(df, path):
        change = commits.Change(df.sparkSession)
        change.append(df, path, partition_col, rebalance)
        return change.commit()
    (_balanced(df, partition_col, rebalance).write.mode("append").option("compression", "zstd")
     .partitionBy(partition_col).parquet(path))


def overwrite_partitioned(df: DataFrame, path: str, partition_col: str, dynamic: bool,
                          rebalance: bool = True) -> None:
    """Replace the table (``dynamic=False``) or only the partitions present in
    ``df`` (``dynamic=True``), other partitions keeping their files."""
    if _has_commits(df, path):
        change = commits.Change(df.sparkSession)
        (change.replace_partitions if dynamic else change.replace)(df, path, partition_col)
        return change.commit()
    (_balanced(df, partition_col, rebalance).write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(partition_col).parquet(path))


def read_folders(spark: SparkSession, path: str, schema: StructType, folders: list[str]) -> DataFrame:
    """The rows in some of a table's folders. Values in folder names get their declared
    types, so load_date stays text, and NULL partitions come back as NULL."""
    path = path.rstrip("/")
    cols = [f.name for f in schema.fields]
    found = []
    for base in (path, f"{path}/{commits.DATA}"):
        inside = [f"{path}/{f}" for f in folders if f.startswith(commits.DATA) == (base != path)]
        if inside:
            found.append(spark.read.schema(schema).option("basePath", base).parquet(*inside).select(*cols))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def read_layer(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False) -> DataFrame:
    """A whole layer table with its declared schema, as the last finished change left it.
    An empty folder gives an empty table. So does a missing one with
    ``missing_ok``, for tables that the first run creates; else it is an error."""
    path = path.rstrip("/")
    if not missing_ok and not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    folders = commits.folders_of(spark, path)
    if folders is not None:
        return read_folders(spark, path, schema, folders)
    if not filesystem.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_col: str,
                    values: list[str]) -> DataFrame:
    """Only the named partitions' folders are listed and read; the partition column
    comes from the folder names."""
    path = path.rstrip("/")
    names = [f"{partition_col}={v}" for v in values]
    folders = commits.folders_of(spark, path)
    if folders is None:
        folders = [n for n in names if filesystem.exists(spark, f"{path}/{n}")]
    return read_folders(spark, path, schema, [f for f in folders if commits.partition_of(f) in names])


def clear_partitions(spark: SparkSession, path: str, schema: StructType, partition_col: str, values: list[str]) -> None:
    """Leave the named partitions without rows, as far as the table has them."""
    rows = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition_col])).coalesce(1)
    for folder in (f"{path.rstrip('/')}/{partition_col}={v}" for v in values):
        if filesystem.exists(spark, folder):
            rows.write.mode("overwrite").parquet(folder)


def null_safe_anti_join(df: DataFrame, stored: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose values in ``cols`` do not occur in ``stored``, NULL
    matching NULL."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = e if cond is None else cond & e
    return df.join(s, cond, "left_anti")
