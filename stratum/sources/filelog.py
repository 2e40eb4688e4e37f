"""The raw files that a table holds, so that a load reads only new ones.

A file counts as loaded by its path. The paths lie in ``<table>_loaded``, a table of its
own that changes together with the loaded one: both hold a load's files or neither does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions import load_date_from_path
from stratum.sources import filesystem, storage
from stratum.sources.commits import Change, folders_of

ENTRIES = StructType().add("file_path", "string").add("pipeline_run_id", "string")
NAMES = ["load_date", "source_file_name"]


class FileLog:
    def __init__(self, spark: SparkSession, table: str, schema: StructType) -> None:
        self.spark, self.table, self.schema = spark, table.rstrip("/"), schema
        self.log = f"{self.table}_loaded"

    def new_files(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``files``, which have ``file_path`` and ``file_name``, into those to load and
        those that a table filled without this log has: these are known by the load date in
        their path and by their name, and are to be entered with the next load."""
        if folders_of(self.spark, self.log) is not None:
            known = storage.read_layer(self.spark, self.log, ENTRIES)
            return storage.null_safe_anti_join(files, known, ["file_path"]), files.limit(0)
        if not filesystem.exists(self.spark, self.table):
            return files, files.limit(0)
        rows = storage.read_layer(self.spark, self.table, self.schema)
        named = files.withColumns({"load_date": load_date_from_path("file_path"), "source_file_name": files.file_name})
        new = storage.null_safe_anti_join(named, rows, NAMES).select(files.columns)
        return new, storage.null_safe_anti_join(files, new, ["file_path"])

    def append(self, rows: DataFrame, files: DataFrame, run_id: str) -> int:
        """Append the rows of ``files`` to the table and enter their paths, in one change.
        Returns the number of rows."""
        change = Change(self.spark)
        n = change.append(rows, self.table, "load_date")
        change.append(files.select("file_path").distinct().withColumn("pipeline_run_id", F.lit(run_id)), self.log)
        change.commit()
        return n

    def forget(self, change: Change, run_id: str) -> None:
        """Let the files that a run has loaded count as new again, once ``change`` is committed."""
        if folders_of(self.spark, self.log) is not None:
            entries = storage.read_layer(self.spark, self.log, ENTRIES)
            change.replace(entries.where(~F.col("pipeline_run_id").eqNullSafe(F.lit(run_id))), self.log)
