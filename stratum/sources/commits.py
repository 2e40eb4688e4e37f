"""Changes of stored tables that take effect whole or not at all.

A ``Change`` writes new rows to hidden folders beside those that a table has. It then
writes, for each table, a list of the folders that the table consists of from now on, and
last one empty file, the seal. Readers take the newest list whose seal exists, so all
tables of a change switch at once, and what a stopped change has written stays unseen.
Files are never changed or removed: who began to read before the switch finishes on the
old ones.

    <table>/_data/stratum_change=<id>/<column>=<value>/part-...   new rows
    <table>/_lists/<number>-<id>                          path of the seal, then the folders
    <table>/_seals/<id>                                   in the first table of a change

A table that was filled without changes is read as it is, and keeps its files when the
first change comes. One writer may change a table at a time; a second one fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.sources import filesystem

DATA, LISTS, SEALS = "_data", "_lists", "_seals"


class ConcurrentChange(RuntimeError):
    """Another writer has changed the table since this change began."""


def _newest(spark: SparkSession, table: str) -> tuple[str, list[str] | None]:
    """Name of the newest sealed list and the folders in it; None without any list."""
    for name in sorted(filesystem.names(spark, f"{table}/{LISTS}"), reverse=True):
        seal, *folders = filesystem.read_lines(spark, f"{table}/{LISTS}/{name}") or [""]
        if seal and filesystem.exists(spark, seal):
            return name, folders
    return "", None


def partition_of(folder: str) -> str:
    """Column and value that a partition's folder stands for."""
    return unquote(folder.rsplit("/", 1)[-1])


def folders_of(spark: SparkSession, table: str) -> list[str] | None:
    """The folders, relative to the table's own, that make up the table now. None if the
    table has never been changed by a ``Change``."""
    return _newest(spark, table.rstrip("/"))[1]


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of replaced rows and of stopped changes. They may be removed once no reader
    is left that began before the last change, and while no change is under way."""
    table = table.rstrip("/")
    live = {f.split("/")[1] for f in folders_of(spark, table) or [] if f.startswith(DATA)}
    return [f"{table}/{DATA}/{name}" for name in sorted(filesystem.names(spark, f"{table}/{DATA}") - live)]


def _plain_folders(spark: SparkSession, table: str) -> list[str]:
    """What a table filled without changes consists of."""
    if not filesystem.has_data_files(spark, table):
        return []
    parts = sorted(n for n in filesystem.names(spark, table) if "=" in n and not n.startswith(("_", ".")))
    return parts or ["."]


class Change:
    """New rows for one or more tables, which readers see after ``commit``."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.id = spark, uuid.uuid4().hex
        self.began: dict[str, str] = {}  # newest list of each table when this change first touched it
        self.folders: dict[str, list[str]] = {}

    def _write(self, rows: DataFrame, table: str, partition_col: str | None, rebalance: bool) -> tuple[list[str], int]:
        if table not in self.folders:
            self.began[table], found = _newest(self.spark, table)
            self.folders[table] = _plain_folders(self.spark, table) if found is None else found
        name = f"{DATA}/stratum_change={uuid.uuid4().hex}"
        if rebalance and partition_col:
            rows = rows.hint("rebalance", partition_col)
        counted = Observation()
        writer = rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd")
        (writer.partitionBy(partition_col) if partition_col else writer).parquet(f"{table}/{name}")
        parts = [name]
        if partition_col:
            parts = sorted(f"{name}/{n}" for n in filesystem.names(self.spark, f"{table}/{name}") if n.startswith(f"{partition_col}="))
        return parts, counted.get.get("rows", 0)

    def append(self, rows: DataFrame, table: str, partition_col: str | None = None, rebalance: bool = False) -> int:
        """Add rows to a table; returns how many."""
        table = table.rstrip("/")
        parts, n = self._write(rows, table, partition_col, rebalance)
        self.folders[table] = self.folders[table] + parts
        return n

    def replace(self, rows: DataFrame, table: str, partition_col: str | None = None, rebalance: bool = True) -> int:
        """Let a table consist of ``rows`` alone; returns how many there are. Rows that are
        already gathered by partition need no ``rebalance``."""
        table = table.rstrip("/")
        self.folders[table], n = self._write(rows, table, partition_col, rebalance)
        return n

    def replace_partitions(self, rows: DataFrame, table: str, partition_col: str, also: Iterable[str] = ()) -> int:
        """Replace the partitions that ``rows`` has, and those with the values in ``also``,
        which are left empty if ``rows`` has none of theirs; returns the number of rows."""
        table = table.rstrip("/")
        parts, n = self._write(rows, table, partition_col, rebalance=True)
        if "." in self.folders[table]:
            raise ValueError(f"{table} is not partitioned")
        gone = {partition_of(p) for p in parts} | {f"{partition_col}={value}" for value in also}
        self.folders[table] = [f for f in self.folders[table] if partition_of(f) not in gone] + parts
        return n

    def commit(self) -> None:
        """Make all rows of this change visible at once."""
        seal = None
        for table, folders in self.folders.items():
            if _newest(self.spark, table)[0] != self.began[table]:
                raise ConcurrentChange(table)
            seal = seal or f"{table}/{SEALS}/{self.id}"
            number = 1 + max((int(n.split("-")[0]) for n in filesystem.names(self.spark, f"{table}/{LISTS}")), default=0)
            filesystem.write_lines(self.spark, f"{table}/{LISTS}/{number:09d}-{self.id}", [seal, *folders])
        if seal:
            filesystem.write_lines(self.spark, seal, [])
