"""Intermediate tables in the shared work folder, so that no result depends on
what a single executor holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows once and read them back: later steps start from the files."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark a table of at most ``rows`` rows for broadcast; leave a larger one to the planner."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
