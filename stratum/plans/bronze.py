"""Raw to bronze: typed ingest of raw JSON Lines files with lineage.

Each non-blank line becomes one bronze row with the declared fields, the
malformed text in ``_corrupt_record``, the file's name, one ingest time for
the whole write, a load date and the run id. The rows of a load become visible
all at once. A file that has been loaded is skipped, whatever date its rows were
stamped with, so the ingest can be re-run or restarted after a stop at any point:
no row is lost and none is added twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratum import schemas
from stratum.functions import load_date_from_path
from stratum.sources import filesystem, landing
from stratum.sources.filelog import FileLog

FROM_PATH = "FROM_PATH"
STATIC = "STATIC"
CURRENT_DATE = "CURRENT_DATE"
LOAD_DATE_MODES = (FROM_PATH, STATIC, CURRENT_DATE)


def check_load_date_mode(mode: str, value: str | None) -> None:
    """Fails before any data is read: an unknown mode, or STATIC without a value."""
    if mode not in LOAD_DATE_MODES:
        raise ValueError(f"unknown load date mode {mode!r}; expected one of {', '.join(LOAD_DATE_MODES)}")
    if mode == STATIC and not value:
        raise ValueError("STATIC load date mode needs a non-empty load date value")


def load_date_column(mode: str, value: str | None, clock: dt.datetime) -> Column:
    check_load_date_mode(mode, value)
    if mode == FROM_PATH:
        return load_date_from_path(F.col("file_path"))
    if mode == STATIC:
        return F.lit(value)
    return F.lit(_utc(clock).date().isoformat())


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def lineage(run_id: str, clock: dt.datetime, mode: str = FROM_PATH, value: str | None = None) -> dict[str, Column]:
    return {
        "source_file_name": F.col("file_name"),
        "ingestion_timestamp": F.lit(_utc(clock)).cast("timestamp"),
        "load_date": load_date_column(mode, value, clock),
        "pipeline_run_id": F.lit(run_id),
    }


def bronze_orders_from_lines(lines: DataFrame, run_id: str, clock: dt.datetime,
                             mode: str = FROM_PATH, value: str | None = None) -> DataFrame:
    cols = schemas.names(schemas.BRONZE_ORDERS)
    return landing.parse_orders(lines).withColumns(lineage(run_id, clock, mode, value)).select(*cols)


def bronze_products_from_lines(lines: DataFrame, run_id: str, clock: dt.datetime,
                               mode: str = FROM_PATH, value: str | None = None) -> DataFrame:
    cols = schemas.names(schemas.BRONZE_PRODUCTS)
    return landing.parse_products(lines).withColumns(lineage(run_id, clock, mode, value)).select(*cols)


BRONZE_TABLES = {
    "orders": (bronze_orders_from_lines, schemas.BRONZE_ORDERS),
    "products": (bronze_products_from_lines, schemas.BRONZE_PRODUCTS),
}


def ingest(spark: SparkSession, src: str, dst: str, kind: str, run_id: str, clock: dt.datetime,
           mode: str = FROM_PATH, value: str | None = None, skip_stored: bool = True) -> DataFrame:
    """Append the records of every new file under ``src`` to the bronze table at
    ``dst``, partitioned by load date. Returns the appended rows' plan. Files that
    the table's file log names are listed but not read.

    ``kind`` is 'orders' or 'products'. Paths are taken relative to ``src``,
    so folder names above the raw files never affect the load date."""
    check_load_date_mode(mode, value)
    if kind not in BRONZE_TABLES:
        raise ValueError(f"unknown raw table kind {kind!r}")
    typed, schema = BRONZE_TABLES[kind]
    log = FileLog(spark, dst, schema)
    files = landing.list_files(spark, src)
    earlier = files.limit(0)
    if skip_stored:
        files, earlier = log.new_files(files)
    # One short row per new file: the reader needs their paths, and a file that lands from now on waits for the next run.
    new = files.collect()
    rows = typed(landing.read_files(spark, src, [f.path for f in new]), run_id, clock, mode, value)
    if new or not filesystem.exists(spark, dst):
        log.append(rows, spark.createDataFrame(new, files.schema).unionByName(earlier), run_id)
    return rows


def raw_to_bronze(spark: SparkSession, orders_src: str, products_src: str, orders_dst: str,
                  products_dst: str, run_id: str, clock: dt.datetime, mode: str = FROM_PATH,
                  value: str | None = None, skip_stored: bool = True) -> None:
    """Ingest orders, then products."""
    check_load_date_mode(mode, value)
    ingest(spark, orders_src, orders_dst, "orders", run_id, clock, mode, value, skip_stored)
    ingest(spark, products_src, products_dst, "products", run_id, clock, mode, value, skip_stored)
