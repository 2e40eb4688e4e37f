"""The silver change feed, and gold brought up to date from it.

Whoever corrects curated orders records in the same change of the tables how each order
read before and after. Gold remembers which records it has taken in, so a run that stops
between silver and gold is completed by the next call of ``update_gold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from stratum import schemas
from stratum.operators.aggregates import countable_rows
from stratum.operators.dedup import split_by_hash
from stratum.plans import gold
from stratum.sources import commits, storage
from stratum.sources.commits import Change

_SHOWN = ["order_date", "category", "quantity", "order_amount", "order_status", "load_date"]
_COMPARED = [c for c in schemas.names(schemas.CURATED_ORDERS) if c not in ("order_id", "pipeline_run_id")]
FEED = StructType([
    schemas.CURATED_ORDERS["order_id"], schemas.T.StructField("change", schemas.T.StringType()),
    *(schemas.T.StructField(f"{side}_{c}", schemas.CURATED_ORDERS[c].dataType) for c in _SHOWN for side in ("old", "new"))])
TAKEN = StructType().add("folder", "string")


def feed_path(curated_path: str) -> str:
    return f"{curated_path.rstrip('/')}_changes"


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hashes of the order ids that don't have one and the same row on both sides."""
    row = F.xxhash64("order_id", *_COMPARED, *(F.col(c).isNull() for c in _COMPARED)).alias("row")
    both = 1 + (1 << 32)  # one row before, one after
    rows = [df.select(F.xxhash64("order_id").alias("id"), row, F.when(F.col("order_id").isNotNull(), F.lit(n)).otherwise(F.lit(0)).cast("long").alias("n"))
            for df, n in ((before, 1), (after, 1 << 32))]
    return rows[0].unionAll(rows[1]).groupBy("id").agg(F.bit_xor("row").alias("row"), F.sum("n").alias("n")).where(
        (F.col("row") != 0) | (F.col("n") != both)).select("id")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per order whose curated row differs: 'insert', 'update' or 'delete', with its
    values before and after. The run that wrote a row makes no difference."""
    # Most orders stay as they are: only hashes of these are moved.
    differing = _differing(before, after)
    before, after = (split_by_hash(df, "order_id", differing)[1] for df in (before, after))
    # A hash stands for the columns that the feed doesn't show, so they needn't be moved. Hashes skip NULLs: these are marked.
    rest = [c for c in _COMPARED if c not in _SHOWN]
    unshown = F.xxhash64(*rest, *(F.col(c).isNull() for c in rest)).alias("unshown")
    old, new = (df.select("order_id", F.struct(*_SHOWN, unshown).alias(side)) for df, side in ((before, "old"), (after, "new")))
    changed = old.join(new, "order_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return changed.select("order_id", kind.alias("change"), *(F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in _SHOWN for s in ("old", "new")))


def record(change: Change, curated_path: str) -> None:
    """Add to ``change``, which has written new curated orders, what it changes in them."""
    before = storage.read_layer(change.spark, curated_path, schemas.CURATED_ORDERS, missing_ok=True)
    after = storage.read_folders(change.spark, curated_path, schemas.CURATED_ORDERS, change.folders[curated_path.rstrip("/")])
    change.append(row_changes(before, after), feed_path(curated_path))


def read_feed(spark: SparkSession, curated_path: str) -> DataFrame:
    """All recorded changes of the curated orders at ``curated_path``."""
    return storage.read_layer(spark, feed_path(curated_path), FEED, missing_ok=True)


def update_gold(spark: SparkSession, curated_path: str, daily_path: str, category_path: str,
                database: str | None = None) -> list:
    """Recompute the order dates that changes of silver have touched since the last call, and
    return them. Dates left without orders become empty. A stopped call can be repeated:
    the changes count as taken in once both gold tables are written."""
    feed, taken = feed_path(curated_path), f"{category_path.rstrip('/')}_taken"
    done = {r.folder for r in storage.read_layer(spark, taken, TAKEN, missing_ok=True).collect()}  # one row per change of silver
    waiting = [f for f in commits.folders_of(spark, feed) or [] if f not in done]
    if not waiting:
        return []
    changes = storage.read_folders(spark, feed, FEED, waiting)
    dates = changes.select(F.explode(F.array("old_order_date", "new_order_date")).alias("day")).where("day is not null").distinct()
    touched = sorted(r.day for r in dates.collect())  # calendar days
    if touched:
        curated = gold.read_curated(spark, curated_path)
        gold.write_gold(curated, daily_path, category_path, dates=touched, database=database)
        left = {r.order_date for r in countable_rows(curated).where(F.col("order_date").isin(touched)).select("order_date").distinct().collect()}
        for path, schema in ((daily_path, schemas.DAILY_PRODUCT_SALES), (category_path, schemas.CATEGORY_SALES)):
            storage.clear_partitions(spark, path, schema, "order_date", [str(d) for d in touched if d not in left])
    change = Change(spark)
    change.append(spark.createDataFrame([(f,) for f in waiting], TAKEN), taken)
    change.commit()
    return touched
