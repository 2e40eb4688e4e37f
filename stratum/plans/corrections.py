"""Corrections of silver after the fact: changed rules, corrected resends, products
that arrived late, and products as they were on the order day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratum import schemas
from stratum.operators.dedup import first_per_key
from stratum.operators.enrich import lookup_left_join
from stratum.operators.quality import classify
from stratum.plans import changes, silver
from stratum.plans.flow import Lake
from stratum.sources import storage
from stratum.sources.commits import Change
from stratum.sources.filelog import FileLog

DETAILS = ["product_name", "category", "brand"]


def recheck_quarantine(classified: DataFrame, order_timestamp: Column) -> DataFrame:
    """Rejected rows with ``new_reason``, the first rule that each breaks (NULL: none)
    once order times are read by ``order_timestamp``. Copies stay copies."""
    rejected = classified.where(F.col("rejection_reason").isNotNull())
    return classify(rejected.withColumn("order_timestamp", order_timestamp), silver.order_rules(), "new_reason")


def latest_valid_copies(classified: DataFrame) -> DataFrame:
    """Of each order id, the last copy to arrive that breaks no rule but that of being a copy."""
    valid = F.col("rejection_reason").isNull() | (F.col("rejection_reason") == "DUPLICATE_ORDER_ID")
    return first_per_key(classified.where(valid), "order_id", [F.col("dup_rank").desc()])


def apply_resends(spark: SparkSession, bronze_orders_path: str, bronze_products_path: str,
                  curated_path: str, run_id: str) -> None:
    """Replace curated orders by their latest valid copies, and add orders whose first
    copy was invalid. The result follows from bronze alone, so a run can be repeated.
    The change feed gets one row per order that this changes."""
    orders = silver.read_bronze_orders(spark, bronze_orders_path).select(*silver.BRONZE_ORDER_COLUMNS)
    hot_ids, hot_products = silver.hot_order_keys(orders)
    latest = latest_valid_copies(silver.classify_orders(orders, hot=hot_ids))
    lookup = silver.product_lookup(silver.read_bronze_products(spark, bronze_products_path))
    change = Change(spark)
    change.replace(silver.curate(latest, lookup, run_id, hot=hot_products, by_load=True), curated_path, "load_date", rebalance=False)
    changes.record(change, curated_path)
    change.commit()


def repair_unknown_products(spark: SparkSession, curated_path: str, bronze_products: DataFrame) -> DataFrame:
    """Give curated orders stored without product details those that have arrived since.
    Rewrites only the load dates of such orders, records what changes in the change feed,
    and returns the repaired orders."""
    curated = storage.read_layer(spark, curated_path, schemas.CURATED_ORDERS)
    unknown = (F.col("product_name") == silver.UNKNOWN) & (F.col("category") == silver.UNKNOWN) & (F.col("brand") == silver.UNKNOWN)
    lookup = silver.product_lookup(bronze_products)
    repaired = curated.where(unknown).drop(*DETAILS).join(lookup, "product_id").select(*curated.columns)
    loads = F.broadcast(repaired.select(F.col("load_date").alias("_load")).distinct())  # calendar days
    held = curated.join(loads, F.col("load_date").eqNullSafe(F.col("_load")), "left_semi")
    # Only orders without details are looked up; the others stay where they are.
    renamed = lookup.withColumnsRenamed({c: f"_{c}" for c in DETAILS})
    looked_up = held.where(unknown).join(renamed, "product_id", "left").withColumns({c: F.coalesce(f"_{c}", c) for c in DETAILS})
    rows = held.where(~F.coalesce(unknown, F.lit(False))).unionByName(looked_up.select(*curated.columns))
    change = Change(spark)
    if change.replace_partitions(rows, curated_path, "load_date"):
        changes.record(change, curated_path)
        change.commit()
    return repaired


def retract_run(spark: SparkSession, lake: Lake, run_id: str, silver_run_id: str) -> None:
    """Take back what the ingest run ``run_id`` added, as if it had never run.

    Its rows leave both bronze tables, and its files count as new again. Silver is rebuilt
    from the rows left, since other copies of an order or product may take effect now, and
    gold follows from the change feed. A stopped call can be repeated."""
    change = Change(spark)
    for table, schema in ((lake.bronze_orders, schemas.BRONZE_ORDERS), (lake.bronze_products, schemas.BRONZE_PRODUCTS)):
        rows = storage.read_layer(spark, table, schema)
        wrong = F.col("pipeline_run_id").eqNullSafe(F.lit(run_id))
        loads = [r.load_date for r in rows.where(wrong).select("load_date").distinct().collect()]  # calendar days
        if loads:
            held = F.col("load_date").isin([d for d in loads if d]) | (F.col("load_date").isNull() if None in loads else F.lit(False))
            change.replace_partitions(rows.where(held & ~wrong), table, "load_date", also=[d or storage.NULL_FOLDER for d in loads])
            FileLog(spark, table, schema).forget(change, run_id)
    change.commit()
    silver.bronze_to_silver(spark, lake.bronze_orders, lake.bronze_products, lake.curated, lake.rejected, silver_run_id,
                            record=changes.record)
    changes.update_gold(spark, lake.curated, lake.daily_product_sales, lake.category_sales)


def product_versions(bronze_products: DataFrame) -> DataFrame:
    """Per product id, its ``first`` complete record and, for each load date, the last one.

    The list grows with the number of load dates, not with that of records."""
    record = F.struct("source_file_name", "ingestion_timestamp", *DETAILS)
    daily = silver.complete_products(bronze_products).groupBy("product_id", "load_date").agg(
        F.min(record).alias("first"), F.max(record).alias("last"))
    return daily.groupBy("product_id").agg(
        F.min(F.struct("load_date", F.col("first").alias("record"))).alias("first"),
        F.sort_array(F.collect_list(F.struct("load_date", F.col("last").alias("record")))).alias("versions"))


def with_product_version(orders: DataFrame, versions: DataFrame, hot: list | None = None) -> DataFrame:
    """Adds the product details in force on ``order_date`` and ``version_load_date``: the
    last version that had arrived by then, else the first; ``UNKNOWN`` without any."""
    day = F.date_format("order_date", "yyyy-MM-dd")
    arrived = F.filter("versions", lambda v: v.load_date.isNull() | (v.load_date <= day))
    joined = lookup_left_join(orders, versions, "product_id", hot=hot)
    joined = joined.withColumn("_version", F.coalesce(F.try_element_at(arrived, F.lit(-1)), F.col("first")))
    details = {c: F.coalesce(F.col(f"_version.record.{c}"), F.lit(silver.UNKNOWN)) for c in DETAILS}
    return joined.withColumns({**details, "version_load_date": F.col("_version.load_date")}).drop("_version", "first", "versions")
