"""Jobs over the bronze tables that correct silver or look at it under other rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum import schemas
from stratum.functions import business_date, parse_strict_timestamp
from stratum.jobs._inputs import RUN_ID, bronze_orders, bronze_products
from stratum.plans import changes, corrections, gold, silver
from stratum.plans.flow import Lake
from stratum.session import new_work_dir
from stratum.sources import storage
from stratum.sources.tables import table_path

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss"
ISO_TIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """What would become of each quarantined order row if ISO order times were valid too."""
    classified = silver.classify_orders(bronze_orders(spark, root).select(*silver.BRONZE_ORDER_COLUMNS))
    either = F.coalesce(F.col("order_timestamp"), parse_strict_timestamp("order_date", ISO_TIME, ISO_TIME_SHAPE))
    return corrections.recheck_quarantine(classified, either).select(
        "order_id", "order_date", "source_file_name", "load_date", F.col("rejection_reason").alias("old_reason"), "new_reason")


def apply_corrected_resends(spark: SparkSession, root: str) -> DataFrame:
    """Builds silver, then lets corrected and updated resends take effect in it."""
    work = new_work_dir(spark, "resends")
    orders, products = table_path(root, "bronze_orders"), table_path(root, "bronze_products")
    curated = f"{work}/orders_curated"
    silver.bronze_to_silver(spark, orders, products, curated, f"{work}/rejected_orders", RUN_ID)
    corrections.apply_resends(spark, orders, products, curated, RUN_ID)
    return storage.read_layer(spark, curated, schemas.CURATED_ORDERS)


def silver_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Builds silver and gold, lets corrected and updated resends take effect in both, and
    lists how each order that this changed read before and after."""
    lake = Lake(new_work_dir(spark, "change-feed"))
    orders, products = table_path(root, "bronze_orders"), table_path(root, "bronze_products")
    silver.bronze_to_silver(spark, orders, products, lake.curated, lake.rejected, RUN_ID)
    gold.silver_to_gold(spark, lake.curated, lake.daily_product_sales, lake.category_sales, rebuild=True)
    corrections.apply_resends(spark, orders, products, lake.curated, RUN_ID)
    changes.update_gold(spark, lake.curated, lake.daily_product_sales, lake.category_sales)
    return changes.read_feed(spark, lake.curated)


def orders_with_product_version(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders with the product details that were in force on the order day."""
    orders = bronze_orders(spark, root).select(*silver.BRONZE_ORDER_COLUMNS)
    hot_ids, hot_products = silver.hot_order_keys(orders)
    accepted = silver.classify_orders(orders, hot=hot_ids).where("rejection_reason is null").select(
        "order_id", "product_id", business_date("order_timestamp").alias("order_date"))
    versions = corrections.product_versions(bronze_products(spark, root))
    return corrections.with_product_version(accepted, versions, hot=hot_products).select(
        *accepted.columns, *corrections.DETAILS, "version_load_date")
