"""Jobs over the bronze tables: cleaning steps, ranking, classification,
the silver build and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratum import schemas
from stratum.functions import order_amount as amount_of, record_to_json as to_json_record
from stratum.jobs._inputs import RUN_ID, bronze_orders, bronze_products
from stratum.operators.aggregates import round_half_up
from stratum.operators.quality import first_missing
from stratum.plans import gold, silver
from stratum.session import new_work_dir
from stratum.sources import storage

BRONZE_COLS = silver.BRONZE_ORDER_COLUMNS


def blank_to_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order, customer and product ids with empty or all-space text as NULL."""
    df = silver.prepare_orders(bronze_orders(spark, root))
    return df.select("order_id", "customer_id", "product_id", "source_file_name", "load_date",
                     "ingestion_timestamp")


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """How each raw status normalises and whether it is accepted."""
    df = bronze_orders(spark, root).groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
    std = F.lower(F.trim("order_status"))
    return df.select("order_status", std.alias("status_std"),
                     F.when(std.isNotNull(), std.isin(*silver.ALLOWED_STATUSES)).alias("accepted"), "rows")


def parse_order_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Strict parse of each distinct order date text."""
    from stratum.functions import business_date, parse_strict_timestamp
    df = bronze_orders(spark, root).groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))
    ts = parse_strict_timestamp("order_date")
    return df.select("order_date", ts.alias("order_timestamp"), business_date(ts).alias("order_day"), "rows")


def order_amount(spark: SparkSession, root: str) -> DataFrame:
    """Declared measure types and the unrounded amount, for rows with an order id."""
    df = silver.prepare_orders(bronze_orders(spark, root)).where(F.col("order_id").isNotNull())
    return df.select("order_id", "source_file_name", F.col("quantity").cast("int").alias("quantity"),
                     F.col("unit_price").cast("double").alias("unit_price"),
                     amount_of("quantity", "unit_price").alias("order_amount"))


def record_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine payload of every bronze row."""
    df = silver.prepare_orders(bronze_orders(spark, root))
    return df.select(to_json_record(*silver.RAW_ORDER_COLUMNS).alias("raw_record"), "source_file_name", "load_date")


def duplicate_rank(spark: SparkSession, root: str) -> DataFrame:
    """Arrival number of each bronze row within its order id; NULL ids left out."""
    ranked = silver.rank_orders(silver.prepare_orders(bronze_orders(spark, root).select(*BRONZE_COLS)))
    return ranked.where(F.col("order_id").isNotNull()).select(*BRONZE_COLS, "dup_rank")


def classify_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row with the first rule it breaks, or NULL."""
    return silver.classify_orders(bronze_orders(spark, root).select(*BRONZE_COLS)) \
        .select(*BRONZE_COLS, "rejection_reason")


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per (bronze row, rule it breaks), every rule, not only the first."""
    ranked = silver.rank_orders(silver.prepare_orders(bronze_orders(spark, root).select(*BRONZE_COLS)))
    return silver.rule_breaks(ranked).select("order_id", "source_file_name", "load_date",
                                             "ingestion_timestamp", "rule")


def flagship_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """What each category sold each day, straight from dirty bronze, in memory."""
    _, curated, _ = silver.silver_frames(bronze_orders(spark, root), bronze_products(spark, root), RUN_ID)
    return gold.category_sales(curated)


def _silver_build(spark: SparkSession, root: str, run_id: str = RUN_ID) -> tuple[str, str]:
    work = new_work_dir(spark, "silver")
    curated_path, rejected_path = f"{work}/orders_curated", f"{work}/rejected_orders"
    src = f"{root.rstrip('/')}"
    silver.bronze_to_silver(spark, f"{src}/bronze_orders.parquet", f"{src}/bronze_products.parquet",
                            curated_path, rejected_path, run_id)
    return curated_path, rejected_path


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Runs the silver job into a new folder and returns the curated table."""
    curated_path, _ = _silver_build(spark, root)
    return storage.read_layer(spark, curated_path, schemas.CURATED_ORDERS)


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """Runs the silver job into a new folder and returns the quarantine table."""
    _, rejected_path = _silver_build(spark, root)
    return storage.read_layer(spark, rejected_path, schemas.REJECTED_ORDERS)


def silver_rerun_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Runs the silver and gold jobs twice into the same folders; returns curated after the second run."""
    work = new_work_dir(spark, "silver-rerun")
    src = root.rstrip("/")
    for _ in range(2):
        silver.bronze_to_silver(spark, f"{src}/bronze_orders.parquet", f"{src}/bronze_products.parquet",
                                f"{work}/orders_curated", f"{work}/rejected_orders", RUN_ID)
        gold.silver_to_gold(spark, f"{work}/orders_curated", f"{work}/daily_product_sales", f"{work}/category_sales")
    return storage.read_layer(spark, f"{work}/orders_curated", schemas.CURATED_ORDERS)


def complete_products(spark: SparkSession, root: str) -> DataFrame:
    return silver.complete_products(bronze_products(spark, root)).select(*silver.BRONZE_PRODUCT_COLUMNS)


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Earliest complete record per product id."""
    return silver.product_lookup(bronze_products(spark, root),
                                 keep=silver.PRODUCT_COLUMNS + ["load_date", "source_file_name"])


def product_dimension_latest(spark: SparkSession, root: str) -> DataFrame:
    """Most recent complete record per product id."""
    return silver.product_lookup(bronze_products(spark, root), latest=True,
                                 keep=silver.PRODUCT_COLUMNS + ["load_date", "source_file_name"])


def dropped_products(spark: SparkSession, root: str) -> DataFrame:
    """Product rows the lookup drops, with the first missing attribute."""
    raw = bronze_products(spark, root)
    prepared = silver.prepare_products(raw.withColumn("_raw_id", F.col("product_id")))
    missing = first_missing(silver.PRODUCT_COLUMNS)
    return (prepared.withColumn("missing", missing).where(F.col("missing").isNotNull())
            .select(F.col("_raw_id").alias("product_id"), "source_file_name", "load_date", "missing"))


def ignored_product_updates(spark: SparkSession, root: str) -> DataFrame:
    """Products whose later complete records differ from the winner and never apply."""
    products = bronze_products(spark, root)
    complete = silver.complete_products(products)
    winner = silver.product_lookup(products).select(
        "product_id", F.col("product_name").alias("w_name"), F.col("category").alias("w_cat"),
        F.col("brand").alias("w_brand"))
    latest = silver.product_lookup(products, latest=True).select(
        "product_id", F.col("product_name").alias("latest_name"))
    differing = (complete.join(winner, "product_id")
                 .where(~(F.col("product_name").eqNullSafe(F.col("w_name"))
                          & F.col("category").eqNullSafe(F.col("w_cat"))
                          & F.col("brand").eqNullSafe(F.col("w_brand"))))
                 .groupBy("product_id", "w_name")
                 .agg(F.count_distinct("product_name", "category", "brand").alias("ignored_versions")))
    return (differing.join(latest, "product_id")
            .select("product_id", F.col("w_name").alias("winner_name"), "latest_name",
                    F.col("ignored_versions").cast("bigint")))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return silver.classify_orders(bronze_orders(spark, root).select(*BRONZE_COLS))


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per (load date, reason), with their share of the load date's rows."""
    c = _classified(spark, root)
    per = c.groupBy("load_date", "rejection_reason").agg(F.count(F.lit(1)).alias("rows"))
    per_day = Window.partitionBy("load_date")
    return (per.withColumn("share", F.col("rows") / F.sum("rows").over(per_day))
            .where(F.col("rejection_reason").isNotNull())
            .select("load_date", "rejection_reason", "rows", "share"))


def dq_report_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected rows per (load date, file)."""
    c = _classified(spark, root)
    r = F.col("rejection_reason")
    out = c.groupBy("load_date", "source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(r.isNull(), 1)).alias("accepted"),
        F.count(r).alias("rejected"),
        F.count(F.when(r == "DUPLICATE_ORDER_ID", 1)).alias("duplicates"))
    return out.withColumn("reject_rate", F.col("rejected") / F.col("rows"))


def duplicate_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Order ids sent more than once, across which loads, and whether copies disagree."""
    df = silver.prepare_orders(bronze_orders(spark, root)).where(F.col("order_id").isNotNull())
    content = F.struct("customer_id", "product_id", "order_date", "quantity", "unit_price", "order_status")
    out = df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("load_date", "source_file_name")).alias("files"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        F.count_distinct(content).alias("_versions"))
    return (out.where(F.col("copies") > 1)
            .select("order_id", "copies", F.col("files").cast("bigint"), "first_load_date", "last_load_date",
                    (F.col("_versions") > 1).alias("conflicting")))


def lost_corrected_resends(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose first copy was invalid and whose valid resend was rejected as a duplicate."""
    c = _classified(spark, root).where(F.col("order_id").isNotNull())
    first = (c.where(F.col("dup_rank") == 1).where(F.col("rejection_reason").isNotNull())
             .select("order_id", F.col("rejection_reason").alias("first_reason"),
                     F.col("load_date").alias("first_load_date")))
    resend = (c.where(F.col("rejection_reason") == "DUPLICATE_ORDER_ID")
              .groupBy("order_id")
              .agg(F.min(F.struct(F.col("dup_rank"), F.col("load_date"))).alias("_r"))
              .select("order_id", F.col("_r.dup_rank").alias("resend_rank"),
                      F.col("_r.load_date").alias("resend_load_date")))
    return first.join(resend, "order_id").select("order_id", "first_reason", "first_load_date",
                                                 F.col("resend_rank").cast("int"), "resend_load_date")


def unknown_product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Product ids of accepted orders with no match in the product lookup."""
    orders, products = bronze_orders(spark, root), bronze_products(spark, root)
    classified = silver.classify_orders(orders.select(*BRONZE_COLS))
    accepted = classified.where(F.col("rejection_reason").isNull())
    lookup = silver.product_lookup(products).select("product_id")
    misses = accepted.join(lookup, "product_id", "left_anti")
    return misses.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        round_half_up(F.sum(amount_of("quantity", "unit_price"))).alias("sales"),
        F.min(F.to_date("order_timestamp")).alias("first_order_date"),
        F.max(F.to_date("order_timestamp")).alias("last_order_date"))


def silver_bronze_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per load date: bronze rows, curated rows, rejected rows, and whether they balance."""
    orders, products = bronze_orders(spark, root), bronze_products(spark, root)
    _, curated, rejected = silver.silver_frames(orders, products, RUN_ID)
    # One tagged union and one aggregation: NULL load dates group together.
    tagged = (orders.select("load_date", F.lit(1).alias("b"), F.lit(0).alias("c"), F.lit(0).alias("r"))
              .unionByName(curated.select("load_date", F.lit(0).alias("b"), F.lit(1).alias("c"), F.lit(0).alias("r")))
              .unionByName(rejected.select("load_date", F.lit(0).alias("b"), F.lit(0).alias("c"), F.lit(1).alias("r"))))
    out = tagged.groupBy("load_date").agg(F.sum("b").cast("bigint").alias("bronze_rows"),
                                          F.sum("c").cast("bigint").alias("curated_rows"),
                                          F.sum("r").cast("bigint").alias("rejected_rows"))
    return (out.where(F.col("bronze_rows") > 0)
            .withColumn("balanced", F.col("bronze_rows") == F.col("curated_rows") + F.col("rejected_rows")))


def bronze_load_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each ingested file per load date with its rows and ingest runs."""
    df = bronze_orders(spark, root)
    out = df.groupBy("load_date", "source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pipeline_run_id").alias("runs"),
        F.min("ingestion_timestamp").alias("first_ingest"),
        F.max("ingestion_timestamp").alias("last_ingest"))
    return out.withColumn("repeated", F.col("runs") > 1)


# Expected-result SQL (DuckDB dialect) over tables registered under their names,
# stating what the jobs above return. Blank means only U+0020 spaces, windows
# sort NULLs first as Spark does, and times must match the format in full.
PREPARED_ORDERS_SQL = """
WITH prepared AS (
  SELECT *,
    CASE WHEN trim(order_id, ' ') = '' THEN NULL ELSE order_id END AS k_order_id,
    CASE WHEN trim(customer_id, ' ') = '' THEN NULL ELSE customer_id END AS k_customer_id,
    CASE WHEN trim(product_id, ' ') = '' THEN NULL ELSE product_id END AS k_product_id,
    lower(trim(order_status, ' ')) AS status_std,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_ts
  FROM bronze_orders),
ranked AS (
  SELECT *, CASE WHEN k_order_id IS NOT NULL THEN row_number() OVER (
      PARTITION BY k_order_id ORDER BY load_date NULLS FIRST, source_file_name NULLS FIRST,
      ingestion_timestamp NULLS FIRST, k_customer_id NULLS FIRST, k_product_id NULLS FIRST,
      order_date NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, order_status NULLS FIRST) END AS dup_rank
  FROM prepared),
classified AS (
  SELECT *, CASE
      WHEN k_order_id IS NULL THEN 'NULL_ORDER_ID'
      WHEN k_customer_id IS NULL THEN 'NULL_CUSTOMER_ID'
      WHEN k_product_id IS NULL THEN 'NULL_PRODUCT_ID'
      WHEN order_ts IS NULL THEN 'INVALID_ORDER_DATE'
      WHEN quantity IS NULL THEN 'NULL_QUANTITY'
      WHEN quantity <= 0 THEN 'INVALID_QUANTITY'
      WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE'
      WHEN unit_price <= 0 THEN 'INVALID_UNIT_PRICE'
      WHEN status_std IS NOT NULL AND status_std NOT IN ('completed', 'pending', 'cancelled') THEN 'INVALID_ORDER_STATUS'
      WHEN dup_rank > 1 THEN 'DUPLICATE_ORDER_ID' END AS rejection_reason
  FROM ranked),
products AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_date NULLS FIRST,
        source_file_name NULLS FIRST, ingestion_timestamp NULLS FIRST, product_name NULLS FIRST,
        category NULLS FIRST, brand NULLS FIRST) AS rn
    FROM (SELECT CASE WHEN trim(product_id, ' ') = '' THEN NULL ELSE product_id END AS product_id,
                 CASE WHEN trim(product_name, ' ') = '' THEN NULL ELSE product_name END AS product_name,
                 CASE WHEN trim(category, ' ') = '' THEN NULL ELSE category END AS category,
                 CASE WHEN trim(brand, ' ') = '' THEN NULL ELSE brand END AS brand,
                 source_file_name, ingestion_timestamp, load_date
          FROM bronze_products)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL)
  WHERE rn = 1),
curated AS (
  SELECT c.k_order_id AS order_id, c.k_customer_id AS customer_id, c.k_product_id AS product_id,
         coalesce(p.product_name, 'UNKNOWN') AS product_name, coalesce(p.category, 'UNKNOWN') AS category,
         coalesce(p.brand, 'UNKNOWN') AS brand, c.order_ts AS order_timestamp, CAST(c.order_ts AS DATE) AS order_date,
         c.quantity, c.unit_price, CAST(c.quantity * c.unit_price AS DOUBLE) AS order_amount,
         c.status_std AS order_status, c.load_date
  FROM classified c LEFT JOIN products p ON c.k_product_id = p.product_id
  WHERE c.rejection_reason IS NULL)
"""

CLASSIFY_ORDERS_SQL = PREPARED_ORDERS_SQL + """
SELECT k_order_id AS order_id, k_customer_id AS customer_id, k_product_id AS product_id, order_date, quantity,
       unit_price, order_status, source_file_name, ingestion_timestamp, load_date, pipeline_run_id, rejection_reason
FROM classified
"""

FLAGSHIP_CATEGORY_SALES_SQL = PREPARED_ORDERS_SQL + """
SELECT order_date, category, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM curated GROUP BY order_date, category
"""

BRONZE_TO_SILVER_SQL = PREPARED_ORDERS_SQL + """
SELECT order_id, customer_id, product_id, product_name, category, brand, order_timestamp, order_date, quantity,
       unit_price, order_amount, order_status, load_date, 'run_20260408_01' AS pipeline_run_id
FROM curated
"""

REJECTION_REASON_COUNTS_SQL = PREPARED_ORDERS_SQL + """
SELECT load_date, rejection_reason, rows, rows / sum(rows) OVER (PARTITION BY load_date) AS share FROM (
  SELECT load_date, rejection_reason, count(*) AS rows FROM classified GROUP BY ALL)
QUALIFY rejection_reason IS NOT NULL
"""

DQ_REPORT_BY_FILE_SQL = PREPARED_ORDERS_SQL + """
SELECT load_date, source_file_name, count(*) AS rows, count(*) FILTER (WHERE rejection_reason IS NULL) AS accepted,
       count(rejection_reason) AS rejected, count(*) FILTER (WHERE rejection_reason = 'DUPLICATE_ORDER_ID') AS duplicates,
       count(rejection_reason) / count(*) AS reject_rate
FROM classified GROUP BY load_date, source_file_name
"""

PRODUCT_DIMENSION_SQL = PREPARED_ORDERS_SQL + """
SELECT product_id, product_name, category, brand, load_date, source_file_name FROM products
"""

NORMALIZE_STATUS_SQL = """
SELECT order_status, lower(trim(order_status, ' ')) AS status_std,
       CASE WHEN order_status IS NULL THEN NULL
            ELSE lower(trim(order_status, ' ')) IN ('completed', 'pending', 'cancelled') END AS accepted,
       count(*) AS rows
FROM bronze_orders GROUP BY order_status
"""

BRONZE_LOAD_MANIFEST_SQL = """
SELECT load_date, source_file_name, count(*) AS rows, count(DISTINCT pipeline_run_id) AS runs,
       min(ingestion_timestamp) AS first_ingest, max(ingestion_timestamp) AS last_ingest,
       count(DISTINCT pipeline_run_id) > 1 AS repeated
FROM bronze_orders GROUP BY load_date, source_file_name
"""

RULE_VIOLATIONS_SQL = PREPARED_ORDERS_SQL + """
SELECT k_order_id AS order_id, source_file_name, load_date, ingestion_timestamp, rule FROM (
  SELECT *, unnest([
    CASE WHEN k_order_id IS NULL THEN 'NULL_ORDER_ID' END,
    CASE WHEN k_customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
    CASE WHEN k_product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
    CASE WHEN order_ts IS NULL THEN 'INVALID_ORDER_DATE' END,
    CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
    CASE WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
    CASE WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE' END,
    CASE WHEN unit_price <= 0 THEN 'INVALID_UNIT_PRICE' END,
    CASE WHEN status_std NOT IN ('completed', 'pending', 'cancelled') THEN 'INVALID_ORDER_STATUS' END,
    CASE WHEN k_order_id IS NOT NULL AND dup_rank > 1 THEN 'DUPLICATE_ORDER_ID' END]) AS rule
  FROM ranked)
WHERE rule IS NOT NULL
"""

COMPLETE_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, source_file_name, ingestion_timestamp, load_date, pipeline_run_id
FROM bronze_products
WHERE trim(product_id, ' ') <> '' AND trim(product_name, ' ') <> '' AND trim(category, ' ') <> ''
  AND trim(brand, ' ') <> ''
"""

DROPPED_PRODUCTS_SQL = """
SELECT product_id, source_file_name, load_date, CASE
    WHEN product_id IS NULL OR trim(product_id, ' ') = '' THEN 'product_id'
    WHEN product_name IS NULL OR trim(product_name, ' ') = '' THEN 'product_name'
    WHEN category IS NULL OR trim(category, ' ') = '' THEN 'category'
    WHEN brand IS NULL OR trim(brand, ' ') = '' THEN 'brand' END AS missing
FROM bronze_products
WHERE missing IS NOT NULL
"""

DUPLICATE_ORDER_REPORT_SQL = PREPARED_ORDERS_SQL + """
SELECT k_order_id AS order_id, count(*) AS copies, count(DISTINCT (load_date, source_file_name)) AS files,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       count(DISTINCT (k_customer_id, k_product_id, order_date, quantity, unit_price, order_status)) > 1 AS conflicting
FROM prepared WHERE k_order_id IS NOT NULL GROUP BY k_order_id HAVING count(*) > 1
"""

LOST_CORRECTED_RESENDS_SQL = PREPARED_ORDERS_SQL + """
SELECT f.k_order_id AS order_id, f.rejection_reason AS first_reason, f.load_date AS first_load_date,
       CAST(r.dup_rank AS INTEGER) AS resend_rank, r.load_date AS resend_load_date
FROM classified f
JOIN (SELECT k_order_id, dup_rank, load_date FROM classified WHERE rejection_reason = 'DUPLICATE_ORDER_ID'
      QUALIFY row_number() OVER (PARTITION BY k_order_id ORDER BY dup_rank) = 1) r ON r.k_order_id = f.k_order_id
WHERE f.dup_rank = 1 AND f.rejection_reason IS NOT NULL
"""

UNKNOWN_PRODUCT_ORDERS_SQL = PREPARED_ORDERS_SQL + """
SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       round(sum(quantity * unit_price), 2) AS sales, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM curated WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
"""
