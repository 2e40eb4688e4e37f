"""Jobs over curated silver orders: the gold tables and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratum import schemas
from stratum.jobs._inputs import curated_orders
from stratum.operators.aggregates import countable_rows, round_half_up, sales_totals
from stratum.operators.dedup import first_per_key
from stratum.plans import gold
from stratum.session import new_work_dir
from stratum.sources import catalog, storage

CURATED_COLS = schemas.names(schemas.CURATED_ORDERS)


def _counted(spark: SparkSession, root: str) -> DataFrame:
    return countable_rows(curated_orders(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders, units and revenue per order day and category."""
    return gold.category_sales(curated_orders(spark, root))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Builds both gold tables in a new folder; returns daily product sales read back."""
    work = new_work_dir(spark, "gold")
    daily, cat = f"{work}/daily_product_sales", f"{work}/category_sales"
    gold.write_gold(curated_orders(spark, root), daily, cat)
    return storage.read_layer(spark, daily, schemas.DAILY_PRODUCT_SALES)


def brand_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales_totals(_counted(spark, root), ["order_date", "brand"])


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each order counted once per month, not once per day."""
    df = _counted(spark, root).withColumn("month", F.trunc("order_date", "month"))
    return sales_totals(df, ["month", "category"], count_type="bigint")


def completed_category_sales(spark: SparkSession, root: str) -> DataFrame:
    df = _counted(spark, root).where(F.col("order_status") == "completed")
    return sales_totals(df, ["order_date", "category"])


def daily_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    df = _counted(spark, root)
    return df.groupBy("order_date").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("customer_id") == "GUEST", F.col("order_id"))).alias("guest_orders"))


def category_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, category), per day, and overall; each level's distinct count is its own."""
    df = _counted(spark, root)
    out = df.rollup("order_date", "category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        round_half_up(F.sum("order_amount")).alias("total_sales"),
        (F.lit(2) - F.grouping("order_date") - F.grouping("category")).cast("int").alias("level"))
    return out.select("level", "order_date", "category", "total_orders", "total_quantity", "total_sales")


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    df = _counted(spark, root)
    per = df.groupBy("order_date", "order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("order_amount").alias("_sales"))
    # At most a handful of statuses per day, so the per-day window is small.
    day = Window.partitionBy("order_date")
    return per.select("order_date", "order_status", "orders", "quantity",
                      round_half_up(F.col("_sales")).alias("sales"),
                      (F.col("_sales") / F.sum("_sales").over(day)).alias("sales_share"))


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    df = _counted(spark, root)
    return df.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        round_half_up(F.sum("order_amount")).alias("sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("active_days"),
        F.count_distinct("product_name").alias("names"))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days between the order day and the arrival day, to size reprocessing windows."""
    df = curated_orders(spark, root).where(F.col("load_date").isNotNull() & F.col("order_date").isNotNull())
    lateness = F.datediff(F.try_to_date(F.col("load_date"), "yyyy-MM-dd"), F.col("order_date"))
    return (df.withColumn("lateness_days", lateness.cast("int"))
            .groupBy("lateness_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")))


def dedup_order() -> list[Column]:
    """Which copy of a curated order id is kept: the latest run, then the
    smallest values of the other columns, NULLs first."""
    rest = ["load_date", "order_timestamp", "customer_id", "product_id", "product_name", "category", "brand",
            "quantity", "unit_price", "order_amount", "order_status", "order_date"]
    return [F.col("pipeline_run_id").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return first_per_key(curated_orders(spark, root), "order_id", dedup_order(), CURATED_COLS)


def curated_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id, removing copies left by repeated runs."""
    return _deduped(spark, root)


def category_sales_deduped(spark: SparkSession, root: str) -> DataFrame:
    return gold.category_sales(_deduped(spark, root))


def rerun_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Curated order ids written more than once, and the quantity the copies add."""
    df = curated_orders(spark, root).where(F.col("order_id").isNotNull())
    content = F.struct(*[c for c in CURATED_COLS if c != "pipeline_run_id"])
    per = df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("pipeline_run_id").alias("runs"),
        F.count_distinct(content).alias("_versions"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("_qty")).where(F.col("copies") > 1)
    kept = _deduped(spark, root).select("order_id", F.coalesce(F.col("quantity"), F.lit(0)).alias("_kept"))
    return (per.join(kept, "order_id")
            .select("order_id", "copies", "runs", (F.col("_versions") == 1).alias("same_content"),
                    (F.col("_qty") - F.col("_kept")).cast("bigint").alias("extra_quantity")))


def _gold_category(spark: SparkSession, root: str) -> DataFrame:
    return gold.category_sales(curated_orders(spark, root))


def _gold_products(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_product_sales(curated_orders(spark, root))


def gold_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, its seven-day moving average over days with sales, and the previous day's revenue.

    The moving average is an equi-aggregation: each day's revenue is sent to
    the seven days whose window contains it, so no window spans all dates."""
    g = _gold_category(spark, root)
    day = g.groupBy("order_date").agg(round_half_up(F.sum("total_sales")).alias("day_sales"),
                                      F.sum("total_quantity").cast("bigint").alias("day_quantity"))
    spread = day.select(F.explode(F.sequence(F.col("order_date"), F.date_add(F.col("order_date"), 6)))
                        .alias("order_date"), "day_sales")
    avg7 = spread.groupBy("order_date").agg(F.avg("day_sales").alias("avg_7d"))
    prev = day.select(F.date_add("order_date", 1).alias("order_date"), F.col("day_sales").alias("prev_day_sales"))
    return (day.join(avg7, "order_date", "left").join(prev, "order_date", "left")
            .select("order_date", "day_sales", "day_quantity", "avg_7d", "prev_day_sales"))


def gold_top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten products with the highest revenue over the whole period."""
    g = _gold_products(spark, root)
    per = g.groupBy("product_id").agg(round_half_up(F.sum("total_sales")).alias("sales"),
                                      F.sum("total_quantity").cast("bigint").alias("quantity"))
    order = [F.col("sales").desc_nulls_last(), F.col("product_id").asc_nulls_first()]
    top = per.orderBy(*order).limit(n)
    # The window runs over the n rows kept by the per-task top-n, not the table.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_id", "sales", "quantity")


def _with_total(df: DataFrame, col: str, total_name: str) -> DataFrame:
    """Adds the column's grand total through a broadcast one-row join."""
    total = df.agg(F.sum(col).alias(total_name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def gold_category_share(spark: SparkSession, root: str) -> DataFrame:
    g = _gold_category(spark, root)
    per = g.groupBy("category").agg(F.sum("total_sales").alias("_sales"),
                                    F.sum("total_quantity").cast("bigint").alias("quantity"),
                                    F.count(F.lit(1)).alias("days"))
    per = _with_total(per, "_sales", "_all")
    return per.select("category", round_half_up(F.col("_sales")).alias("sales"), "quantity", "days",
                      (F.col("_sales") / F.col("_all")).alias("sales_share"))


def top_products_per_category_day(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    g = _gold_products(spark, root)
    w = Window.partitionBy("order_date", "category").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("total_quantity").desc_nulls_last(),
        F.col("product_id").asc_nulls_first(), F.col("product_name").asc_nulls_first())
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("order_date", "category", "rank", "product_id", "product_name", "total_sales",
                    "total_quantity"))


def category_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    g = _gold_category(spark, root)
    prev = g.select(F.date_add("order_date", 1).alias("order_date"), "category",
                    F.col("total_sales").alias("prev_sales"))
    return (g.join(prev, ["order_date", "category"], "left")
            .select("order_date", "category", F.col("total_sales").alias("sales"), "prev_sales",
                    (F.col("total_sales") - F.col("prev_sales")).alias("change")))


def cumulative_category_sales(spark: SparkSession, root: str) -> DataFrame:
    g = _gold_category(spark, root)
    # One gold row per (category, day): a category's window holds its days only.
    w = Window.partitionBy("category").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("order_date", "category", round_half_up(F.sum("total_sales").over(w)).alias("sales_to_date"),
                    F.sum("total_quantity").over(w).cast("bigint").alias("quantity_to_date"))


def gold_silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    counted = _counted(spark, root)
    s = counted.groupBy("order_date").agg(F.count(F.lit(1)).alias("silver_rows"),
                                          F.sum("quantity").cast("bigint").alias("silver_quantity"),
                                          F.count_distinct("order_id").alias("silver_orders"))
    g = gold.daily_product_sales(curated_orders(spark, root)).groupBy("order_date").agg(
        F.sum("total_quantity").cast("bigint").alias("gold_quantity"),
        F.sum("total_orders").cast("bigint").alias("gold_orders"))
    return s.join(g, "order_date", "left").select("order_date", "silver_rows", "silver_quantity",
                                                  "gold_quantity", "silver_orders", "gold_orders")


def approx_category_orders(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ distinct order estimate (about 2% relative error) per day and category."""
    return _counted(spark, root).groupBy("order_date", "category").agg(
        F.approx_count_distinct("order_id", 0.02).alias("approx_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return _counted(spark, root).groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", 0.02).alias("approx_customers"),
        F.count(F.lit(1)).alias("rows"))


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile order amount per category from a mergeable
    quantile summary (rank error about 1 / 10000 of the rows)."""
    df = curated_orders(spark, root).where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
                                           & F.col("order_amount").isNotNull())
    q = F.percentile_approx("order_amount", [0.5, 0.9], 10000)
    return (df.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_products(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The products sold in the largest quantities.

    Per-product sums are combined map-side before the shuffle, so the exact
    totals cost no more than a sketch would, and the top n is taken per task
    before the final merge; the reported quantities are therefore exact."""
    per = _counted(spark, root).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("approx_quantity"))
    return per.orderBy(F.col("approx_quantity").desc_nulls_last(), F.col("product_id").asc_nulls_first()).limit(n)


def register_gold_tables(spark: SparkSession, root: str, database: str = "gold") -> DataFrame:
    """Builds gold in a new folder, registers both tables by name with their
    partitions recovered, and counts rows per table and date through SQL."""
    work = new_work_dir(spark, "gold-catalog")
    daily, cat = f"{work}/daily_product_sales", f"{work}/category_sales"
    gold.write_gold(curated_orders(spark, root), daily, cat)
    catalog.register_gold(spark, database, daily, cat)
    return catalog.run_sql(spark, """
        SELECT 'daily_product_sales' AS table_name, order_date, count(*) AS rows
        FROM daily_product_sales GROUP BY order_date
        UNION ALL
        SELECT 'category_sales' AS table_name, order_date, count(*) AS rows
        FROM category_sales GROUP BY order_date""", database)


# Expected-result SQL (DuckDB dialect) over curated_orders.
REGISTER_GOLD_TABLES_SQL = """
WITH counted AS (
  SELECT DISTINCT order_date, product_id, product_name, category FROM curated_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND order_amount IS NOT NULL)
SELECT 'daily_product_sales' AS table_name, order_date, count(*) AS rows FROM counted GROUP BY order_date
UNION ALL
SELECT 'category_sales', order_date, count(*) FROM (SELECT DISTINCT order_date, category FROM counted) GROUP BY order_date
"""

# Category comparison over the registered gold tables: revenue, units and
# active days per category, best first.
CATEGORY_COMPARISON_SQL = """
SELECT category,
       round(sum(total_sales), 2) AS sales,
       sum(total_quantity) AS quantity,
       count(DISTINCT order_date) AS days
FROM category_sales
GROUP BY category
ORDER BY sales DESC, category
"""


def gold_sql_adhoc(spark: SparkSession, root: str, sql: str = CATEGORY_COMPARISON_SQL,
                   database: str = "gold") -> DataFrame:
    """Analysts' SQL text over the gold tables, which it finds by their plain names."""
    work = new_work_dir(spark, "gold-sql")
    daily, cat = f"{work}/daily_product_sales", f"{work}/category_sales"
    gold.write_gold(curated_orders(spark, root), daily, cat)
    catalog.register_gold(spark, database, daily, cat)
    return catalog.run_sql(spark, sql, database)


# Expected-result SQL (DuckDB dialect) over curated_orders registered under its name.
COUNTED_SQL = """
WITH counted AS (
  SELECT * FROM curated_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    AND unit_price IS NOT NULL AND order_amount IS NOT NULL)
"""

CATEGORY_SALES_SQL = COUNTED_SQL + """
SELECT order_date, category, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM counted GROUP BY order_date, category
"""

DAILY_PRODUCT_SALES_SQL = COUNTED_SQL + """
SELECT order_date, product_id, product_name, category, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM counted GROUP BY order_date, product_id, product_name, category
"""

BRAND_SALES_SQL = COUNTED_SQL + """
SELECT order_date, brand, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM counted GROUP BY order_date, brand
"""

MONTHLY_CATEGORY_SALES_SQL = COUNTED_SQL + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM counted GROUP BY ALL
"""

DAILY_DISTINCT_CUSTOMERS_SQL = COUNTED_SQL + """
SELECT order_date, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE customer_id = 'GUEST') AS guest_orders
FROM counted GROUP BY order_date
"""

CATEGORY_SALES_ROLLUP_SQL = COUNTED_SQL + """
SELECT CAST(2 - grouping(order_date) - grouping(category) AS INTEGER) AS level, order_date, category,
       count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round(sum(order_amount), 2) AS total_sales
FROM counted GROUP BY ROLLUP (order_date, category)
"""

PRODUCT_SALES_SUMMARY_SQL = COUNTED_SQL + """
SELECT product_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       round(sum(order_amount), 2) AS sales, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_date) AS active_days, count(DISTINCT product_name) AS names
FROM counted GROUP BY product_id
"""

GOLD_TOP_PRODUCTS_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, product_id, product_name, category, CAST(sum(quantity) AS INTEGER) AS total_quantity,
                  round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_id) AS INTEGER) AS rank, product_id, sales, quantity
FROM (SELECT product_id, round(sum(total_sales), 2) AS sales, CAST(sum(total_quantity) AS BIGINT) AS quantity
      FROM gold GROUP BY product_id)
QUALIFY rank <= 10
"""

CATEGORY_DAY_OVER_DAY_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, category, round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL)
SELECT g.order_date, g.category, g.total_sales AS sales, p.total_sales AS prev_sales, g.total_sales - p.total_sales AS change
FROM gold g LEFT JOIN gold p ON p.category = g.category AND p.order_date = g.order_date - INTERVAL 1 DAY
"""

GOLD_SALES_TREND_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, category, CAST(sum(quantity) AS INTEGER) AS total_quantity,
                  round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL),
day AS (SELECT order_date, round(sum(total_sales), 2) AS day_sales, CAST(sum(total_quantity) AS BIGINT) AS day_quantity
        FROM gold GROUP BY order_date)
SELECT d.order_date, d.day_sales, d.day_quantity,
       (SELECT avg(w.day_sales) FROM day w WHERE w.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date) AS avg_7d,
       p.day_sales AS prev_day_sales
FROM day d LEFT JOIN day p ON p.order_date = d.order_date - INTERVAL 1 DAY
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(CAST(load_date AS DATE) - order_date AS INTEGER) AS lateness_days, count(*) AS rows,
       count(DISTINCT order_id) AS orders
FROM curated_orders WHERE load_date IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
"""

COMPLETED_CATEGORY_SALES_SQL = COUNTED_SQL + """
SELECT order_date, category, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM counted WHERE order_status = 'completed' GROUP BY order_date, category
"""

ORDER_STATUS_MIX_SQL = COUNTED_SQL + """
SELECT order_date, order_status, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
       round(sum(order_amount), 2) AS sales,
       sum(order_amount) / sum(sum(order_amount)) OVER (PARTITION BY order_date) AS sales_share
FROM counted GROUP BY order_date, order_status
"""

CUMULATIVE_CATEGORY_SALES_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, category, CAST(sum(quantity) AS INTEGER) AS total_quantity,
                  round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL)
SELECT order_date, category,
       round(sum(total_sales) OVER (PARTITION BY category ORDER BY order_date), 2) AS sales_to_date,
       CAST(sum(total_quantity) OVER (PARTITION BY category ORDER BY order_date) AS BIGINT) AS quantity_to_date
FROM gold
"""

GOLD_CATEGORY_SHARE_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, category, CAST(sum(quantity) AS INTEGER) AS total_quantity,
                  round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL)
SELECT category, round(sum(total_sales), 2) AS sales, CAST(sum(total_quantity) AS BIGINT) AS quantity,
       count(*) AS days, sum(total_sales) / sum(sum(total_sales)) OVER () AS sales_share
FROM gold GROUP BY category
"""

GOLD_SILVER_RECONCILIATION_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, product_id, product_name, category, count(DISTINCT order_id) AS total_orders,
                  sum(quantity) AS total_quantity FROM counted GROUP BY ALL)
SELECT s.order_date, s.silver_rows, s.silver_quantity, g.gold_quantity, s.silver_orders, g.gold_orders
FROM (SELECT order_date, count(*) AS silver_rows, CAST(sum(quantity) AS BIGINT) AS silver_quantity,
             count(DISTINCT order_id) AS silver_orders FROM counted GROUP BY order_date) s
JOIN (SELECT order_date, CAST(sum(total_quantity) AS BIGINT) AS gold_quantity,
             CAST(sum(total_orders) AS BIGINT) AS gold_orders FROM gold GROUP BY order_date) g USING (order_date)
"""

TOP_PRODUCTS_PER_CATEGORY_DAY_SQL = COUNTED_SQL + """
, gold AS (SELECT order_date, product_id, product_name, category, CAST(sum(quantity) AS INTEGER) AS total_quantity,
                  round(sum(order_amount), 2) AS total_sales FROM counted GROUP BY ALL)
SELECT order_date, category, CAST(row_number() OVER (PARTITION BY order_date, category ORDER BY total_sales DESC,
         total_quantity DESC, product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, total_sales, total_quantity
FROM gold QUALIFY rank <= 3
"""

CURATED_DEDUP_SQL = """
WITH deduped AS (
  SELECT * FROM curated_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pipeline_run_id DESC NULLS LAST, load_date NULLS FIRST,
      order_timestamp NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, product_name NULLS FIRST,
      category NULLS FIRST, brand NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
      order_amount NULLS FIRST, order_status NULLS FIRST, order_date NULLS FIRST) = 1)
"""

CURATED_DEDUP_ROWS_SQL = CURATED_DEDUP_SQL + "SELECT * FROM deduped"

CATEGORY_SALES_DEDUPED_SQL = CURATED_DEDUP_SQL + """
SELECT order_date, category, CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders,
       CAST(sum(quantity) AS INTEGER) AS total_quantity, round(sum(order_amount), 2) AS total_sales
FROM deduped
WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND order_amount IS NOT NULL
GROUP BY order_date, category
"""
