"""Customer reports over curated orders. The shared guest account is left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stratum.jobs._inputs import curated_orders
from stratum.jobs.gold import CURATED_DEDUP_SQL, curated_dedup
from stratum.operators.aggregates import round_half_up
from stratum.operators.scores import rank_score
from stratum.plans import reach
from stratum.session import checkpoint_root, new_work_dir

GUEST = "GUEST"


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month ordered again in each later month."""
    months = (curated_orders(spark, root).where((F.col("customer_id") != GUEST) & F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    counts = cohorts.groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("customers"))
    # All of a cohort's customers ordered in its first month.
    first = F.when(F.col("order_month") == F.col("cohort_month"), F.col("customers"))
    sized = counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))
    return sized.withColumn("retention", F.col("customers") / F.col("cohort_size"))


def products_bought_together(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that most of its customers also bought."""
    bought = (curated_orders(spark, root).where((F.col("customer_id") != GUEST) & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct())
    pairs = (bought.join(bought.withColumnRenamed("product_id", "other"), "customer_id").where("product_id < other")
             .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("customers")))
    both = F.array(F.struct("product_id", F.col("other").alias("other_product_id")),
                   F.struct(F.col("other").alias("product_id"), F.col("product_id").alias("other_product_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("customers"), "other_product_id")
    return (pairs.select("customers", F.inline(both)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("product_id", "rank", "other_product_id", "customers"))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's scores, 1 to 5, for how recently, how often and for how much they
    bought. Copies of an order count once."""
    checkpoint_root(spark)
    bought = curated_dedup(spark, root).where((F.col("customer_id") != GUEST) & F.col("order_date").isNotNull() & F.col("order_amount").isNotNull())
    customers = bought.groupBy("customer_id").agg(
        F.max("order_date").alias("latest"), F.count(F.lit(1)).alias("orders"), round_half_up(F.sum("order_amount")).alias("sales")).checkpoint()
    newest = customers.agg(F.max("latest")).first()[0]
    scored = customers.withColumn("recency_days", F.datediff(F.lit(newest), "latest")).withColumn("nearness", -F.col("recency_days"))
    for measure, score in (("nearness", "recency_score"), ("orders", "frequency_score"), ("sales", "sales_score")):
        scored = rank_score(scored, measure, score)
    return scored.select("customer_id", "recency_days", "orders", "sales", "recency_score", "frequency_score", "sales_score")


def rolling_category_customers(spark: SparkSession, root: str) -> DataFrame:
    """About how many different customers bought in each category in the 28 days up to each
    order date, from stored daily summaries."""
    path = f"{new_work_dir(spark, 'reach')}/category_customers"
    reach.write_customer_summaries(curated_orders(spark, root), path)
    found = reach.rolling_customers(reach.read_customer_summaries(spark, path), days=28)
    return found.withColumnRenamed("approx_customers", "approx_customers_28d")


# Expected-result SQL (DuckDB dialect) over curated_orders registered under its name.
CUSTOMER_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM curated_orders WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, order_month, count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM curated_orders WHERE customer_id <> 'GUEST'),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS rank FROM pairs)
SELECT product_id, rank, other_product_id, customers FROM ranked WHERE rank <= 5
"""

CUSTOMER_VALUE_SCORES_SQL = CURATED_DEDUP_SQL + """, customers AS (
  SELECT customer_id, max(order_date) AS latest, count(*) AS orders, round(sum(order_amount), 2) AS sales
  FROM deduped WHERE customer_id <> 'GUEST' AND order_date IS NOT NULL AND order_amount IS NOT NULL GROUP BY customer_id)
SELECT customer_id, max(latest) OVER () - latest AS recency_days, orders, sales,
       1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS sales_score
FROM customers
"""
