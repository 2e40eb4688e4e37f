"""Approximate queries stay within their stated error bounds."""

from pyspark.sql import functions as F

from stratum.jobs import gold as gold_jobs
from tests.conftest import data_dir


def within(approx, exact):
    return abs(approx - exact) <= 2 if exact < 20 else abs(approx - exact) <= 0.1 * exact


def test_approx_distinct_orders_and_customers(spark):
    root = data_dir("sf0.01")
    approx = {(r[0], r[1]): r[2] for r in gold_jobs.approx_category_orders(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in gold_jobs.category_sales(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)
    ac = {r[0]: r[1] for r in gold_jobs.approx_daily_customers(spark, root).collect()}
    ec = {r[0]: r[1] for r in gold_jobs.daily_distinct_customers(spark, root).collect()}
    assert all(within(ac[d], ec[d]) for d in ec)


def test_quantiles_are_values_near_the_target_rank(spark):
    root = data_dir("sf0.01")
    q = {r[0]: r for r in gold_jobs.approx_order_amount_quantiles(spark, root).collect()}
    df = gold_jobs.curated_orders(spark, root).where(
        F.col("order_id").isNotNull() & F.col("order_date").isNotNull() & F.col("order_amount").isNotNull())
    for cat, row in q.items():
        values = sorted(r[0] for r in df.where(F.col("category") == cat).select("order_amount").collect())
        n = len(values)
        assert row["rows"] == n
        for p, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = int(-(-p * n // 1))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
