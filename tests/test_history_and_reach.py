"""Product history, rolling customer counts and rank scores. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.scores import rank_score
from stratum.plans import history, reach


def periods(spark, path):
    rows = history.read_history(spark, path).collect()
    return sorted(((r.product_id, r.product_name, r.valid_from, r.valid_to, r.is_current) for r in rows), key=str)


def curated(spark, rows):
    df = spark.createDataFrame(rows, "order_date date, category string, customer_id string")
    given = {"order_id": F.lit("o"), "quantity": F.lit(1), "unit_price": F.lit(1.0), "order_amount": F.lit(1.0)}
    return df.withColumns(given)


def test_rolling_customers_come_near_the_exact_count(spark, workdir):
    pick, day = random.Random(3), dt.date(2026, 1, 1)
    rows = [(day + dt.timedelta(pick.choice([0, 5, 27, 28, 60])), pick.choice("ab"), f"c{pick.randrange(4000)}") for _ in range(12_000)]
    rows += [(day + dt.timedelta(90), "rare", c) for c in ("x", "x", "y")]
    path = f"{workdir}/customers"
    reach.write_customer_summaries(curated(spark, rows), path)
    found = {(r.order_date, r.category): r.approx_customers for r in reach.rolling_customers(reach.read_customer_summaries(spark, path), 28).collect()}
    exact = {(d, c): len({who for at, cat, who in rows if cat == c and dt.timedelta(0) <= d - at < dt.timedelta(28)}) for d, c, _ in rows}
    assert found.keys() == exact.keys() and found[day + dt.timedelta(90), "rare"] == 2
    assert all(abs(found[k] - n) <= max(0.1 * n, 2) for k, n in exact.items())


def test_refreshing_one_day_leaves_other_summaries(spark, workdir):
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    path = f"{workdir}/customers"
    reach.write_customer_summaries(curated(spark, [(first, "a", "x"), (second, "a", "x")]), path)
    reach.write_customer_summaries(curated(spark, [(first, "a", "lost"), (second, "a", "y"), (second, "a", "z")]), path, dates=[second])
    found = reach.rolling_customers(reach.read_customer_summaries(spark, path), 28).collect()
    assert {(r.order_date, r.approx_customers) for r in found} == {(first, 1), (second, 3)}


def test_rank_score_counts_smaller_values(spark):
    pick = random.Random(7)
    values = [0] * 300 + [pick.randrange(-500, 500) for _ in range(700)]
    got = rank_score(spark.createDataFrame([(v,) for v in values], "v int"), "v", "score").collect()
    assert sorted((r.v, r.score) for r in got) == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)
    assert rank_score(spark.createDataFrame([], "v int"), "v", "score").count() == 0
