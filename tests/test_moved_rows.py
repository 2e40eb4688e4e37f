"""Updates of stored tables move only the rows that they need to. All orders are made up."""

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.operators import aggregates
from stratum.plans import changes, gold
from stratum.streaming import state
from stratum.streaming.silver_stream import SEEN, classify_batch


def orders(spark, ids, load_date):
    values = {"customer_id": "c", "product_id": "p", "order_date": f"{load_date} 10:00:00", "quantity": 1, "unit_price": 2.0,
              "order_status": "completed", "source_file_name": "f", "load_date": load_date, "pipeline_run_id": "r"}
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    return df.select([F.col("order_id") if f.name == "order_id" else F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schemas.BRONZE_ORDERS])


@pytest.fixture()
def no_small_tables(spark):
    """Spark treats every table as too large to be sent to all tasks on its own account."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    earlier = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, earlier)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_streamed_orders_are_moved_once_for_earlier_copies_and_rank(spark, workdir, no_small_tables):
    state.write_batch(spark.createDataFrame([("a", 2)], SEEN), f"{workdir}/seen", 0)
    found = classify_batch(spark, orders(spark, ["a", "b", "b", None, " "], "2026-01-02"), f"{workdir}/seen", 1)
    assert plan(found).count("Exchange hashpartitioning") == 2  # the orders, and the ids seen before
    assert sorted((r.order_id or "", r.dup_rank or 0) for r in found.collect()) == [("", 0), ("", 0), ("a", 3), ("b", 1), ("b", 2)]


def curated(spark, ids, quantity=1):
    values = {"product_id": "p", "product_name": "n", "category": "c", "order_date": "2026-01-01", "quantity": quantity, "unit_price": 2.0, "order_amount": 2.0}
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    return df.select([F.col("order_id") if f.name == "order_id" else F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schemas.CURATED_ORDERS])


def test_gold_moves_only_repeated_orders_to_count_them(spark, workdir, monkeypatch):
    rows = curated(spark, [*(f"o{i}" for i in range(300)), "o1", "o1", "o2"])
    moved, split = [], aggregates.split_repeated
    monkeypatch.setattr(aggregates, "split_repeated", lambda *a: moved.append(split(*a)) or moved[-1])
    gold.write_gold(rows, f"{workdir}/daily", f"{workdir}/category")
    assert [sorted(r.order_id for r in repeated.collect()) for _, repeated in moved] == 2 * [["o1", "o1", "o1", "o2", "o2"]]
    for path, schema in (("daily", schemas.DAILY_PRODUCT_SALES), ("category", schemas.CATEGORY_SALES)):
        found = gold.read_gold(spark, f"{workdir}/{path}", schema).collect()
        assert [(r.total_orders, r.total_quantity, r.total_sales) for r in found] == [(300, 303, 606.0)]


def test_change_feed_moves_only_orders_that_differ(spark, monkeypatch):
    same = [f"o{i}" for i in range(300)]
    before = curated(spark, [*same, "gone", "changed", "twice", "twice"])
    after = curated(spark, [*same, "new"]).unionByName(curated(spark, ["changed"], 5))
    moved, split = [], changes.split_by_hash
    monkeypatch.setattr(changes, "split_by_hash", lambda *a: moved.append(split(*a)) or moved[-1])
    found = changes.row_changes(before, after)
    assert sorted((r.order_id, r.change) for r in found.collect()) == [
        ("changed", "update"), ("gone", "delete"), ("new", "insert"), ("twice", "delete"), ("twice", "delete")]
    assert [sorted(r.order_id for r in differing.collect()) for _, differing in moved] == [["changed", "gone", "twice", "twice"], ["changed", "new"]]
