"""Large keys, repeated batches, late loads and wrong paths must not lose or copy rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.operators.dedup import arrival_rank, hot_keys
from stratum.sources import landing, storage
from stratum.streaming.silver_stream import start_silver


def orders(spark, rows):
    """Valid orders from (order id, load date, file)."""
    stamp = dt.datetime(2026, 4, 1)
    return spark.createDataFrame(
        [{"order_id": i, "customer_id": "CUST-1", "product_id": "PRD-1", "order_date": "2026-03-20 10:00:00", "quantity": 1,
          "unit_price": 2.0, "order_status": "completed", "source_file_name": file, "ingestion_timestamp": stamp,
          "load_date": load, "pipeline_run_id": "r"} for i, load, file in rows],
        schemas.BRONZE_ORDERS)


def test_a_large_key_is_ranked_like_any_other(spark):
    df = spark.range(300_000, numPartitions=16).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.concat(F.lit("2026-03-"), 10 + F.col("id") % 7)).alias("load_date"),
        F.concat(F.lit("f"), F.col("id") % 11).alias("file"), F.xxhash64("id").alias("n"), F.repeat(F.lit("x"), 40).alias("unused"),
        F.lit("ORD-1").alias("k"))
    order = ["load_date", "file", "n"]
    split = arrival_rank(df, "k", order, "r", hot_rows=1000, blocks=["load_date", "file"])
    plain = arrival_rank(df, "k", order, "p", hot_rows=None)
    both = split.select("n", "r").join(plain.select("n", "p"), "n")
    assert both.agg(F.count("*"), F.sum(F.when(F.col("r") == F.col("p"), 1)), F.max("r")).first() == (300_000,) * 3


def test_only_exactly_counted_keys_are_hot(spark):
    df = spark.range(10_000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("a"), (F.col("id") % 4).alias("b"))
    a, b = hot_keys(df, ["a", "b"], 2600)
    assert a == [0] and b == []


def test_a_load_date_in_many_batches_keeps_every_row(spark, workdir):
    for i in range(20):
        orders(spark, [(f"ORD-{i}-{j}", "2026-03-20", f"f{i}") for j in range(5)]).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    lookup = spark.createDataFrame([], "product_id string, product_name string, category string, brand string")
    for _ in range(2):  # the second run starts from the checkpoint
        start_silver(spark, f"{workdir}/in", lookup, f"{workdir}/c", f"{workdir}/r", f"{workdir}/state", f"{workdir}/check", "r",
                     files_per_batch=8).awaitTermination()
        curated = storage.read_layer(spark, f"{workdir}/c", schemas.CURATED_ORDERS)
        assert curated.count() == curated.select("order_id").distinct().count() == 100
        orders(spark, [("ORD-0-0", "2026-03-20", "late")]).write.mode("append").parquet(f"{workdir}/in")


def test_only_one_complete_object_is_an_object(spark):
    # made-up broken lines
    good = ['{"quantity": 1}', ' {"a": {"b": [1, {}]}} ', "{}", '{"a": 1, "a": 2}']
    bad = ['{"quantity":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{}},{"v":{}',
           "[1]", "1", '"{}"', '{"a":1', "{'a':1}", '{},"x":{}']
    lines = landing.with_variant(spark.createDataFrame([(x,) for x in good + bad], "line string"))
    got = {r.line: r.o for r in lines.select("line", landing.is_object().alias("o")).collect()}
    assert got == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
    numbers = ['{"quantity": 2.50}', '{"x": {"quantity": 7}, "quantity": "2.50"}', '{"x": {"quantity": 7}, "quantity": 1.5}']
    values = landing.with_variant(spark.createDataFrame([(x,) for x in numbers], "line string")).select(landing.raw_value_text("quantity"))
    assert [r[0] for r in values.collect()] == ["2.50", "2.50", "1.5"]
