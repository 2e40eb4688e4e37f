"""Corrections of silver and checks of raw files, on small made-up records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.functions.records import json_values
from stratum.jobs import corrections as jobs
from stratum.jobs import gold as gold_jobs
from stratum.jobs import silver as silver_jobs
from stratum.operators.conform import enforce_schema, flatten_nested
from stratum.plans import corrections
from stratum.sources import catalog, landing
from tests.conftest import data_dir

AT = dt.datetime(2026, 1, 1)


def orders(spark, rows):
    """Rows of order id, order time, quantity and load date."""
    made = [(i, "C1", "P1", when, n, 2.0, "completed", None, "f", AT, load, "r") for i, when, n, load in rows]
    return spark.createDataFrame(made, schemas.BRONZE_ORDERS)


def products(spark, rows):
    """Rows of product id, name and load date."""
    return spark.createDataFrame([(i, name, "cat", "brand", None, "f", AT, load, "r") for i, name, load in rows],
                                 schemas.BRONZE_PRODUCTS)


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_resends_add_exactly_the_lost_orders(spark):
    root = data_dir()
    merged = rows_of(jobs.apply_corrected_resends(spark, root), "order_id")
    curated = rows_of(silver_jobs.bronze_to_silver(spark, root), "order_id")
    lost = rows_of(silver_jobs.lost_corrected_resends(spark, root), "order_id")
    assert lost and merged == sorted(curated + lost, key=str)


def test_product_version_of_the_order_day(spark):
    made = products(spark, [("P1", "first", "2026-01-05"), ("P1", "second", "2026-01-10"), ("P1", "third", "2026-01-10"),
                            ("P2", "old", None), ("P2", "new", "2026-03-01")])
    sold = spark.createDataFrame([("P1", dt.date(2026, 1, d)) for d in (1, 9, 10)] + [("P2", dt.date(2026, 1, 1)), ("P3", dt.date(2026, 1, 1))],
                                 "product_id string, order_date date")
    for hot in (None, ["P1"]):
        found = corrections.with_product_version(sold, corrections.product_versions(made), hot=hot)
        assert rows_of(found, "product_id", F.dayofmonth("order_date"), "product_name", "version_load_date") == [
            ("P1", 1, "first", "2026-01-05"), ("P1", 10, "third", "2026-01-10"), ("P1", 9, "first", "2026-01-05"),
            ("P2", 1, "old", None), ("P3", 1, "UNKNOWN", None)]


def test_files_against_schema(spark):
    lines = spark.createDataFrame([
        ("good", '{"order_id":"1","customer_id":null,"product_id":"p","order_date":"","quantity":"2","unit_price":1,"order_status":"x"}'),
        ("bad", '{"order_id":{"a":1},"customer_id":"c","product_id":"p","order_date":"","quantity":1.5,"unit_price":1}'),
        ("bad", '{"order_id":"1"} trailing'), ("broken", "{")], "file_path string, line string")
    found = landing.files_against_schema(lines, schemas.RAW_ORDER_FIELDS)
    assert rows_of(found, "file_path", "records", "missing_fields", "bad_fields", "conforms") == [
        ("bad", 1, ["order_status"], ["order_id", "quantity"], False), ("good", 1, [], [], True)]


def test_json_values_of_any_shape(spark):
    text = '{"a":{"b":[1.50,{"c":true}],"e":[]},"d":null,"u":"\\u00e9 x","n":12345678901234567890}'
    df = spark.createDataFrame([(text,)], "line string")
    assert rows_of(df.select(F.inline(json_values("line"))), "field", "positions", "value") == sorted([
        ("a_b", [0], "1.50"), ("a_b_c", [1], "true"), ("d", [], None), ("u", [], "é x"), ("n", [], "12345678901234567890")], key=str)


def test_enforce_schema(spark):
    df = spark.createDataFrame([("1.0", "2026-01-02", [1]), ("1.5", "x", None)], "count string, day string, tags array<int>")
    wanted = schemas.T.StructType().add("day", "date").add("count", "integer").add("tags", "string")
    assert rows_of(enforce_schema(df, wanted), "*") == sorted([
        (dt.date(2026, 1, 2), 1, None, ["tags"]), (None, None, None, ["day", "count"])], key=str)
    with pytest.raises(ValueError, match="colour"):
        enforce_schema(df, wanted.add("colour", "string"))


def test_flatten_nested(spark):
    df = spark.sql("""SELECT 1 AS id, named_struct('name', 'n', 'parts', array(named_struct('x', 1), named_struct('x', 2))) AS item
                      UNION ALL SELECT 2, NULL""")
    assert rows_of(flatten_nested(df, ["item_parts"]), "id", "item_name", "item_parts_x") == [(1, "n", 1), (1, "n", 2), (2, None, None)]
    assert flatten_nested(df).columns == ["id", "item_name", "item_parts"]
    with pytest.raises(ValueError, match="item_name"):
        flatten_nested(df.withColumn("item_name", F.lit(1)))


def test_sql_text_runs_as_it_is(spark):
    text = "SELECT count(*) AS n FROM category_sales WHERE category RLIKE '^[A-Z]{1}' AND '{database}' = '{database}'"
    assert gold_jobs.gold_sql_adhoc(spark, data_dir("sf0.001"), text, "gold_text_test").first().n > 0
    assert spark.catalog.currentDatabase() == "default"
