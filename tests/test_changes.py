"""Gold follows recorded changes of silver, also after a stop. All orders are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import changes, gold
from stratum.sources import landing, storage
from stratum.streaming.gold_stream import STATE, start_category_sales
from tests.test_corrections import orders, rows_of


def test_a_value_that_moves_between_columns_is_a_change(spark):
    columns = schemas.names(schemas.CURATED_ORDERS)
    row = spark.createDataFrame([(None,) * len(columns)], schemas.CURATED_ORDERS).withColumn("order_id", F.lit("A"))
    one, other = row.withColumn("product_name", F.lit("x")), row.withColumn("brand", F.lit("x"))
    assert rows_of(changes.row_changes(one, other), "order_id", "change") == [("A", "update")]
    assert changes.row_changes(one, one).isEmpty()


def test_closed_order_days_leave_the_stream_state(spark, workdir):
    def land(day, rows):
        made = [(f"{day}-{i}", "C", "P", "n", "cat", "b", None, dt.date(2026, 1, d), q, 1.0, float(q), None, f"2026-01-{day:02d}", "r")
                for i, (d, q) in enumerate(rows)]
        spark.createDataFrame(made, schemas.CURATED_ORDERS).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        start_category_sales(spark, f"{workdir}/in", f"{workdir}/gold", f"{workdir}/state", f"{workdir}/check",
                             max_lateness_days=3).awaitTermination()
        kept = storage.read_layer(spark, f"{workdir}/state/open_groups", STATE)
        return sorted({r.order_date.day for r in kept.where("order_id is not null").collect()})

    assert land(5, [(1, 9), (2, 1), (5, 1)]) == [2, 5]
    assert land(8, [(4, 9), (5, 2), (8, 1)]) == [2, 5, 8]
    assert land(9, [(6, 4), (5, 9)]) == [5, 6, 8]
    assert land(20, [(20, 1)]) == [6, 8, 20]
    found = storage.read_layer(spark, f"{workdir}/gold", schemas.CATEGORY_SALES)
    assert rows_of(found, F.dayofmonth("order_date"), "total_quantity") == [(2, 1), (20, 1), (5, 3), (6, 4), (8, 1)]


def test_numbers_in_text_fields_stay_as_written(spark):

    lines = spark.createDataFrame([('{"order_id": 2.50, "customer_id": 1e3, "product_id": 10.0, "quantity": 2.0}',)], "line string")
    assert rows_of(landing.parse_orders(lines), "order_id", "customer_id", "product_id", "quantity") == [("2.50", "1e3", "10.0", 2)]
