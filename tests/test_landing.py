import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import bronze
from stratum.sources import landing, storage

CLOCK = dt.datetime(2026, 4, 8, 10, 15, tzinfo=dt.timezone.utc)

# Made-up raw order lines covering the value forms the ingest must handle.
ORDER_LINES = {
    "raw/orders/load_date=2026-04-01/orders-a.json": [
        '{"order_id":"O1","customer_id":"C1","product_id":"P1","order_date":"2026-04-01 10:00:00","quantity":2,"unit_price":10.5,"order_status":"completed"}',
        '{"quantity":"2","unit_price":"3.25","order_id":"O2","extra":{"a":1}}',
        '{"order_id":"O3","quantity":2.0}',
        '{"order_id":"O4","quantity":1.5}',
        '{"order_id":"O5","quantity":"two","unit_price":null}',
        '{"order_id":"O6","customer_id":{"x":1}}',
        '',
        '   ',
        '{"order_id":"O7", "trunc',
        '[1, 2]',
        'ORDER;C1;P1',
    ],
    "raw/orders/manual/orders-b.json": ['{"order_id":"O8","quantity":3}'],
}


def write_lines(root, files):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_parse_orders_types_and_corrupt_records(spark, workdir):
    write_lines(workdir, ORDER_LINES)
    df = landing.scan_orders(spark, workdir, "raw/orders")
    rows = {r["line_id"]: r for r in df.withColumn("line_id", F.coalesce("order_id", "_corrupt_record")).collect()}
    assert len(df.collect()) == 10
    assert rows["O1"]["quantity"] == 2 and rows["O1"]["unit_price"] == 10.5 and rows["O1"]["_corrupt_record"] is None
    assert rows["O2"]["quantity"] == 2 and rows["O2"]["unit_price"] == 3.25 and rows["O2"]["_corrupt_record"] is None
    assert rows["O3"]["quantity"] == 2
    assert rows["O4"]["quantity"] is None and rows["O4"]["_corrupt_record"] is not None
    assert rows["O5"]["quantity"] is None and rows["O5"]["_corrupt_record"] is not None
    assert rows["O6"]["customer_id"] is None and rows["O6"]["_corrupt_record"] is None
    assert rows["O8"]["file_path"] == "raw/orders/manual/orders-b.json"
    corrupt = [r for r in df.collect() if r["order_id"] is None]
    assert sorted(r["_corrupt_record"] for r in corrupt) == sorted(
        ['{"order_id":"O7", "trunc', "[1, 2]", "ORDER;C1;P1"])


def test_ingest_lineage_and_rerun(spark, workdir):
    write_lines(workdir, ORDER_LINES)
    src, dst = os.path.join(workdir, "raw", "orders"), os.path.join(workdir, "bronze", "orders")
    bronze.ingest(spark, src, dst, "orders", "run_1", CLOCK)
    first = storage.read_layer(spark, dst, schemas.BRONZE_ORDERS)
    assert first.count() == 10
    by_file = {r[0]: r[1] for r in first.groupBy("source_file_name").agg(F.first("load_date")).collect()}
    assert by_file == {"orders-a.json": "2026-04-01", "orders-b.json": None}
    assert {r[0] for r in first.select("ingestion_timestamp").distinct().collect()} == {dt.datetime(2026, 4, 8, 10, 15)}
    bronze.ingest(spark, src, dst, "orders", "run_2", CLOCK + dt.timedelta(hours=1))
    assert storage.read_layer(spark, dst, schemas.BRONZE_ORDERS).count() == 10


def test_load_date_modes(spark, workdir):
    write_lines(workdir, ORDER_LINES)
    src = os.path.join(workdir, "raw", "orders")
    dst = os.path.join(workdir, "bronze", "static")
    bronze.ingest(spark, src, dst, "orders", "r", CLOCK, bronze.STATIC, "2026-04-15")
    assert {r[0] for r in storage.read_layer(spark, dst, schemas.BRONZE_ORDERS).select("load_date").distinct().collect()} == {"2026-04-15"}
    dst2 = os.path.join(workdir, "bronze", "current")
    bronze.ingest(spark, src, dst2, "orders", "r", CLOCK, bronze.CURRENT_DATE)
    assert {r[0] for r in storage.read_layer(spark, dst2, schemas.BRONZE_ORDERS).select("load_date").distinct().collect()} == {"2026-04-08"}
    for mode, value in [(bronze.STATIC, None), (bronze.STATIC, ""), ("YESTERDAY", None)]:
        with pytest.raises(ValueError):
            bronze.ingest(spark, src, os.path.join(workdir, "bronze", "never"), "orders", "r", CLOCK, mode, value)
    assert not os.path.exists(os.path.join(workdir, "bronze", "never"))


def test_empty_source_gives_empty_table(spark, workdir):
    os.makedirs(os.path.join(workdir, "raw", "orders"))
    dst = os.path.join(workdir, "bronze", "orders")
    bronze.ingest(spark, os.path.join(workdir, "raw", "orders"), dst, "orders", "r", CLOCK)
    assert storage.read_layer(spark, dst, schemas.BRONZE_ORDERS).count() == 0
