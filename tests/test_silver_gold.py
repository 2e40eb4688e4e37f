"""The silver and gold steps on a small hand-made fixture with every rule case."""

import datetime as dt

from pyspark.sql import functions as F

from stratum import schemas
from stratum.operators.dedup import arrival_rank
from stratum.plans import gold

TS = dt.datetime(2026, 3, 21, 0, 0)
A, B = ("a.json", "2026-03-20"), ("b.json", "2026-03-21")
BASE = dict(customer_id="C1", product_id="P1", order_date="2026-03-20 10:00:00", quantity=1, unit_price=10.0,
            order_status="completed")

# (file, order_id, overrides, expected reason or None for curated)
ORDERS = [
    (A, "O1", dict(quantity=2), None),
    (A, "O2", dict(product_id="P2", quantity=3, unit_price=5.25, order_status=" Pending "), None),
    (A, "O3", dict(order_status="cancelled"), None),
    (A, "O4", dict(order_status=None), None),
    (A, "O5", dict(product_id="P9"), None),
    (A, "O6", dict(product_id=" P1"), None),
    (A, "O7", dict(product_id="P3"), None),
    (A, "  ", {}, "NULL_ORDER_ID"),
    (A, "O9", dict(customer_id="", quantity=0), "NULL_CUSTOMER_ID"),
    (A, "O10", dict(product_id=None), "NULL_PRODUCT_ID"),
    (A, "O11", dict(order_date="2026-03-20"), "INVALID_ORDER_DATE"),
    (A, "O12", dict(order_date="2026-02-30 10:00:00"), "INVALID_ORDER_DATE"),
    (A, "O13", dict(quantity=None), "NULL_QUANTITY"),
    (A, "O14", dict(quantity=0), "INVALID_QUANTITY"),
    (A, "O15", dict(unit_price=None), "NULL_UNIT_PRICE"),
    (A, "O16", dict(unit_price=-1.0), "INVALID_UNIT_PRICE"),
    (A, "O17", dict(order_status="returned"), "INVALID_ORDER_STATUS"),
    (A, "O18", dict(order_status=""), "INVALID_ORDER_STATUS"),
    (B, "O1", dict(quantity=9), "DUPLICATE_ORDER_ID"),
    (B, "O14", {}, "DUPLICATE_ORDER_ID"),
    (B, "O2", dict(unit_price=0.0), "INVALID_UNIT_PRICE"),
    (B, "O22", {}, None),
    (B, "O23", dict(product_id="P2", order_date="2026-03-21 23:59:59", quantity=4, unit_price=5.25), None),
]

PRODUCTS = [
    ("2026-03-20", "P1", "Lamp", "Home", "Acme"),
    ("2026-03-20", "P2", "Mug", "Kitchen", " "),
    ("2026-03-20", "P3", "Pen", None, "Acme"),
    ("2026-03-21", "P1", "Lamp v2", "Home", "Acme"),
    ("2026-03-21", "P2", "Mug", "Kitchen", "Bolt"),
]


def bronze_orders(spark):
    rows = []
    for (file, load), oid, over, _ in ORDERS:
        v = {**BASE, **over}
        rows.append((oid, v["customer_id"], v["product_id"], v["order_date"], v["quantity"], v["unit_price"],
                     v["order_status"], None, file, TS, load, "run_ingest"))
    return spark.createDataFrame(rows, schemas.BRONZE_ORDERS)


def bronze_products(spark):
    rows = [(p, n, c, b, None, "products.json", TS, load, "run_ingest") for load, p, n, c, b in PRODUCTS]
    return spark.createDataFrame(rows, schemas.BRONZE_PRODUCTS)


def test_hot_key_ranking_matches_plain_window(spark):
    # One key holds most rows, with exact ties; ranking it in blocks must number them as the window does.
    rows = [("hot", i % 7, f"f{i % 3}") for i in range(300)] + [("cold", i, "f") for i in range(5)] + \
           [(None, i, "f") for i in range(4)]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    split = arrival_rank(df, "k", order, "r", hot=["hot"], blocks=["a"])
    plain = arrival_rank(df, "k", order, "r", hot_rows=None)
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
    assert split.where(F.col("k").isNull() & F.col("r").isNotNull()).count() == 0
    ranks = sorted(r[0] for r in split.where(F.col("k") == "hot").select("r").collect())
    assert ranks == list(range(1, 301))


def test_hot_product_salting_keeps_every_row(spark):
    from stratum.operators.enrich import lookup_left_join
    fact = spark.createDataFrame([("P1", i) for i in range(200)] + [("P2", 1), ("PX", 2)], "product_id string, n int")
    dim = spark.createDataFrame([("P1", "Lamp"), ("P2", "Mug")], "product_id string, product_name string")
    out = lookup_left_join(fact, dim, "product_id", {"product_name": "UNKNOWN"}, hot=["P1"], salts=8)
    assert out.count() == 202
    assert out.where(F.col("product_name") == "Lamp").count() == 200
    assert out.where(F.col("product_name") == "UNKNOWN").count() == 1
