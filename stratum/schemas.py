"""Declared schemas of the eight layer tables.

Readers never infer types: raw files are parsed against the field lists below
and every later layer is written with exactly these columns, so appends cannot
drift between numeric types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw order record fields, in the order the source system documents them.
RAW_ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", S),
    ("customer_id", S),
    ("product_id", S),
    ("order_date", S),
    ("quantity", I),
    ("unit_price", D),
    ("order_status", S),
]

# Raw product record fields.
RAW_PRODUCT_FIELDS: list[tuple[str, T.DataType]] = [
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("brand", S),
]

# Lineage columns added by the ingest, in stored order (load_date is the partition column).
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file_name", S),
    ("ingestion_timestamp", TS),
    ("load_date", S),
    ("pipeline_run_id", S),
]

CORRUPT_FIELD = ("_corrupt_record", S)

RAW_ORDERS = _struct(RAW_ORDER_FIELDS)
RAW_PRODUCTS = _struct(RAW_PRODUCT_FIELDS)
BRONZE_ORDERS = _struct(RAW_ORDER_FIELDS + [CORRUPT_FIELD] + LINEAGE_FIELDS)
BRONZE_PRODUCTS = _struct(RAW_PRODUCT_FIELDS + [CORRUPT_FIELD] + LINEAGE_FIELDS)

CURATED_ORDERS = _struct([
    ("order_id", S),
    ("customer_id", S),
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("brand", S),
    ("order_timestamp", TS),
    ("order_date", DT),
    ("quantity", I),
    ("unit_price", D),
    ("order_amount", D),
    ("order_status", S),
    ("load_date", S),
    ("pipeline_run_id", S),
])

REJECTED_ORDERS = _struct([
    ("raw_record", S),
    ("rejection_reason", S),
    ("source_file_name", S),
    ("load_date", S),
    ("pipeline_run_id", S),
])

DAILY_PRODUCT_SALES = _struct([
    ("order_date", DT),
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("total_orders", I),
    ("total_quantity", I),
    ("total_sales", D),
])

CATEGORY_SALES = _struct([
    ("order_date", DT),
    ("category", S),
    ("total_orders", I),
    ("total_quantity", I),
    ("total_sales", D),
])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
