"""Jobs over raw landing lines (one row per line of a raw file): malformed
lines, type conversion, nested fields, schema drift and load dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.functions import load_date_from_path, path_file_name
from stratum.functions.records import json_values
from stratum.jobs._inputs import landing_lines
from stratum.schemas import RAW_ORDER_FIELDS, RAW_PRODUCT_FIELDS
from stratum.sources import landing

ORDERS_PREFIX = "raw/orders/"
PRODUCTS_PREFIX = "raw/products/"


def _lines(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    df = landing_lines(spark, root)
    if prefix:
        df = df.where(F.col("file_path").startswith(prefix))
    return landing.non_blank(df)


def json_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines, orders or products, that are not one complete JSON object."""
    df = landing.with_variant(_lines(spark, root))
    return df.where(~landing.is_object()).select("file_path", "line_no", "line")


def enforce_schema_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order records conformed to the declared types, with the fields that did not convert."""
    parsed = landing.parse_orders(_lines(spark, root, ORDERS_PREFIX)).where(F.col("is_object"))
    return parsed.select("file_path", "line_no", *landing.ORDER_FIELDS, "bad_fields")


def type_conversion_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw order values that cannot become their declared numeric type, by field and value."""
    df = landing.with_variant(_lines(spark, root, ORDERS_PREFIX)).where(landing.is_object())
    q_bad = landing.present("quantity") & landing.whole_int_field("quantity").isNull()
    p_bad = landing.present("unit_price") & landing.double_field("unit_price").isNull()
    fails = F.filter(F.array(
        F.when(q_bad, F.struct(F.lit("quantity").alias("field"), landing.raw_value_text("quantity").alias("raw_value"))),
        F.when(p_bad, F.struct(F.lit("unit_price").alias("field"), landing.raw_value_text("unit_price").alias("raw_value"))),
    ), lambda x: x.isNotNull())
    exploded = df.select("file_path", F.explode(fails).alias("f"))
    return exploded.groupBy(F.col("f.field").alias("field"), F.col("f.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"))


def flatten_nested_orders(spark: SparkSession, root: str) -> DataFrame:
    """The nested channel object and extra top-level fields as plain columns."""
    df = landing.with_variant(_lines(spark, root, ORDERS_PREFIX)).where(landing.is_object())
    v = F.col("_v")

    def string_at(path: str):
        return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING",
                      F.try_variant_get(v, path, "string"))

    return df.select("file_path", "line_no",
                     landing.text_field("order_id").alias("order_id"),
                     string_at("$.channel.source").alias("channel_source"),
                     string_at("$.channel.device").alias("channel_device"),
                     string_at("$.currency").alias("currency"),
                     landing.present("note").alias("has_note"))


def explode_product_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per product line and tag, with the tag's position."""
    df = landing.with_variant(_lines(spark, root, PRODUCTS_PREFIX)).where(landing.is_object())
    tags = F.try_variant_get(F.col("_v"), "$.tags", "array<string>")
    return (df.select("file_path", "line_no", landing.text_field("product_id").alias("product_id"),
                      F.posexplode(tags).alias("position", "tag"))
            .select("file_path", "line_no", F.col("position").cast("int"), "product_id", "tag"))


def flatten_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per single value of each raw record, whatever fields it has."""
    df = landing.with_variant(_lines(spark, root)).where(landing.is_object())
    return df.select("file_path", "line_no", F.inline(json_values("line")))


def validate_landing_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each raw file against the declared fields of its source."""
    orders, products = (
        landing.files_against_schema(_lines(spark, root, prefix), fields).withColumn("source", F.lit(source))
        for source, prefix, fields in (("orders", ORDERS_PREFIX, RAW_ORDER_FIELDS), ("products", PRODUCTS_PREFIX, RAW_PRODUCT_FIELDS)))
    return orders.unionByName(products).select("file_path", "source", "records", "missing_fields", "bad_fields", "conforms")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared top-level fields that appear, and declared fields that are absent, per source."""
    df = landing.with_variant(_lines(spark, root)).where(landing.is_object())
    source = (F.when(F.col("file_path").startswith(ORDERS_PREFIX), F.lit("orders"))
              .when(F.col("file_path").startswith(PRODUCTS_PREFIX), F.lit("products")))
    df = df.withColumn("source", source).where(F.col("source").isNotNull()) \
        .withColumn("keys", F.json_object_keys("line"))
    orders = F.array(*[F.lit(c) for c in landing.ORDER_FIELDS])
    products = F.array(*[F.lit(c) for c in landing.PRODUCT_FIELDS])
    declared = F.when(F.col("source") == "orders", orders).otherwise(products)
    df = df.withColumn("declared", declared)
    extra = F.transform(F.array_distinct(F.array_except(F.col("keys"), F.col("declared"))),
                        lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind")))
    missing = F.transform(F.array_except(F.col("declared"), F.col("keys")),
                          lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind")))
    out = df.select("source", "file_path", F.explode(F.concat(extra, missing)).alias("d"))
    return out.groupBy("source", F.col("d.field").alias("field"), F.col("d.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"))


def load_date_from_path_report(spark: SparkSession, root: str) -> DataFrame:
    """Each raw file's name and the load date its path gives."""
    df = landing_lines(spark, root).select("file_path").distinct()
    return df.select("file_path", path_file_name("file_path").alias("source_file_name"),
                     load_date_from_path("file_path").alias("load_date"))


# Expected-result SQL (DuckDB dialect) over landing_lines registered under its name.
LOAD_DATE_FROM_PATH_SQL = """
SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS source_file_name,
       nullif(regexp_extract(file_path, 'load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS load_date
FROM landing_lines
"""

ENFORCE_SCHEMA_ORDERS_SQL = """
WITH objects AS (
  SELECT file_path, line_no, line FROM landing_lines
  WHERE file_path LIKE 'raw/orders/%' AND NOT regexp_full_match(line, '\\s*')
    AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'),
typed AS (
  SELECT *,
    json_type(line, '$.quantity') AS t_q, line ->> '$.quantity' AS s_q,
    json_type(line, '$.unit_price') AS t_p, line ->> '$.unit_price' AS s_p
  FROM objects),
conv AS (
  SELECT *,
    CASE WHEN t_q IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (t_q = 'VARCHAR' AND regexp_full_match(s_q, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN try_cast(s_q AS DOUBLE) END AS d_q,
    CASE WHEN t_p IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (t_p = 'VARCHAR' AND regexp_full_match(s_p, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN try_cast(s_p AS DOUBLE) END AS unit_price
  FROM typed),
final AS (
  SELECT *, CASE WHEN d_q = floor(d_q) AND d_q BETWEEN -2147483648 AND 2147483647 THEN CAST(d_q AS INTEGER) END AS quantity
  FROM conv)
SELECT file_path, line_no,
  CASE WHEN json_type(line, '$.order_id') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.order_id' END AS order_id,
  CASE WHEN json_type(line, '$.customer_id') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.customer_id' END AS customer_id,
  CASE WHEN json_type(line, '$.product_id') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.product_id' END AS product_id,
  CASE WHEN json_type(line, '$.order_date') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.order_date' END AS order_date,
  quantity, unit_price,
  CASE WHEN json_type(line, '$.order_status') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.order_status' END AS order_status,
  list_filter([
    CASE WHEN json_type(line, '$.order_id') IN ('OBJECT', 'ARRAY') THEN 'order_id' END,
    CASE WHEN json_type(line, '$.customer_id') IN ('OBJECT', 'ARRAY') THEN 'customer_id' END,
    CASE WHEN json_type(line, '$.product_id') IN ('OBJECT', 'ARRAY') THEN 'product_id' END,
    CASE WHEN json_type(line, '$.order_date') IN ('OBJECT', 'ARRAY') THEN 'order_date' END,
    CASE WHEN t_q IS NOT NULL AND t_q <> 'NULL' AND quantity IS NULL THEN 'quantity' END,
    CASE WHEN t_p IS NOT NULL AND t_p <> 'NULL' AND unit_price IS NULL THEN 'unit_price' END,
    CASE WHEN json_type(line, '$.order_status') IN ('OBJECT', 'ARRAY') THEN 'order_status' END], lambda x: x IS NOT NULL) AS bad_fields
FROM final
"""

JSON_CORRUPT_LINES_SQL = """
SELECT file_path, line_no, line FROM landing_lines
WHERE NOT regexp_full_match(line, '\\s*') AND coalesce(CASE WHEN json_valid(line) THEN json_type(line) END, '') <> 'OBJECT'
"""

FLATTEN_NESTED_ORDERS_SQL = """
SELECT file_path, line_no,
  CASE WHEN json_type(line, '$.order_id') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN line ->> '$.order_id' END AS order_id,
  CASE WHEN json_type(line, '$.channel.source') = 'VARCHAR' THEN line ->> '$.channel.source' END AS channel_source,
  CASE WHEN json_type(line, '$.channel.device') = 'VARCHAR' THEN line ->> '$.channel.device' END AS channel_device,
  CASE WHEN json_type(line, '$.currency') = 'VARCHAR' THEN line ->> '$.currency' END AS currency,
  coalesce(json_type(line, '$.note') <> 'NULL', false) AS has_note
FROM landing_lines
WHERE file_path LIKE 'raw/orders/%' AND NOT regexp_full_match(line, '\\s*')
  AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH objects AS (
  SELECT file_path, CASE WHEN file_path LIKE 'raw/orders/%' THEN 'orders' ELSE 'products' END AS source,
         CASE WHEN json_valid(line) THEN json_keys(line) END AS keys
  FROM landing_lines
  WHERE (file_path LIKE 'raw/orders/%' OR file_path LIKE 'raw/products/%') AND NOT regexp_full_match(line, '\\s*')
    AND CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT'),
declared AS (
  SELECT *, CASE WHEN source = 'orders'
      THEN ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'unit_price', 'order_status']
      ELSE ['product_id', 'product_name', 'category', 'brand'] END AS fields
  FROM objects),
drift AS (
  SELECT source, file_path, unnest(list_distinct(list_filter(keys, lambda k: NOT list_contains(fields, k)))) AS field,
         'extra' AS kind FROM declared
  UNION ALL
  SELECT source, file_path, unnest(list_filter(fields, lambda f: NOT list_contains(keys, f))) AS field,
         'missing' AS kind FROM declared)
SELECT source, field, kind, count(*) AS lines, count(DISTINCT file_path) AS files FROM drift GROUP BY ALL
"""
