"""Raw JSON Lines: reading landing files and typing their records.

Files are read as text lines with a fixed one-column schema, never inferred,
and each line is parsed once into a VARIANT. The declared fields are then
taken by exact key and converted to their declared types in Spark SQL, so a
malformed line, a bare value or array, or a value that does not convert is
kept as text in ``_corrupt_record`` instead of failing the read or silently
becoming NULL. Partition discovery is off: raw folders can nest several
``load_date=`` names, and the load date is derived from the path instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stratum.functions.measures import to_declared_double, to_whole_int
from stratum.schemas import RAW_ORDER_FIELDS, RAW_PRODUCT_FIELDS
from stratum.sources import filesystem

Fields = list[tuple[str, T.DataType]]
ORDER_FIELDS = [n for n, _ in RAW_ORDER_FIELDS]
PRODUCT_FIELDS = [n for n, _ in RAW_PRODUCT_FIELDS]
_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
_V = "_v"


def _decoded(c: Column) -> Column:
    # Metadata paths are URL-encoded; '+' is literal in a path, so keep it.
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def file_columns(spark: SparkSession, root: str) -> list[Column]:
    """``file_path`` (relative to ``root``) and ``file_name`` from a scan's file metadata."""
    prefix = filesystem.qualified(spark, root.rstrip("/")).rstrip("/") + "/"
    decoded = _decoded(F.col("_metadata.file_path"))
    rel = F.when(decoded.startswith(F.lit(prefix)),
                 F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)
    return [rel.alias("file_path"), _decoded(F.col("_metadata.file_name")).alias("file_name")]


def line_columns(spark: SparkSession, root: str) -> list[Column]:
    """The file columns and ``line`` from a text scan."""
    return [*file_columns(spark, root), F.col("value").alias("line")]


def read_lines(spark: SparkSession, root: str, sub: str | None = None) -> DataFrame:
    """Non-blank lines of every file under ``root`` (or ``root/sub``), with
    ``file_path`` relative to ``root`` and the file's name."""
    base = root.rstrip("/")
    src = f"{base}/{sub.strip('/')}" if sub else base
    if not filesystem.exists(spark, src):
        raise FileNotFoundError(f"no raw files at {src}")
    if not filesystem.has_data_files(spark, src):
        return spark.createDataFrame([], "file_path string, file_name string, line string")
    raw = spark.read.option("recursiveFileLookup", "true").text(src)
    return non_blank(raw.select(*line_columns(spark, base)))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``file_path`` (relative to ``root``) and ``file_name`` of every file
    under ``root``, without reading any."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"no raw files at {root}")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return found.select("path", *file_columns(spark, root))


def read_files(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Non-blank lines of the files at ``paths``, with the columns of ``read_lines``."""
    if not paths:
        return spark.createDataFrame([], "file_path string, file_name string, line string")
    exact = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]  # a path may hold wildcard characters
    return non_blank(spark.read.option("recursiveFileLookup", "true").text(exact).select(*line_columns(spark, root)))


def non_blank(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.where(~F.col(line_col).rlike(r"^\s*$"))


def with_variant(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the parsed line; NULL when the text is not valid JSON."""
    return lines.withColumn(_V, F.try_parse_json(F.col(line_col)))


def is_object(line_col: str = "line") -> Column:
    """The line is one complete JSON object and nothing else.

    The parser stops after the first value, so text behind it is only seen once the
    line stands inside something that must end after it. One enclosing array and one
    enclosing object catch every closing bracket that could end them too early."""
    line = F.col(line_col)
    return (F.col(_V).isNotNull() & line.rlike(r"^\s*\{")
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))
            & F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}"))).isNotNull())


def _is_number(type_name: Column) -> Column:
    return type_name.isin(_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def _field(name: str) -> Column:
    return F.try_variant_get(F.col(_V), f"$.{name}", "variant")


def field_type(name: str) -> Column:
    """Type name of a top-level field's value (VOID for JSON null, NULL when absent)."""
    return F.schema_of_variant(_field(name))


def present(name: str) -> Column:
    """The key exists with a non-null value."""
    f = _field(name)
    return f.isNotNull() & ~F.is_variant_null(f)


def _text(name: str) -> Column:
    return F.try_variant_get(F.col(_V), f"$.{name}", "string")


def text_field(name: str) -> Column:
    """A JSON string as its content; a number or boolean as its JSON text;
    NULL for objects, arrays, null and missing keys."""
    t = field_type(name)
    return F.when(t.isin("STRING", "BOOLEAN") | _is_number(t), raw_value_text(name))


def _numeric_source(name: str) -> Column:
    t = field_type(name)
    return F.when(_is_number(t) | (t == F.lit("STRING")), _text(name))


def whole_int_field(name: str) -> Column:
    """Int from a JSON number or numeric string with a whole value, else NULL."""
    return to_whole_int(_numeric_source(name))


def double_field(name: str) -> Column:
    """Double from a JSON number or numeric string, else NULL."""
    return to_declared_double(_numeric_source(name))


def raw_value_text(name: str, line_col: str = "line") -> Column:
    """A value's text: a string's content, otherwise its JSON text, numbers as written."""
    text = _text(name)
    written = F.regexp_extract(line_col, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # a nested field of the same name may stand first: only the same number counts
    same = _is_number(field_type(name)) & (written.try_cast("double") == text.try_cast("double"))
    return F.when(F.coalesce(same, F.lit(False)), written).otherwise(text)


def _staged_fields(df: DataFrame, names: list[str], line_col: str) -> DataFrame:
    """Parses each line once and extracts every named field's value and type
    name once, as their own columns, so later conversions reuse them."""
    df = df.withColumn(_V, F.try_parse_json(F.col(line_col)))
    df = df.withColumns({"is_object": is_object(line_col),
                         **{f"_f_{n}": F.try_variant_get(F.col(_V), f"$.{n}", "variant") for n in names}})
    return df.withColumns({
        **{f"_t_{n}": F.schema_of_variant(F.col(f"_f_{n}")) for n in names},
        **{f"_s_{n}": F.try_variant_get(F.col(f"_f_{n}"), "$", "string") for n in names},
    })


def _staged_cleanup(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(_V, *[f"{p}{n}" for n in names for p in ("_f_", "_t_", "_s_")])


def _num_text(n: str) -> Column:
    t = F.col(f"_t_{n}")
    return F.when(_is_number(t) | (t == F.lit("STRING")), F.col(f"_s_{n}"))


def _text_value(n: str, line_col: str) -> Column:
    t = F.col(f"_t_{n}")
    return F.when(_is_number(t), raw_value_text(n, line_col)).when(t.isin("STRING", "BOOLEAN"), F.col(f"_s_{n}"))


def _present(n: str) -> Column:
    t = F.col(f"_t_{n}")
    return t.isNotNull() & (t != F.lit("VOID"))


def _converted(name: str, kind: T.DataType, line_col: str) -> Column:
    if isinstance(kind, T.IntegerType):
        return to_whole_int(_num_text(name))
    if isinstance(kind, T.DoubleType):
        return to_declared_double(_num_text(name))
    return _text_value(name, line_col).try_cast(kind)


def parse_records(lines: DataFrame, fields: Fields, line_col: str = "line") -> DataFrame:
    """Adds the declared ``fields``, ``bad_fields`` (those that are present and
    non-null but did not convert, in declared order), ``is_object`` and
    ``_corrupt_record`` (the line when it is not a JSON object or one of its
    fields other than text did not convert)."""
    names = [n for n, _ in fields]
    df = _staged_fields(lines, names, line_col)
    obj = F.col("is_object")
    df = df.withColumns({n: F.when(obj, _converted(n, kind, line_col)) for n, kind in fields})
    bad = [F.when(_present(n) & F.col(n).isNull(), F.lit(n)) for n in names]
    df = df.withColumn("bad_fields", F.when(obj, F.array_compact(F.array(*bad))))
    typed = F.array(*[F.lit(n) for n, kind in fields if not isinstance(kind, T.StringType)]).cast("array<string>")
    corrupt = ~obj | F.coalesce(F.arrays_overlap("bad_fields", typed), F.lit(False))
    return _staged_cleanup(df.withColumn("_corrupt_record", F.when(corrupt, F.col(line_col))), names)


def parse_orders(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_records(lines, RAW_ORDER_FIELDS, line_col)


def parse_products(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_records(lines, RAW_PRODUCT_FIELDS, line_col)


def files_against_schema(lines: DataFrame, fields: Fields) -> DataFrame:
    """One row per ``file_path`` that holds JSON objects: how many, the declared
    fields that some of them lack, and those with values that do not convert."""
    records = parse_records(lines, fields).where("is_object").withColumn("_keys", F.json_object_keys("line"))

    def where_any(broken: Callable[[Column], Column]) -> Column:
        return F.array_compact(F.array(*[F.when(F.bool_or(broken(F.lit(n))), F.lit(n)) for n, _ in fields]))

    found = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        where_any(lambda n: ~F.array_contains("_keys", n)).alias("missing_fields"),
        where_any(lambda n: F.array_contains("bad_fields", n)).alias("bad_fields"))
    return found.withColumn("conforms", (F.size("missing_fields") == 0) & (F.size("bad_fields") == 0))


def scan_orders(spark: SparkSession, root: str, sub: str = "raw/orders") -> DataFrame:
    """Raw order records of the files under ``root/sub`` with the declared
    fields, the malformed text, and each line's path relative to ``root``."""
    parsed = parse_orders(read_lines(spark, root, sub))
    return parsed.select(*ORDER_FIELDS, "_corrupt_record", "file_path")
