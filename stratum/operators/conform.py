"""Bringing tables of any shape to declared columns: type conversion and flattening."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, MapType, StructType

from stratum.functions.measures import to_declared_double, to_whole_int


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _as_type(value: Column, given: DataType, wanted: DataType) -> Column:
    if given == wanted:
        return value
    if isinstance(given, (StructType, ArrayType, MapType)):
        return F.lit(None).cast(wanted)
    if isinstance(wanted, IntegerType):
        return to_whole_int(value.cast("string"))
    if isinstance(wanted, DoubleType):
        return to_declared_double(value.cast("string"))
    return value.try_cast(wanted)


def enforce_schema(df: DataFrame, schema: StructType, bad_fields: str = "bad_fields") -> DataFrame:
    """The declared columns in their declared types, and the names of those whose value
    does not convert without loss (such a value becomes NULL).

    Fails if a declared column is missing. Other columns are left out."""
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    values = {f.name: _as_type(_quoted(f.name), df.schema[f.name].dataType, f.dataType) for f in schema}
    bad = [F.when(_quoted(n).isNotNull() & v.isNull(), F.lit(n)) for n, v in values.items()]
    return df.select(*[v.alias(n) for n, v in values.items()], F.array_compact(F.array(*bad)).alias(bad_fields))


def flatten_nested(df: DataFrame, explode: Collection[str] = ()) -> DataFrame:
    """Members of nested objects as plain ``parent_member`` columns, at any depth.

    Arrays named in ``explode`` (by their flat names) give one row per element, and one
    row with NULL where they are empty or NULL; other arrays stay as they are."""
    while True:
        columns: list[Column] = []
        again = False
        exploding = next((f.name for f in df.schema if f.name in explode and isinstance(f.dataType, ArrayType)), None)
        for field in df.schema:
            value = _quoted(field.name)
            if isinstance(field.dataType, StructType):
                columns += [value.getField(m.name).alias(f"{field.name}_{m.name}") for m in field.dataType]
                again = True
            elif field.name == exploding:
                columns.append(F.explode_outer(value).alias(field.name))
                again = True
            else:
                columns.append(value)
        if not again:
            return df
        df = df.select(*columns)
        clashing = {c for c in df.columns if df.columns.count(c) > 1}
        if clashing:
            raise ValueError(f"flat names stand for several columns: {', '.join(sorted(clashing))}")
