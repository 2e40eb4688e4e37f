"""Column expressions: each function returns a ``pyspark.sql.Column`` built
only from Spark's built-in functions, so it stays inside whole-stage codegen.
``records.json_values`` alone needs Python, for JSON of any depth."""

from stratum.functions.text import blank_to_null, normalize_status, path_file_name
from stratum.functions.temporal import business_date, load_date_from_path, parse_strict_timestamp
from stratum.functions.measures import order_amount, to_declared_double, to_whole_int
from stratum.functions.records import record_to_json

__all__ = [
    "blank_to_null", "normalize_status", "path_file_name",
    "business_date", "load_date_from_path", "parse_strict_timestamp",
    "order_amount", "to_declared_double", "to_whole_int", "record_to_json",
]
