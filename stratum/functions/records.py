"""Row payloads."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, functions as F

from stratum.functions._util import col


def record_to_json(*cols: str | Column) -> Column:
    """JSON object of the given columns in the given order; NULL fields are
    omitted, so an all-NULL row gives '{}'."""
    return F.to_json(F.struct(*[col(c) for c in cols]))


def json_values(line: str | Column) -> Column:
    """Every string, number, boolean and null of a complete JSON text, of any shape, as
    an array of ``field``, ``positions`` and ``value``.

    ``field`` joins the keys that lead to the value with ``_``; ``positions`` are its
    places in the arrays around it, outermost first. Numbers stay as written."""

    @F.pandas_udf("array<struct<field:string,positions:array<int>,value:string>>")
    def values(lines: pd.Series) -> pd.Series:
        return pd.Series([list(_values(json.loads(text, parse_int=str, parse_float=str, strict=False))) for text in lines])

    return values(col(line))


def _values(record: object) -> Iterator[dict[str, object]]:
    open_parts: list[tuple[list[str], list[int], object]] = [([], [], record)]
    while open_parts:
        keys, positions, part = open_parts.pop()
        if isinstance(part, dict):
            open_parts += [([*keys, k], positions, v) for k, v in part.items()]
        elif isinstance(part, list):
            open_parts += [(keys, [*positions, i], v) for i, v in enumerate(part)]
        else:
            text = str(part).lower() if isinstance(part, bool) else part
            yield {"field": _storable("_".join(keys)), "positions": positions, "value": text and _storable(text)}


def _storable(text: str) -> str:
    """Half of a surrogate pair, which JSON can escape, has no UTF-8 form."""
    return text.encode("utf-8", "replace").decode()
