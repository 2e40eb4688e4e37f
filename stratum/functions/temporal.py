"""Dates and times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stratum.functions._util import col

ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exact shape of ORDER_TIME_FORMAT: two-digit fields, one space, nothing around it.
ORDER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A load date folder: 'load_date=' directly followed by four digits, '-', two, '-', two.
LOAD_DATE_IN_PATH = r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def parse_strict_timestamp(c: str | Column, fmt: str = ORDER_TIME_FORMAT,
                           shape: str | None = ORDER_TIME_SHAPE) -> Column:
    """Timestamp parsed from text that matches the format exactly and names a
    real calendar time; NULL otherwise, never an error (also under ANSI mode)."""
    c = col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def business_date(ts: str | Column) -> Column:
    """Calendar day of a timestamp in the session time zone."""
    return F.to_date(col(ts))


def load_date_from_path(path: str | Column) -> Column:
    """The ten characters after the first 'load_date=' that is followed by a
    dddd-dd-dd date, unchecked as a calendar date; NULL when there is none."""
    v = F.regexp_extract(col(path), LOAD_DATE_IN_PATH, 1)
    return F.when(v != F.lit(""), v)
