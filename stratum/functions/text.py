"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stratum.functions._util import col


def blank_to_null(c: str | Column) -> Column:
    """NULL when the text is empty or made only of spaces (U+0020); otherwise the
    value unchanged. Tabs and non-breaking spaces are not blank and nothing is trimmed."""
    c = col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def normalize_status(c: str | Column) -> Column:
    """Status with outer spaces (U+0020 only) removed, then lower-cased."""
    return F.lower(F.trim(col(c)))


def path_file_name(path: str | Column) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(col(path), r"([^/]*)$", 1)
