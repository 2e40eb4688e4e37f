"""Numeric conversions and derived measures."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stratum.functions._util import col

# A plain decimal number as text: optional sign, digits with an optional
# fraction, optional exponent. Names such as NaN or Infinity are not numbers here.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def to_declared_double(text: str | Column) -> Column:
    """Double from numeric text; NULL for anything else."""
    t = col(text)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def to_whole_int(text: str | Column) -> Column:
    """Int from numeric text with a whole value ('2', '2.0', '-3'); NULL for
    fractions, text and values outside the int range."""
    d = to_declared_double(text)
    return F.when((d == F.floor(d)) & (d >= _INT_MIN) & (d <= _INT_MAX), d.cast("int"))


def order_amount(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times unit price as an unrounded double; NULL if either is NULL."""
    return (col(quantity).cast("double") * col(unit_price).cast("double")).cast("double")
