"""Ordered data-quality rules and the quarantine split.

A rule is a code and a predicate that is true when a row breaks it. Rules are
evaluated in order and the first true one names the row's rejection reason; a
predicate that evaluates to NULL does not reject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    broken: Column

    def __repr__(self) -> str:
        return f"Rule({self.code})"


def first_failure(rules: list[Rule]) -> Column:
    """Code of the first rule the row breaks, or NULL when it passes all."""
    expr = None
    for r in rules:
        expr = F.when(r.broken, F.lit(r.code)) if expr is None else expr.when(r.broken, F.lit(r.code))
    return expr.otherwise(F.lit(None).cast("string"))


def all_failures(rules: list[Rule]) -> Column:
    """Array of the codes of every rule the row breaks, in rule order."""
    codes = F.array(*[F.when(r.broken, F.lit(r.code)) for r in rules])
    return F.filter(codes, lambda c: c.isNotNull())


def classify(df: DataFrame, rules: list[Rule], reason_col: str = "rejection_reason") -> DataFrame:
    return df.withColumn(reason_col, first_failure(rules))


def rejected_rows(df: DataFrame, reason_col: str = "rejection_reason") -> DataFrame:
    return df.where(F.col(reason_col).isNotNull())


def accepted_rows(df: DataFrame, reason_col: str = "rejection_reason") -> DataFrame:
    return df.where(F.col(reason_col).isNull())


def complete_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows in which every required column is non-NULL (NaN counts as present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def first_missing(required: list[str]) -> Column:
    """Name of the first required column that is NULL, or NULL when none is."""
    expr = None
    for c in required:
        test = F.col(c).isNull()
        expr = F.when(test, F.lit(c)) if expr is None else expr.when(test, F.lit(c))
    return expr
