"""Helpers for counts, sums and percentages."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is null or 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build one named aggregate per condition, counting the rows that satisfy it."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def column_totals(columns: Iterable[str]) -> list[Column]:
    """Return the `total` of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in columns]
