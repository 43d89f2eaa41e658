"""Numeric expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return F.when(~F.isnan(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def bucket_label(
    value: Column, upper_bounds: Mapping[str, float], lower_bound: float = 0
) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``value``, or null if out of range."""
    first_match = F.coalesce(
        *(F.when(value <= bound, label) for label, bound in upper_bounds.items())
    )
    return F.when(value >= lower_bound, first_match)


def percent_of(count: Column, percent: float) -> Column:
    """Return ``percent`` of ``count``. Multiplying first keeps integer results exact: 35% of 180 is 63, not 62.99."""
    return count * percent / 100
