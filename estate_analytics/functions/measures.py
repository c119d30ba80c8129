"""Counts and exact means.

Spark's ``avg`` of a decimal is already rounded to six places, so rounding it again can be off by a
cent. These means divide the exact sum by the count, which also makes them independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estate_analytics.entities import AMOUNT

# Wide enough to sum a trillion maximum amounts while leaving 16 decimal places for the quotient.
_TOTAL_TYPE = "decimal(24,2)"


def count_rows(alias: str) -> Column:
    """Return the row count of a group, with the given alias."""
    return F.count("*").alias(alias)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` to two decimals, rounded half away from zero; null if count is 0."""
    return F.round(F.try_divide(total.cast(_TOTAL_TYPE), count), 2).cast(AMOUNT)


def rounded_mean(column: Column | str) -> Column:
    """Return the mean of the non-null values, rounded to two decimals."""
    return rounded_ratio(F.sum(column), F.count(column))


def mean(column: Column | str) -> Column:
    """Return the unrounded mean of the non-null values as a double."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, which a double can represent exactly."""
    return (amount * 100).cast("long")


def amount_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two amounts as a double. Equivalent fractions give identical results."""
    return F.try_divide(to_cents(numerator), to_cents(denominator))
