"""Arithmetic that treats a missing measure the way a dashboard does.

A count over no rows is missing (NULL), not zero; a missing value divided by
a number is missing; a missing value plus a number is that number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nullif_zero(value: Column) -> Column:
    """NULL when ``value`` is 0, else ``value``."""
    return F.when(value != 0, value)


def blank_plus(a: Column, b: Column) -> Column:
    """``a + b`` where a missing operand counts as absent; NULL only if both are."""
    return F.coalesce(a + b, a, b)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL for a NULL operand or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count: the sum is cast to double, then divided."""
    return F.try_divide(total.cast("double"), count.cast("double"))
