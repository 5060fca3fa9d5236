"""Money expressions with exact decimal arithmetic and safe ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def fee(amount: Column, rate: str = "0.1") -> Column:
    """``amount * rate`` exactly.  ``rate`` is decimal text: a Python float
    would turn the product into an inexact double."""
    return amount * F.lit(Decimal(rate))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double from exact inputs; NULL when
    either is NULL or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth(next_value: Column, base_value: Column) -> Column:
    """Relative change ``next / base - 1``; NULL when either is NULL or base is 0."""
    return ratio(next_value, base_value) - F.lit(1.0)
