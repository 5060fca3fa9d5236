"""Date expressions: period filters the Parquet scan can push down, and the
calendar features used in reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_years(col: Column, first: int, last: int | None = None) -> Column:
    """``first <= year(col) <= last`` written as a half-open date range.

    ``year(col) = y`` only lets the scan skip NULL dates; a range on the column
    itself reaches the Parquet reader as two pushed filters, so row groups
    outside the period are never decoded.
    """
    last = first if last is None else last
    return (col >= F.lit(dt.date(first, 1, 1))) & (col < F.lit(dt.date(last + 1, 1, 1)))


def date_key(col: Column, padded: bool = False) -> Column:
    """Year, month and day concatenated as text.

    Unpadded (2020-01-05 gives ``202015``) by default, which is ambiguous
    (11 January and 1 November collide); ``padded=True`` gives ``20200105``.
    """
    if padded:
        return F.date_format(col, "yyyyMMdd")
    return F.concat(F.year(col).cast("string"), F.month(col).cast("string"),
                    F.dayofmonth(col).cast("string"))


def year_month(col: Column) -> Column:
    """The ``YYYYMM`` period of a date, as an integer."""
    return F.year(col) * 100 + F.month(col)


def period_diff(later: Column, earlier: Column) -> Column:
    """Months from period ``earlier`` to period ``later``, both ``YYYYMM`` integers."""
    def months(p: Column) -> Column:
        return F.floor(p / 100).cast("int") * 12 + p % 100
    return (months(later) - months(earlier)).cast("int")


def calendar_features(col: Column) -> dict[str, Column]:
    """Calendar features of a date column, keyed by output name.

    ``day_of_week`` runs from Sunday 1 to Saturday 7, ``weekday`` from Monday 0
    to Sunday 6, and ``day_name`` is the full English weekday name.
    """
    return {
        "date_key": date_key(col),
        "day_of_week": F.dayofweek(col),
        "weekday": F.weekday(col),
        "day_of_year": F.dayofyear(col),
        "order_year": F.year(col),
        "order_month": F.month(col),
        "day_name": F.date_format(col, "EEEE"),
        "quarter": F.quarter(col),
        "day_of_month": F.dayofmonth(col),
    }


def age_in_days(col: Column, as_of: dt.date) -> Column:
    """Whole days from ``col`` to the fixed reporting date ``as_of``."""
    return F.datediff(F.lit(as_of), col)
