"""Segment labels: age bands, campaign age segments and value tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Dealer age bands as (label, lowest age, highest age); other ages, NULL
#: included, fall in ``AGE_BAND_OTHER``.
AGE_BANDS = (("under_20", None, 19), ("20s", 20, 29), ("30s", 30, 39),
             ("40s", 40, 49), ("50s", 50, 59))
AGE_BAND_OTHER = "60_plus"

#: Retail campaign segments over the decade band, as (label, low, high)
#: inclusive; anything else, NULL included, is ``AGE_SEGMENT_OTHER``.
AGE_SEGMENTS = (("2030", 20, 30), ("4050", 40, 50))
AGE_SEGMENT_OTHER = "OTHER"

#: Value tiers, first match wins: (label, minimum spend, minimum frequency).
#: A None bound is not tested.  Members matching none are ``VALUE_TIER_OTHER``.
VALUE_TIERS = (
    ("1_VVIP", 1_000_000_000, 3),
    ("2_VIP", 500_000_000, 2),
    ("3_GOLD", 300_000_000, None),
    ("4_SILVER", 100_000_000, None),
    ("5_BRONZE", None, 1),
)
VALUE_TIER_OTHER = "6_POTENTIAL"


def _first_match(branches: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, label in branches:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def age_band(age: Column, unknown_label: str | None = None) -> Column:
    """Dealer age band of an age in years.

    A NULL age takes the last band like any unmatched age, as the analysis has
    always done; pass ``unknown_label`` to give unknown ages their own label.
    """
    branches = []
    if unknown_label is not None:
        branches.append((age.isNull(), unknown_label))
    for label, low, high in AGE_BANDS:
        cond = age <= high if low is None else age.between(low, high)
        branches.append((cond, label))
    return _first_match(branches, AGE_BAND_OTHER)


def age_segment(ageband: Column) -> Column:
    """Coarse campaign segment of a retail decade band."""
    return _first_match([(ageband.between(lo, hi), label) for label, lo, hi in AGE_SEGMENTS],
                        AGE_SEGMENT_OTHER)


def value_tier(amount: Column, frequency: Column, tiers=VALUE_TIERS,
               otherwise: str = VALUE_TIER_OTHER) -> Column:
    """Value tier from spend and purchase frequency; a NULL fails every test."""
    branches = []
    for label, min_amount, min_freq in tiers:
        cond = F.lit(True)
        if min_amount is not None:
            cond = cond & (amount >= min_amount)
        if min_freq is not None:
            cond = cond & (frequency >= min_freq)
        branches.append((cond, label))
    return _first_match(branches, otherwise)


def value_tier_sql(amount: str, frequency: str, tiers=VALUE_TIERS, otherwise: str = VALUE_TIER_OTHER) -> str:
    """The value-tier rule as a SQL ``CASE`` expression over two SQL operands."""
    branches = []
    for label, min_amount, min_freq in tiers:
        tests = ([f"{amount} >= {min_amount}"] if min_amount is not None else []) + \
                ([f"{frequency} >= {min_freq}"] if min_freq is not None else [])
        branches.append(f"WHEN {' AND '.join(tests)} THEN '{label}'")
    return f"CASE {' '.join(branches)} ELSE '{otherwise}' END"


def age_band_sql(age: str) -> str:
    """The dealer age-band rule as a SQL ``CASE`` expression."""
    branches = [f"WHEN {age} <= {high} THEN '{label}'" if low is None else
                f"WHEN {age} BETWEEN {low} AND {high} THEN '{label}'" for label, low, high in AGE_BANDS]
    return f"CASE {' '.join(branches)} ELSE '{AGE_BAND_OTHER}' END"


def age_segment_sql(ageband: str) -> str:
    """The retail campaign-segment rule as a SQL ``CASE`` expression."""
    branches = [f"WHEN {ageband} BETWEEN {low} AND {high} THEN '{label}'" for label, low, high in AGE_SEGMENTS]
    return f"CASE {' '.join(branches)} ELSE '{AGE_SEGMENT_OTHER}' END"
