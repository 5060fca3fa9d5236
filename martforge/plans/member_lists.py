"""Member lists for campaigns: register rows selected by address, age band,
gender and wildcard patterns.

Text tests ignore letter case only; spaces, accents and Unicode form count and
a NULL never matches, so a row is kept only when its whole condition is true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.text import equals_ignoring_case, like_ignoring_case
from martforge.sources.tables import read_table

#: A city present in the register, used by the list jobs.
DEFAULT_CITY = "northvale"


def members_outside_city(members: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Register rows whose address is not ``city``; NULL addresses are excluded."""
    return members.where(~equals_ignoring_case(F.col("addr"), city))


def members_in_ageband_range(members: DataFrame, low: int = 20, high: int = 40) -> DataFrame:
    """Register rows with ``low <= ageband <= high``."""
    return members.where(F.col("ageband").between(low, high))


def address_pattern_members(members: DataFrame, pattern: str = "%ae%") -> DataFrame:
    """Register rows whose whole address matches the wildcard ``pattern``."""
    return members.where(like_ignoring_case(F.col("addr"), pattern))


def targeted_members(members: DataFrame, gender: str = "man", ageband: int = 20,
                     city: str = DEFAULT_CITY) -> DataFrame:
    """``(gender and ageband) or city``: men in their twenties, or anyone in ``city``."""
    cond = ((equals_ignoring_case(F.col("gender"), gender) & (F.col("ageband") == ageband))
            | equals_ignoring_case(F.col("addr"), city))
    return members.where(cond)


def members_preview(members: DataFrame, gender: str = "man", n: int = 10) -> DataFrame:
    """The first ``n`` matching register rows in full column order, NULLs
    first: a repeatable preview.  Spark keeps a top ``n`` per task and merges
    them, so no task sorts the whole register."""
    order = [F.col(c).asc_nulls_first() for c in ("mem_no", "gender", "ageband", "addr", "join_date")]
    return members.where(equals_ignoring_case(F.col("gender"), gender)).orderBy(*order).limit(n)


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_members")


def run_members_outside_city(spark: SparkSession, root: str) -> DataFrame:
    return members_outside_city(_members(spark, root))


def run_members_in_ageband_range(spark: SparkSession, root: str) -> DataFrame:
    return members_in_ageband_range(_members(spark, root))


def run_address_pattern_members(spark: SparkSession, root: str) -> DataFrame:
    return address_pattern_members(_members(spark, root))


def run_targeted_members(spark: SparkSession, root: str) -> DataFrame:
    return targeted_members(_members(spark, root))


def run_members_preview(spark: SparkSession, root: str) -> DataFrame:
    return members_preview(_members(spark, root))


MEMBERS_OUTSIDE_CITY_SQL = "SELECT * FROM shop_members WHERE lower(addr) <> 'northvale'"

MEMBERS_IN_AGEBAND_RANGE_SQL = "SELECT * FROM shop_members WHERE ageband BETWEEN 20 AND 40"

ADDRESS_PATTERN_MEMBERS_SQL = "SELECT * FROM shop_members WHERE addr ILIKE '%ae%'"

TARGETED_MEMBERS_SQL = """
SELECT * FROM shop_members
WHERE (lower(gender) = 'man' AND ageband = 20) OR lower(addr) = 'northvale'
"""

MEMBERS_PREVIEW_SQL = """
SELECT * FROM shop_members WHERE lower(gender) = 'man'
ORDER BY mem_no NULLS FIRST, gender NULLS FIRST, ageband NULLS FIRST, addr NULLS FIRST,
         join_date NULLS FIRST
LIMIT 10
"""
