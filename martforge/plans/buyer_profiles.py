"""Who buys: distinct dealer buyers by gender and age band, overall and by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.bands import age_band
from martforge.functions.dates import in_years
from martforge.plans.dealer_mart import PROFILE_CTE_SQL, order_buyers
from martforge.sources.tables import DealerTables

#: log2 of the HyperLogLog sketch buckets (relative standard error near 0.8%).
SKETCH_LG_K = 14


def with_age_band(rows: DataFrame) -> DataFrame:
    """Add the dealer ``ageband`` label derived from ``age``."""
    return rows.withColumn("ageband", age_band(F.col("age")))


def buyer_profile(profile: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct non-NULL buyers (``tot_mem``) per combination of ``by``.

    Text keys are compared exactly as stored and NULL is a group of its own.
    Spark plans the distinct count as a shuffle on (keys, buyer) followed by a
    small one on the keys, so a large group is spread over many tasks.
    """
    return profile.groupBy(*by).agg(F.count_distinct("mem_no").alias("tot_mem"))


def buyer_profile_by_year(profile: DataFrame, base_year: int = 2020, next_year: int = 2021) -> DataFrame:
    """Distinct buyers in each of two years per gender and age band, with
    gender subtotals (``level`` 1) and a grand total (``level`` 3).

    The rows are first reduced to one per (gender, band, buyer) with a flag per
    year, so the rollup and its distinct counts run over buyers rather than
    over every mart row.  Rows of other years still create groups.
    """
    flags = (profile.groupBy("gender", "ageband", "mem_no")
             .agg(F.max(in_years(F.col("order_date"), base_year)).alias("_base"),
                  F.max(in_years(F.col("order_date"), next_year)).alias("_next")))
    return (flags.rollup("gender", "ageband")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count_distinct(F.when(F.col("_base"), F.col("mem_no"))).alias("buyers_base"),
                 F.count_distinct(F.when(F.col("_next"), F.col("mem_no"))).alias("buyers_next"))
            .select("gender", "ageband", "level", "buyers_base", "buyers_next"))


def approx_buyer_profile_by_year(profile: DataFrame, base_year: int = 2020, next_year: int = 2021,
                                 lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers per gender and age band in two years.

    HyperLogLog sketches merge map-side, so this is one pass and one small
    shuffle whatever the size of a group; a group with no buyer in a year
    estimates exactly 0.
    """
    def estimate(year: int) -> F.Column:
        buyer = F.when(in_years(F.col("order_date"), year), F.col("mem_no"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(buyer, lg_k))
    return (profile.groupBy("gender", "ageband")
            .agg(estimate(base_year).cast("double").alias("buyers_base"),
                 estimate(next_year).cast("double").alias("buyers_next")))


def _profile(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return with_age_band(order_buyers(tables.orders, tables.members))


def run_buyer_profile_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return buyer_profile(_profile(spark, root), ["gender"])


def run_buyer_profile_by_ageband(spark: SparkSession, root: str) -> DataFrame:
    return buyer_profile(_profile(spark, root), ["ageband"])


def run_buyer_profile_by_gender_ageband(spark: SparkSession, root: str) -> DataFrame:
    return buyer_profile(_profile(spark, root), ["gender", "ageband"])


def run_buyer_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return buyer_profile_by_year(_profile(spark, root))


def run_approx_buyer_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_buyer_profile_by_year(_profile(spark, root))


BUYER_PROFILE_BY_GENDER_SQL = f"""
WITH {PROFILE_CTE_SQL}
SELECT gender, COUNT(DISTINCT mem_no) AS tot_mem FROM profile GROUP BY gender
"""

BUYER_PROFILE_BY_AGEBAND_SQL = f"""
WITH {PROFILE_CTE_SQL}
SELECT ageband, COUNT(DISTINCT mem_no) AS tot_mem FROM profile GROUP BY ageband
"""

BUYER_PROFILE_BY_GENDER_AGEBAND_SQL = f"""
WITH {PROFILE_CTE_SQL}
SELECT gender, ageband, COUNT(DISTINCT mem_no) AS tot_mem FROM profile GROUP BY gender, ageband
"""

BUYER_PROFILE_BY_YEAR_SQL = f"""
WITH {PROFILE_CTE_SQL}
SELECT gender, ageband, CAST(GROUPING(gender, ageband) AS INT) AS level,
       COUNT(DISTINCT CASE WHEN year(order_date) = 2020 THEN mem_no END) AS buyers_base,
       COUNT(DISTINCT CASE WHEN year(order_date) = 2021 THEN mem_no END) AS buyers_next
FROM profile GROUP BY ROLLUP (gender, ageband)
"""
