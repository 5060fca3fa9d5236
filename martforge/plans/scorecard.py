"""One scorecard row per dealer customer: age band, value tier, retention and
first and last purchase, from a single aggregation of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.bands import VALUE_TIERS, age_band, age_band_sql, value_tier, value_tier_sql
from martforge.functions.dates import in_years
from martforge.plans.dealer_mart import SALES_MART_SQL, order_lines, per_registration
from martforge.sources.tables import DealerTables


def member_scorecard(members: DataFrame, mart: DataFrame, base_year: int = 2020,
                     next_year: int = 2021, tiers=VALUE_TIERS, lines_once: bool = False) -> DataFrame:
    """Per register row: ``mem_no, age, ageband, segmentation, retention_yn,
    first_order_date, last_order_date``.

    The tier grades spend and line frequency over ``base_year`` to
    ``next_year``; ``retention_yn`` is ``Y`` when the customer bought in both
    years, ``N`` when only in the base year, NULL when not in the base year.
    Everything per buyer comes from one aggregation, joined once to the register.
    With ``lines_once``, ``mart`` holds each order line once, not once per register
    row of its buyer.
    """
    period = in_years(F.col("order_date"), min(base_year, next_year), max(base_year, next_year))
    per_buyer = mart.groupBy("mem_no").agg(
        F.sum(F.when(period, F.col("sales_amt"))).alias("_amt"),
        F.count(F.when(period, F.lit(1))).alias("_fr"),
        F.max(in_years(F.col("order_date"), base_year)).alias("_base"),
        F.max(in_years(F.col("order_date"), next_year)).alias("_next"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    if lines_once:
        per_buyer = per_registration(per_buyer, members, ["_amt", "_fr"])
    joined = members.select("mem_no", "age").join(per_buyer, "mem_no", "left")
    retention = F.when(F.col("_base") & F.col("_next"), "Y").when(F.col("_base"), "N")
    return joined.select("mem_no", "age", age_band(F.col("age")).alias("ageband"),
                         value_tier(F.col("_amt"), F.col("_fr"), tiers).alias("segmentation"),
                         retention.alias("retention_yn"), "first_order_date", "last_order_date")


def run_dealer_member_scorecard(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return member_scorecard(tables.members, order_lines(tables), lines_once=True)


DEALER_MEMBER_SCORECARD_SQL = f"""
WITH mart AS ({SALES_MART_SQL}),
p AS (SELECT mem_no,
             SUM(CASE WHEN year(order_date) BETWEEN 2020 AND 2021 THEN sales_amt END) AS amt,
             COUNT(CASE WHEN year(order_date) BETWEEN 2020 AND 2021 THEN 1 END) AS fr,
             MAX(CASE WHEN year(order_date) = 2020 THEN 1 ELSE 0 END) AS b,
             MAX(CASE WHEN year(order_date) = 2021 THEN 1 ELSE 0 END) AS n,
             MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
      FROM mart GROUP BY mem_no)
SELECT m.mem_no, m.age,
       {age_band_sql("m.age")} AS ageband,
       {value_tier_sql("p.amt", "p.fr")} AS segmentation,
       CASE WHEN p.b = 1 AND p.n = 1 THEN 'Y' WHEN p.b = 1 THEN 'N' END AS retention_yn,
       p.first_order_date, p.last_order_date
FROM car_members m LEFT JOIN p ON m.mem_no = p.mem_no
"""
