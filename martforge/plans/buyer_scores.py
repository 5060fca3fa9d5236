"""Scores from 1 to 5 for how recently, how often and for how much buyers bought.

A score says in which fifth of all buyers somebody stands, and buyers with equal values
get equal scores.  The distinct values are counted and summed up in order, over ranges
of values that different tasks work on; the least value of each score is all that is
needed after that, so no task ever holds all buyers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.operators.grouping import without_copies
from martforge.operators.sequence import running_aggregates
from martforge.sources.storage import freeze
from martforge.sources.tables import read_table

BANDS = 5


def buyer_values(orders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``recency_days`` before the end of the last year, ``orders`` and ``tot_amt`` per buyer; copies of an order count once."""
    taken = orders.where(in_years(F.col("order_date"), first_year, last_year) & F.col("mem_no").isNotNull())
    return without_copies(taken, "order_no").groupBy("mem_no").agg(
        F.datediff(F.lit(dt.date(last_year, 12, 31)), F.max("order_date")).alias("recency_days"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("sales_amt"), F.lit(0)).cast("decimal(38,2)").alias("tot_amt"))


def band_starts(buyers: DataFrame, goodness: Column, bands: int = BANDS) -> DataFrame:
    """One row with ``starts``: the least ``goodness`` of each score that somebody has, at most ``bands`` of them."""
    values = buyers.groupBy(goodness.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    through = running_aggregates(values, ["value"], {"through": ("sum", F.col("n"))})
    worse = F.col("through") - F.col("n")
    score = 1 + F.floor(bands * worse / buyers.agg(F.count(F.lit(1))).scalar())
    starts = through.groupBy(score.cast("int").alias("score")).agg(F.min("value").alias("value"))
    return starts.agg(F.collect_list(F.struct("value", "score")).alias("starts"))


def score_buyers(buyers: DataFrame, bands: int = BANDS) -> DataFrame:
    """``buyers`` with ``r_score``, ``f_score`` and ``m_score``: 1 + floor(bands * share of buyers with a worse value)."""
    def with_score(scored: DataFrame, name: str, goodness: Column) -> DataFrame:
        reached = F.filter("starts", lambda start: start["value"] <= goodness)
        # the other side is a single row
        return scored.crossJoin(F.broadcast(band_starts(buyers, goodness, bands))).withColumn(
            name, F.array_max(F.transform(reached, lambda start: start["score"]))).drop("starts")

    scored = with_score(buyers, "r_score", -F.col("recency_days"))
    return with_score(with_score(scored, "f_score", F.col("orders")), "m_score", F.col("tot_amt"))


def run_member_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every retail buyer of 2020 and 2021 on recency, frequency and spend."""
    return score_buyers(freeze(buyer_values(read_table(spark, root, "shop_orders"), 2020, 2021), "buyers"))


MEMBER_RFM_SCORES_SQL = """
WITH b AS (
  SELECT mem_no, CAST(DATE '2021-12-31' - MAX(order_date) AS INT) AS recency_days, COUNT(*) AS orders,
         CAST(COALESCE(SUM(sales_amt), 0) AS DECIMAL(38,2)) AS tot_amt
  FROM (SELECT DISTINCT ON (order_no) * FROM shop_orders)
  WHERE year(order_date) IN (2020, 2021) AND mem_no IS NOT NULL GROUP BY mem_no)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS INT) AS r_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY tot_amt) - 1) // COUNT(*) OVER () AS INT) AS m_score
FROM b
"""
