"""What the members on campaign rosters spend, per campaign tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.functions.money import growth
from martforge.functions.text import label
from martforge.operators.grouping import without_copies
from martforge.sources.tables import RetailTables


def audience_spend(rosters: DataFrame, orders: DataFrame, base_year: int = 2020, next_year: int = 2021) -> DataFrame:
    """Members, buyers and spend per tag in two years, and the growth of the spend.

    Audiences overlap: a member counts once under each tag that lists them, however often.
    Orders are summed per buyer first, so a shared card is one row when it meets the tags.
    Copies of an order count once; a NULL tag is a group of its own.
    """
    audience = rosters.select(label(F.col("tag")).alias("tag"), "mem_no").distinct()
    dated = orders.where(in_years(F.col("order_date"), base_year) | in_years(F.col("order_date"), next_year))
    sides = {"base": in_years(F.col("order_date"), base_year), "next": in_years(F.col("order_date"), next_year)}
    per_buyer = without_copies(dated.where("mem_no is not null"), "order_no").groupBy("mem_no").agg(
        *[F.sum(F.when(of, F.col("sales_amt"))).alias(f"_amt_{side}") for side, of in sides.items()],
        *[F.max(of).alias(f"_bought_{side}") for side, of in sides.items()])
    sums = audience.join(per_buyer, "mem_no", "left").groupBy("tag").agg(
        F.count("mem_no").alias("members"),
        *[value for side in sides for value in (
            F.count_if(F.col(f"_bought_{side}")).alias(f"buyers_{side}"),
            F.sum(f"_amt_{side}").cast("decimal(38,2)").alias(f"tot_amt_{side}"))])
    return sums.withColumn("growth", growth(F.col("tot_amt_next"), F.col("tot_amt_base")))


def run_campaign_audience_spend(spark: SparkSession, root: str) -> DataFrame:
    """Members, buyers, spend and growth per campaign tag over both rosters."""
    tables = RetailTables.load(spark, root)
    return audience_spend(tables.roster_a.unionByName(tables.roster_b), tables.orders)


CAMPAIGN_AUDIENCE_SPEND_SQL = """
WITH a AS (SELECT DISTINCT lower(trim(tag)) AS tag, mem_no FROM (SELECT * FROM roster_a UNION ALL SELECT * FROM roster_b)),
o AS (SELECT DISTINCT ON (order_no) * FROM shop_orders),
s AS (SELECT a.tag, COUNT(DISTINCT a.mem_no) AS members,
             COUNT(DISTINCT CASE WHEN year(order_date) = 2020 THEN a.mem_no END) AS buyers_base,
             CAST(SUM(CASE WHEN year(order_date) = 2020 THEN sales_amt END) AS DECIMAL(38,2)) AS tot_amt_base,
             COUNT(DISTINCT CASE WHEN year(order_date) = 2021 THEN a.mem_no END) AS buyers_next,
             CAST(SUM(CASE WHEN year(order_date) = 2021 THEN sales_amt END) AS DECIMAL(38,2)) AS tot_amt_next
      FROM a LEFT JOIN o ON a.mem_no = o.mem_no GROUP BY a.tag)
SELECT *, CAST(tot_amt_next AS DOUBLE) / NULLIF(CAST(tot_amt_base AS DOUBLE), 0) - 1 AS growth FROM s
"""
