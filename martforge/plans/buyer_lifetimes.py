"""How long buyers stay, and what the buyers won in each month are worth.

Both analyses look at the days on which a buyer ordered, of which the calendar has only
so many, so not even a card that many people share makes a long history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.money import ratio
from martforge.operators.grouping import spread_by, without_copies
from martforge.sources.tables import read_table

#: Shared card for walk-in customers: no single buyer.
WALK_IN_CARD = 1_000_000


def buyer_lifetimes(orders: DataFrame, quiet_days: int = 365) -> DataFrame:
    """``mem_no``, ``days`` from the first order to the lapse or the end of the data, and ``lapsed``.

    A buyer lapses ``quiet_days`` after an order that no other follows by then, if that
    day is in the data; only the first lapse counts.  Other buyers are open cases: they
    stayed at least until the last order date of all.
    """
    days = orders.where("mem_no is not null and order_date is not null").select("mem_no", "order_date")
    days = spread_by(days, "mem_no", "order_date").distinct()
    end = days.agg(F.max("order_date")).scalar()
    following = F.lead("order_date").over(Window.partitionBy("mem_no").orderBy("order_date"))
    lapse = F.date_add("order_date", quiet_days)
    silent = F.coalesce(following > lapse, F.lit(True)) & (lapse <= end)
    per_buyer = days.withColumn("_lapse", F.when(silent, lapse)).groupBy("mem_no").agg(
        F.min("order_date").alias("_first"), F.min("_lapse").alias("_lapse"))
    return per_buyer.select("mem_no", F.datediff(F.coalesce("_lapse", end), "_first").alias("days"), F.col("_lapse").isNotNull().alias("lapsed"))


def lapse_curve(lifetimes: DataFrame) -> DataFrame:
    """The share of buyers still active after each number of days at which somebody lapses (a Kaplan-Meier curve).

    ``at_risk`` counts buyers who stayed at least so long, open cases included.
    """
    per_day = lifetimes.groupBy("days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("lapsed").alias("lapsed"))
    # one row per number of days from here on
    at_risk = F.sum("_n").over(Window.orderBy(F.desc("days")))
    staying = per_day.withColumn("at_risk", at_risk).where("lapsed > 0")
    active = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(Window.orderBy("days"))
    return staying.select("days", "at_risk", "lapsed", active.alias("active_share"))


def cohort_value(orders: DataFrame, walk_in_card: int | None = WALK_IN_CARD) -> DataFrame:
    """Spend of the buyers won in each month, month by month since then.

    ``value_per_buyer`` is what a cohort spent up to and including a month, per buyer.
    Copies of an order count once; orders without buyer or date, and those of the shared
    walk-in card, are left out.
    """
    taken = orders.where("mem_no is not null and order_date is not null")
    if walk_in_card is not None:
        taken = taken.where(F.col("mem_no") != walk_in_card)
    monthly = (without_copies(taken, "order_no").groupBy("mem_no", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("sales_amt").alias("amt"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("mem_no"))))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(38,2)").alias("tot_amt"))
    # a cohort has one row per month
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return cells.withColumn("buyers", F.first("active_buyers").over(so_far)).select(
        "cohort_month", "months_since", "buyers", "active_buyers", "tot_amt",
        ratio(F.sum("tot_amt").over(so_far), F.col("buyers")).alias("value_per_buyer"))


def run_buyer_lapse_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long retail buyers stay before a year without an order."""
    return lapse_curve(buyer_lifetimes(read_table(spark, root, "shop_orders")))


def run_buyer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """What the retail buyers won in each month have spent since."""
    return cohort_value(read_table(spark, root, "shop_orders"))


BUYER_LAPSE_CURVE_SQL = """
WITH d AS (SELECT DISTINCT mem_no, order_date FROM shop_orders WHERE mem_no IS NOT NULL AND order_date IS NOT NULL),
e AS (SELECT MAX(order_date) AS last FROM d),
n AS (SELECT *, LEAD(order_date) OVER (PARTITION BY mem_no ORDER BY order_date) AS next FROM d),
b AS (SELECT mem_no, MIN(order_date) AS first,
             MIN(CASE WHEN (next IS NULL OR next > order_date + 365) AND order_date + 365 <= last THEN order_date + 365 END) AS lapse,
             ANY_VALUE(last) AS last
      FROM n, e GROUP BY mem_no),
l AS (SELECT CAST(COALESCE(lapse, last) - first AS INT) AS days, lapse IS NOT NULL AS lapsed FROM b),
c AS (SELECT days, COUNT(*) AS n, COUNT(CASE WHEN lapsed THEN 1 END) AS lapsed FROM l GROUP BY days),
r AS (SELECT days, CAST(SUM(n) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk, lapsed FROM c)
SELECT days, at_risk, lapsed, PRODUCT(1 - lapsed / at_risk) OVER (ORDER BY days) AS active_share FROM r WHERE lapsed > 0
"""

BUYER_COHORT_VALUE_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_no) * FROM shop_orders
           WHERE mem_no <> {WALK_IN_CARD} AND order_date IS NOT NULL),
f AS (SELECT mem_no, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM o GROUP BY mem_no),
b AS (SELECT cohort_month, COUNT(*) AS buyers FROM f GROUP BY cohort_month),
c AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since,
             COUNT(DISTINCT mem_no) AS active_buyers, CAST(COALESCE(SUM(sales_amt), 0) AS DECIMAL(38,2)) AS tot_amt
      FROM o JOIN f USING (mem_no) GROUP BY ALL)
SELECT cohort_month, months_since, buyers, active_buyers, tot_amt,
       CAST(SUM(tot_amt) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) / buyers AS value_per_buyer
FROM c JOIN b USING (cohort_month)
"""
