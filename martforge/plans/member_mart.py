"""The retail member mart: one row per register row with the member's spend
and order count in one year, and the checks that reconcile it with its sources.

Spend is summed per buyer first (combined map-side, so the walk-in card's
millions of orders shrink to one row per task) and then joined to the
register, which keeps members without orders with NULL totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.sources.storage import MartStore
from martforge.sources.tables import read_table

PURCHASER = "purchaser"
NON_PURCHASER = "non_purchaser"
MEMBER_COLUMNS = ("mem_no", "gender", "ageband", "addr", "join_date")


def mart_table_name(year: int) -> str:
    """Stored name of the member mart for ``year``."""
    return f"mart_{year}"


def yearly_member_spend(orders: DataFrame, year: int = 2020) -> DataFrame:
    """Spend (``tot_amt``) and order rows (``order_counts``) per buyer in ``year``;
    a NULL buyer is one group and repeated rows count each time."""
    return (orders.where(in_years(F.col("order_date"), year))
            .groupBy("mem_no")
            .agg(F.sum("sales_amt").alias("tot_amt"), F.count(F.lit(1)).alias("order_counts")))


def member_year_spend(orders: DataFrame) -> DataFrame:
    """Spend and order rows per buyer for every calendar year at once."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy("mem_no", F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amt").alias("tot_amt"), F.count(F.lit(1)).alias("order_counts")))


def member_mart(members: DataFrame, orders: DataFrame, year: int = 2020) -> DataFrame:
    """Every register row with its buyer's ``tot_amt``, ``order_counts`` and
    ``purchased``.  ``purchased`` tests the amount, so a member whose amounts
    in the year are all NULL is a non-purchaser."""
    joined = members.select(*MEMBER_COLUMNS).join(yearly_member_spend(orders, year), "mem_no", "left")
    return joined.withColumn(
        "purchased", F.when(F.col("tot_amt").isNull(), NON_PURCHASER).otherwise(PURCHASER))


def build_member_mart(spark: SparkSession, root: str, year: int = 2020, overwrite: bool = False) -> DataFrame:
    """Build the member mart of ``year`` from ``root`` and store it as
    ``mart_<year>``; returns the stored table."""
    mart = member_mart(read_table(spark, root, "shop_members"), read_table(spark, root, "shop_orders"), year)
    return MartStore.for_source(spark, root).write(mart, mart_table_name(year), overwrite)


def stored_member_mart(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """The stored member mart of ``year``, built first if missing."""
    store = MartStore.for_source(spark, root)
    if not store.exists(mart_table_name(year)):
        return build_member_mart(spark, root, year)
    return store.read(mart_table_name(year))


def refresh_member_mart(mart: DataFrame, orders: DataFrame, delivery: DataFrame, year: int = 2020) -> DataFrame:
    """``mart`` brought up to date after a later ``delivery`` of orders, with ``refreshed`` for the members in it.

    ``orders`` holds all orders, the delivery's included.  Only members with a row in the
    delivery are computed anew; the other rows of the mart stay as they are.
    """
    concerned = delivery.select("mem_no").where("mem_no is not null").distinct()
    spend = yearly_member_spend(orders.join(concerned, "mem_no", "left_semi"), year)
    anew = concerned.join(spend, "mem_no", "left").select(
        "mem_no", F.col("tot_amt").alias("_amt"), F.col("order_counts").alias("_counts"), F.lit(True).alias("refreshed"))
    joined = mart.join(anew, "mem_no", "left").withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))
    amount = F.when(F.col("refreshed"), F.col("_amt")).otherwise(F.col("tot_amt"))
    return joined.select(
        *MEMBER_COLUMNS, amount.alias("tot_amt"), F.when(F.col("refreshed"), F.col("_counts")).otherwise(F.col("order_counts")).alias("order_counts"),
        F.when(amount.isNull(), NON_PURCHASER).otherwise(PURCHASER).alias("purchased"), "refreshed")


def non_purchaser_orders(mart: DataFrame, orders: DataFrame, year: int = 2020) -> DataFrame:
    """Orders of ``year`` placed by members the mart labels non-purchasers.

    A semi join: an order appears as often as in the source, however many mart
    rows share its member number.  Empty when the mart is consistent.
    """
    labelled = mart.where(F.col("purchased") == NON_PURCHASER).select("mem_no")
    return orders.where(in_years(F.col("order_date"), year)).join(labelled, "mem_no", "left_semi") \
        .select(*orders.columns)


def reconcile_member_mart(mart: DataFrame, members: DataFrame, orders: DataFrame,
                          year: int = 2020) -> DataFrame:
    """One row of reconciliation figures and a ``*_passed`` flag per check:
    unique keys, member population, order totals and non-purchaser orders.

    A failed check is a result, not an error.  Each figure is one distributed
    aggregate; the source figures join the mart's row as scalar subqueries.
    """
    in_year = orders.where(in_years(F.col("order_date"), year))
    source_members = members.agg(F.count_distinct("mem_no")).scalar()
    source_orders = in_year.agg(F.count(F.lit(1))).scalar()
    source_distinct = in_year.agg(F.count_distinct("order_no")).scalar()
    stray = non_purchaser_orders(mart, orders, year).agg(F.count(F.lit(1))).scalar()
    figures = mart.agg(F.count("mem_no").alias("mart_keys"),
                       F.count_distinct("mem_no").alias("mart_distinct_keys"),
                       F.coalesce(F.sum("order_counts"), F.lit(0)).cast("bigint").alias("mart_orders"))
    return figures.select(
        "mart_keys", "mart_distinct_keys",
        (F.col("mart_keys") == F.col("mart_distinct_keys")).alias("unique_passed"),
        source_members.alias("source_distinct_members"),
        (source_members == F.col("mart_distinct_keys")).alias("population_passed"),
        "mart_orders",
        source_orders.alias("source_orders"),
        source_distinct.alias("source_distinct_orders"),
        ((F.col("mart_orders") == source_orders) & (source_orders == source_distinct)).alias("orders_passed"),
        stray.alias("non_purchaser_orders"),
        (stray == 0).alias("non_purchasers_passed"))


def run_member_mart_build(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """Build and store the 2020 member mart."""
    return build_member_mart(spark, root, 2020, overwrite)


def run_member_mart_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_member_mart(stored_member_mart(spark, root, 2020), read_table(spark, root, "shop_members"),
                                 read_table(spark, root, "shop_orders"), 2020)


def run_member_mart_refresh(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """Store the 2020 mart as of November, then bring it up to date with the orders of December.

    Both versions are kept as table ``current_mart_2020``, of which readers see the newest.
    """
    members, orders = read_table(spark, root, "shop_members"), read_table(spark, root, "shop_orders")
    in_december = F.col("order_date").between(dt.date(2020, 12, 1), dt.date(2020, 12, 31))
    store, name = MartStore.for_source(spark, root), "current_" + mart_table_name(2020)
    earlier = orders.where(~F.coalesce(in_december, F.lit(False)))
    mart = store.write(member_mart(members, earlier, 2020), name, overwrite)
    return store.write(refresh_member_mart(mart, orders, orders.where(in_december), 2020), name, overwrite=True)


def run_non_purchaser_orders_check(spark: SparkSession, root: str) -> DataFrame:
    return non_purchaser_orders(stored_member_mart(spark, root, 2020), read_table(spark, root, "shop_orders"), 2020)


def run_yearly_member_spend(spark: SparkSession, root: str) -> DataFrame:
    return yearly_member_spend(read_table(spark, root, "shop_orders"), 2020)


def run_member_year_spend(spark: SparkSession, root: str) -> DataFrame:
    return member_year_spend(read_table(spark, root, "shop_orders"))


MEMBER_MART_SQL = """
SELECT m.mem_no, m.gender, m.ageband, m.addr, m.join_date,
       CAST(b.tot_amt AS DECIMAL(28,2)) AS tot_amt, b.order_counts,
       CASE WHEN b.tot_amt IS NULL THEN 'non_purchaser' ELSE 'purchaser' END AS purchased
FROM shop_members m
LEFT JOIN (SELECT mem_no, SUM(sales_amt) AS tot_amt, COUNT(*) AS order_counts
           FROM shop_orders WHERE year(order_date) = 2020 GROUP BY mem_no) b
  ON m.mem_no = b.mem_no
"""

MEMBER_MART_RECONCILE_SQL = f"""
WITH mart AS ({MEMBER_MART_SQL}),
y AS (SELECT * FROM shop_orders WHERE year(order_date) = 2020),
f AS (SELECT COUNT(mem_no) AS mart_keys, COUNT(DISTINCT mem_no) AS mart_distinct_keys,
             CAST(COALESCE(SUM(order_counts), 0) AS BIGINT) AS mart_orders FROM mart),
s AS (SELECT (SELECT COUNT(DISTINCT mem_no) FROM shop_members) AS source_distinct_members,
             (SELECT COUNT(*) FROM y) AS source_orders,
             (SELECT COUNT(DISTINCT order_no) FROM y) AS source_distinct_orders,
             (SELECT COUNT(*) FROM y WHERE mem_no IN
                 (SELECT mem_no FROM mart WHERE purchased = 'non_purchaser')) AS non_purchaser_orders)
SELECT mart_keys, mart_distinct_keys, mart_keys = mart_distinct_keys AS unique_passed,
       source_distinct_members, source_distinct_members = mart_distinct_keys AS population_passed,
       mart_orders, source_orders, source_distinct_orders,
       mart_orders = source_orders AND source_orders = source_distinct_orders AS orders_passed,
       non_purchaser_orders, non_purchaser_orders = 0 AS non_purchasers_passed
FROM f, s
"""

MEMBER_MART_REFRESH_SQL = f"""
SELECT *, mem_no IN (SELECT mem_no FROM shop_orders WHERE mem_no IS NOT NULL
                     AND order_date BETWEEN DATE '2020-12-01' AND DATE '2020-12-31') AS refreshed
FROM ({MEMBER_MART_SQL})
"""

NON_PURCHASER_ORDERS_SQL = f"""
SELECT * FROM shop_orders
WHERE year(order_date) = 2020
  AND mem_no IN (SELECT mem_no FROM ({MEMBER_MART_SQL}) WHERE purchased = 'non_purchaser')
"""

YEARLY_MEMBER_SPEND_SQL = """
SELECT mem_no, CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt, COUNT(*) AS order_counts
FROM shop_orders WHERE year(order_date) = 2020 GROUP BY mem_no
"""

MEMBER_YEAR_SPEND_SQL = """
SELECT mem_no, CAST(year(order_date) AS INT) AS order_year,
       CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt, COUNT(*) AS order_counts
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY mem_no, year(order_date)
"""
