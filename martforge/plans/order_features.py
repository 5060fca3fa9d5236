"""Per-order and per-member features for reporting: fees, average order value,
masked addresses, calendar features, tenure and order age.  All are column
expressions evaluated in the scan's code-generated stage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import age_in_days, calendar_features, period_diff, year_month
from martforge.functions.money import fee, ratio
from martforge.functions.text import mask_span, position_ignoring_case
from martforge.operators.grouping import spread_by
from martforge.operators.joins import hashed
from martforge.sources.tables import read_table

#: Fixed reporting date for order ages (an argument, never the clock).
REPORT_DATE = dt.date(2023, 1, 1)


def order_fees(orders: DataFrame, rate: str = "0.1", target: int = 100_000) -> DataFrame:
    """Fee at ``rate``, net amount, fee rounded to whole units (halves away
    from zero) and distance from a spend ``target``; exact decimals."""
    fees = fee(F.col("sales_amt"), rate)
    return orders.select("order_no", "sales_amt", fees.alias("fees"),
                         (F.col("sales_amt") - fees).alias("net_amt"),
                         F.round(fees, 0).alias("fees_round"),
                         F.abs(F.col("sales_amt") - F.lit(target)).alias("target_gap"))


def member_average_order_value(orders: DataFrame) -> DataFrame:
    """Spend, orders with an amount, and spend per such order, per buyer."""
    paid = orders.select("mem_no", "sales_amt", F.when(F.col("sales_amt").isNotNull(), F.col("order_no")).alias("order_no"))
    per_buyer = spread_by(paid, "mem_no", "order_no").groupBy("mem_no").agg(
        F.sum("sales_amt").alias("tot_amt"), F.count_distinct("order_no").alias("orders"))
    return per_buyer.withColumn("avg_order_amt", ratio(F.col("tot_amt"), F.col("orders")))


def address_masking(members: DataFrame, pos: int = 2, length: int = 3, mask: str = "***",
                    search: str = "ae") -> DataFrame:
    """Each register row's address with a span masked, and the position of
    ``search`` in it ignoring letter case (0 if absent)."""
    return members.select("mem_no", "addr", mask_span(F.col("addr"), pos, length, mask).alias("masked_addr"),
                          position_ignoring_case(F.col("addr"), search).alias("addr_pos"))


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Calendar features of every order date."""
    features = calendar_features(F.col("order_date"))
    return orders.select("order_no", "order_date", *[expr.alias(name) for name, expr in features.items()])


def member_tenure_months(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Calendar months from the buyer's joining to each order (negative when
    they joined later); every register row of the buyer gives a row."""
    joined = orders.select("order_no", "mem_no", "order_date").join(
        hashed(members.select("mem_no", "join_date")), "mem_no", "left")
    return joined.select("order_no", "mem_no", "order_date", "join_date",
                         period_diff(year_month(F.col("order_date")), year_month(F.col("join_date")))
                         .alias("tenure_months"))


def order_age_days(orders: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Whole days from each order date to ``as_of``."""
    return orders.select("order_no", "order_date", F.lit(as_of).alias("as_of"),
                         age_in_days(F.col("order_date"), as_of).alias("age_days"))


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def run_order_fees(spark: SparkSession, root: str) -> DataFrame:
    return order_fees(_orders(spark, root))


def run_member_average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return member_average_order_value(_orders(spark, root))


def run_address_masking(spark: SparkSession, root: str) -> DataFrame:
    return address_masking(read_table(spark, root, "shop_members"))


def run_order_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return order_calendar_features(_orders(spark, root))


def run_member_tenure_months(spark: SparkSession, root: str) -> DataFrame:
    return member_tenure_months(_orders(spark, root), read_table(spark, root, "shop_members"))


def run_order_age_days(spark: SparkSession, root: str) -> DataFrame:
    return order_age_days(_orders(spark, root))


ORDER_FEES_SQL = """
SELECT order_no, sales_amt,
       CAST(sales_amt * 0.1 AS DECIMAL(20,3)) AS fees,
       CAST(sales_amt - sales_amt * 0.1 AS DECIMAL(21,3)) AS net_amt,
       CAST(round(CAST(sales_amt * 0.1 AS DECIMAL(20,3)), 0) AS DECIMAL(18,0)) AS fees_round,
       CAST(abs(sales_amt - 100000) AS DECIMAL(19,2)) AS target_gap
FROM shop_orders
"""

MEMBER_AVERAGE_ORDER_VALUE_SQL = """
SELECT mem_no, CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt,
       COUNT(DISTINCT CASE WHEN sales_amt IS NOT NULL THEN order_no END) AS orders,
       CAST(SUM(sales_amt) AS DOUBLE)
         / NULLIF(COUNT(DISTINCT CASE WHEN sales_amt IS NOT NULL THEN order_no END), 0) AS avg_order_amt
FROM shop_orders GROUP BY mem_no
"""

ADDRESS_MASKING_SQL = """
SELECT mem_no, addr,
       CASE WHEN length(addr) < 2 THEN addr ELSE substr(addr, 1, 1) || '***' || substr(addr, 5) END
         AS masked_addr,
       CAST(strpos(lower(addr), 'ae') AS INT) AS addr_pos
FROM shop_members
"""

ORDER_CALENDAR_FEATURES_SQL = """
SELECT order_no, order_date,
       CAST(year(order_date) AS VARCHAR) || CAST(month(order_date) AS VARCHAR)
         || CAST(day(order_date) AS VARCHAR) AS date_key,
       CAST(dayofweek(order_date) + 1 AS INT) AS day_of_week,
       CAST(isodow(order_date) - 1 AS INT) AS weekday,
       CAST(dayofyear(order_date) AS INT) AS day_of_year,
       CAST(year(order_date) AS INT) AS order_year,
       CAST(month(order_date) AS INT) AS order_month,
       dayname(order_date) AS day_name,
       CAST(quarter(order_date) AS INT) AS quarter,
       CAST(day(order_date) AS INT) AS day_of_month
FROM shop_orders
"""

MEMBER_TENURE_MONTHS_SQL = """
SELECT o.order_no, o.mem_no, o.order_date, m.join_date,
       CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(m.join_date) * 12 + month(m.join_date))
            AS INT) AS tenure_months
FROM shop_orders o LEFT JOIN shop_members m ON o.mem_no = m.mem_no
"""

ORDER_AGE_DAYS_SQL = """
SELECT order_no, order_date, DATE '2023-01-01' AS as_of,
       CAST(date_diff('day', order_date, DATE '2023-01-01') AS INT) AS age_days
FROM shop_orders
"""
