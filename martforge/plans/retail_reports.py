"""Retail reports over the member register and orders: counts, spend and
yearly rollups.

Spend by member attributes is always summed per member first and joined to
the register afterwards.  The result is the same as joining first (each
register row receives its member's total, so a member listed twice counts
twice), but the order table - and its hot walk-in card - is reduced map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.bands import age_segment, age_segment_sql
from martforge.functions.text import equals_ignoring_case
from martforge.operators.grouping import spread_by
from martforge.sources.tables import read_table

#: log2 of the HyperLogLog sketch buckets: 2**14 buckets give a relative
#: standard error near 0.8%, so estimates stay well within 5% of exact counts.
SKETCH_LG_K = 14


def _member_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("mem_no").agg(F.sum("sales_amt").alias("tot_amt"))


def members_by_address(members: DataFrame, gender: str = "man", min_members: int = 50) -> DataFrame:
    """Addresses with at least ``min_members`` register rows of ``gender``
    (letter case ignored), largest first."""
    return (members.where(equals_ignoring_case(F.col("gender"), gender))
            .groupBy("addr").agg(F.count("mem_no").alias("members"))
            .where(F.col("members") >= min_members)
            .orderBy(F.col("members").desc(), F.col("addr").asc_nulls_first()))


def high_spenders(orders: DataFrame, min_shop: int = 30, min_spend: int = 100_000) -> DataFrame:
    """Members whose spend at shops coded ``min_shop`` or above reaches
    ``min_spend``, largest first; refunds subtract."""
    return (orders.where(F.col("shop_code") >= min_shop)
            .groupBy("mem_no").agg(F.sum("sales_amt").alias("tot_amt"))
            .where(F.col("tot_amt") >= min_spend)
            .orderBy(F.col("tot_amt").desc(), F.col("mem_no").asc_nulls_first()))


def spend_by_gender(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend per register gender, starting from the register: orders of
    unknown or NULL members are not counted."""
    joined = members.select("mem_no", "gender").join(_member_totals(orders), "mem_no", "left")
    return joined.groupBy("gender").agg(F.sum("tot_amt").cast("decimal(28,2)").alias("tot_sum"))


def spend_by_gender_address(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Spend per buyer gender and address, starting from the orders: orders of
    unknown members fall in the NULL group."""
    joined = _member_totals(orders).join(members.select("mem_no", "gender", "addr"), "mem_no", "left")
    return joined.groupBy("gender", "addr").agg(F.sum("tot_amt").cast("decimal(28,2)").alias("tot_amt"))


def buyer_spend_with_profile(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Each buyer's total spend beside every register row of that buyer."""
    profile = members.select("mem_no", "gender", "ageband", "addr", "join_date")
    return _member_totals(orders).join(profile, "mem_no", "left").select(
        "mem_no", "tot_amt", "gender", "ageband", "addr", "join_date")


def order_totals(orders: DataFrame, members: DataFrame) -> DataFrame:
    """One row: orders, amounts present, total spend, and register rows."""
    member_rows = members.agg(F.count("mem_no")).scalar()
    return orders.agg(F.count("order_no").alias("order_count"), F.count("sales_amt").alias("amount_count"),
                      F.sum("sales_amt").alias("tot_amt")).select("*", member_rows.alias("member_rows"))


def members_per(members: DataFrame, column: str) -> DataFrame:
    """Register rows with a member number per value of ``column``, exact text."""
    return members.groupBy(column).agg(F.count("mem_no").alias("members"))


def member_first_last_order(orders: DataFrame) -> DataFrame:
    """First and last order date and distinct orders of every buyer."""
    return spread_by(orders, "mem_no", "order_no").groupBy("mem_no").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_no").alias("orders"))


def yearly_buyer_counts(orders: DataFrame) -> DataFrame:
    """Exact distinct buyers and orders, and order rows, per calendar year
    (undated rows in the NULL year)."""
    return orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count_distinct("mem_no").alias("buyers"), F.count_distinct("order_no").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"))


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group.

    A DataSketches HyperLogLog sketch is built per task and merged, so no raw
    key is shuffled; small groups stay in the sketch's compact exact-ish form.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_yearly_buyers(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct buyers and orders per dated year: one pass, no
    shuffle of the raw keys."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(distinct_estimate("mem_no", lg_k).alias("buyers_estimate"),
                 distinct_estimate("order_no", lg_k).alias("orders_estimate")))


def yearly_channel_rollup(orders: DataFrame) -> DataFrame:
    """Sales by year and channel with year subtotals (``level`` 1) and a grand
    total (``level`` 3); newest year first, NULL channels first."""
    return (orders.rollup(F.year("order_date").alias("order_year"), F.col("channel_code"))
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("sales_amt").alias("tot_amt"))
            .orderBy(F.col("order_year").desc_nulls_last(), F.col("channel_code").asc_nulls_first(),
                     F.col("level").asc()))


def age_segments(members: DataFrame) -> DataFrame:
    """Every register row with its campaign ``ageband_seg``."""
    return members.withColumn("ageband_seg", age_segment(F.col("ageband")))


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_members")


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def run_members_by_address(spark: SparkSession, root: str) -> DataFrame:
    return members_by_address(_members(spark, root))


def run_high_spenders(spark: SparkSession, root: str) -> DataFrame:
    return high_spenders(_orders(spark, root))


def run_spend_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_gender(_members(spark, root), _orders(spark, root))


def run_spend_by_gender_address(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_gender_address(_orders(spark, root), _members(spark, root))


def run_buyer_spend_with_profile(spark: SparkSession, root: str) -> DataFrame:
    return buyer_spend_with_profile(_orders(spark, root), _members(spark, root))


def run_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return order_totals(_orders(spark, root), _members(spark, root))


def run_members_per_gender(spark: SparkSession, root: str) -> DataFrame:
    return members_per(_members(spark, root), "gender")


def run_members_per_address(spark: SparkSession, root: str) -> DataFrame:
    return members_per(_members(spark, root), "addr")


def run_member_first_last_order(spark: SparkSession, root: str) -> DataFrame:
    return member_first_last_order(_orders(spark, root))


def run_yearly_buyer_counts(spark: SparkSession, root: str) -> DataFrame:
    return yearly_buyer_counts(_orders(spark, root))


def run_approx_yearly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx_yearly_buyers(_orders(spark, root))


def run_yearly_channel_rollup(spark: SparkSession, root: str) -> DataFrame:
    return yearly_channel_rollup(_orders(spark, root))


def run_age_segments(spark: SparkSession, root: str) -> DataFrame:
    return age_segments(_members(spark, root))


MEMBERS_BY_ADDRESS_SQL = """
SELECT addr, COUNT(mem_no) AS members FROM shop_members WHERE lower(gender) = 'man'
GROUP BY addr HAVING COUNT(mem_no) >= 50 ORDER BY members DESC, addr ASC NULLS FIRST
"""

HIGH_SPENDERS_SQL = """
SELECT mem_no, CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt FROM shop_orders WHERE shop_code >= 30
GROUP BY mem_no HAVING SUM(sales_amt) >= 100000 ORDER BY tot_amt DESC, mem_no ASC NULLS FIRST
"""

SPEND_BY_GENDER_SQL = """
SELECT m.gender, CAST(SUM(o.sales_amt) AS DECIMAL(28,2)) AS tot_sum
FROM shop_members m LEFT JOIN shop_orders o ON m.mem_no = o.mem_no GROUP BY m.gender
"""

SPEND_BY_GENDER_ADDRESS_SQL = """
SELECT m.gender, m.addr, CAST(SUM(o.sales_amt) AS DECIMAL(28,2)) AS tot_amt
FROM shop_orders o LEFT JOIN shop_members m ON o.mem_no = m.mem_no GROUP BY m.gender, m.addr
"""

BUYER_SPEND_WITH_PROFILE_SQL = """
SELECT a.mem_no, CAST(a.tot_amt AS DECIMAL(28,2)) AS tot_amt, m.gender, m.ageband, m.addr, m.join_date
FROM (SELECT mem_no, SUM(sales_amt) AS tot_amt FROM shop_orders GROUP BY mem_no) a
LEFT JOIN shop_members m ON a.mem_no = m.mem_no
"""

ORDER_TOTALS_SQL = """
SELECT COUNT(order_no) AS order_count, COUNT(sales_amt) AS amount_count,
       CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt,
       (SELECT COUNT(mem_no) FROM shop_members) AS member_rows
FROM shop_orders
"""

MEMBERS_PER_GENDER_SQL = "SELECT gender, COUNT(mem_no) AS members FROM shop_members GROUP BY gender"

MEMBERS_PER_ADDRESS_SQL = "SELECT addr, COUNT(mem_no) AS members FROM shop_members GROUP BY addr"

MEMBER_FIRST_LAST_ORDER_SQL = """
SELECT mem_no, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(DISTINCT order_no) AS orders
FROM shop_orders GROUP BY mem_no
"""

YEARLY_BUYER_COUNTS_SQL = """
SELECT CAST(year(order_date) AS INT) AS order_year, COUNT(DISTINCT mem_no) AS buyers,
       COUNT(DISTINCT order_no) AS orders, COUNT(*) AS order_rows
FROM shop_orders GROUP BY year(order_date)
"""

YEARLY_CHANNEL_ROLLUP_SQL = """
SELECT CAST(year(order_date) AS INT) AS order_year, channel_code,
       CAST(GROUPING(year(order_date), channel_code) AS INT) AS level,
       CAST(SUM(sales_amt) AS DECIMAL(28,2)) AS tot_amt
FROM shop_orders GROUP BY ROLLUP (year(order_date), channel_code)
ORDER BY order_year DESC NULLS LAST, channel_code ASC NULLS FIRST, level
"""

AGE_SEGMENTS_SQL = f"SELECT *, {age_segment_sql('ageband')} AS ageband_seg FROM shop_members"
