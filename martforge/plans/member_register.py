"""A clean member register: one row per member, contradictions set aside.

The raw register repeats members, some with other details, and writes the same city
in several ways.  Details are brought into one form first.  A detail that all rows of a
member agree on is kept; one that they contradict each other in is left empty, and
those rows go to a review table for somebody to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.functions.text import cleaned
from martforge.operators.grouping import without_copies
from martforge.plans.member_mart import PURCHASER, member_mart, reconcile_member_mart
from martforge.sources.storage import MartStore
from martforge.sources.tables import read_table

DETAILS = ("gender", "ageband", "addr", "join_date")

#: Names of the stored tables.
REGISTER_TABLE, REVIEW_TABLE = "member_register", "member_register_review"


def clean_register(members: DataFrame) -> DataFrame:
    """One row per ``mem_no`` with the details its register rows agree on, and ``conflict``.

    Gender and address are compared without outer white space, in lower case and in
    composed Unicode form.  Rows agree on a detail if all that have it hold the same
    value: then the smallest and the largest are equal, so a member with very many rows
    is summed up before any of them is moved.
    """
    rows = members.select("mem_no", cleaned(F.col("gender")).alias("gender"), "ageband", cleaned(F.col("addr")).alias("addr"), "join_date")
    merged = rows.groupBy("mem_no").agg(*[pick(c).alias(f"_{side}_{c}") for c in DETAILS for side, pick in (("low", F.min), ("high", F.max))])
    agreed = {c: F.col(f"_low_{c}") == F.col(f"_high_{c}") for c in DETAILS}
    conflict = F.lit(False)
    for same in agreed.values():
        conflict = conflict | F.coalesce(~same, F.lit(False))
    return merged.select("mem_no", *[F.when(agreed[c], F.col(f"_low_{c}")).alias(c) for c in DETAILS], conflict.alias("conflict"))


def rows_for_review(members: DataFrame, register: DataFrame) -> DataFrame:
    """All raw rows of the members whose rows contradict each other."""
    return members.join(register.where("conflict").select("mem_no"), "mem_no", "left_semi").select(*members.columns)


def build_register(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Store the clean register of ``root`` and the rows for review; returns the stored register."""
    members, store = read_table(spark, root, "shop_members"), MartStore.for_source(spark, root)
    register = store.write(clean_register(members), REGISTER_TABLE, overwrite)
    store.write(rows_for_review(members, register), REVIEW_TABLE, overwrite)
    return register


def single_orders(orders: DataFrame, year: int) -> DataFrame:
    """The orders of ``year``; rows with the same order number are copies and count once."""
    return without_copies(orders.where(in_years(F.col("order_date"), year)), "order_no")


def year_report(mart: DataFrame, orders: DataFrame, year: int = 2020) -> DataFrame:
    """Members, purchasers, orders and spend per gender and city from a mart with one row per member.

    Orders of ``year`` whose buyer the mart doesn't know, or that name none, count in the
    row where both are NULL, so that no order is lost.
    """
    known = mart.select("gender", "addr", F.lit(1).cast("bigint").alias("members"),
                        (F.col("purchased") == PURCHASER).cast("bigint").alias("purchasers"), F.col("order_counts").alias("orders"), "tot_amt")
    per_buyer = orders.where(in_years(F.col("order_date"), year)).groupBy("mem_no").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales_amt").alias("tot_amt"))
    unknown = per_buyer.join(mart.select("mem_no"), "mem_no", "left_anti").select("orders", "tot_amt")
    return known.unionByName(unknown, allowMissingColumns=True).groupBy("gender", "addr").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("members", "bigint"), ("purchasers", "bigint"), ("orders", "bigint"), ("tot_amt", "decimal(38,2)"))])


def run_member_register_clean(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """Build and store the clean member register and the rows for review."""
    return build_register(spark, root, overwrite)


def run_retail_year_report(spark: SparkSession, root: str, overwrite: bool = True) -> DataFrame:
    """The retail year 2020 from the raw tables to a report.

    Stores the clean register, the rows for review, the year's mart (``clean_mart_2020``)
    and the outcome of its reconciliation (``clean_mart_2020_checks``).
    """
    year, store = 2020, MartStore.for_source(spark, root)
    register = build_register(spark, root, overwrite)
    orders = single_orders(read_table(spark, root, "shop_orders"), year)
    mart = store.write(member_mart(register, orders, year), f"clean_mart_{year}", overwrite)
    store.write(reconcile_member_mart(mart, register, orders, year), f"clean_mart_{year}_checks", overwrite)
    return year_report(mart, orders, year)


MEMBER_REGISTER_SQL = r"""
WITH r AS (
  SELECT mem_no, ageband, join_date,
         NULLIF(nfc_normalize(lower(trim(gender, E' \t\r\n'))), '') AS gender,
         NULLIF(nfc_normalize(lower(trim(addr, E' \t\r\n'))), '') AS addr
  FROM shop_members),
n AS (SELECT mem_no, COUNT(DISTINCT gender) AS g, COUNT(DISTINCT ageband) AS b, COUNT(DISTINCT addr) AS a,
             COUNT(DISTINCT join_date) AS j, ANY_VALUE(gender) AS gender, ANY_VALUE(ageband) AS ageband,
             ANY_VALUE(addr) AS addr, ANY_VALUE(join_date) AS join_date
      FROM r GROUP BY mem_no)
SELECT mem_no, CASE WHEN g = 1 THEN gender END AS gender, CASE WHEN b = 1 THEN ageband END AS ageband,
       CASE WHEN a = 1 THEN addr END AS addr, CASE WHEN j = 1 THEN join_date END AS join_date,
       greatest(g, b, a, j) > 1 AS conflict
FROM n
"""

RETAIL_YEAR_REPORT_SQL = f"""
WITH reg AS ({MEMBER_REGISTER_SQL}),
o AS (SELECT DISTINCT ON (order_no) * FROM shop_orders WHERE year(order_date) = 2020),
m AS (SELECT reg.gender, reg.addr, reg.mem_no, COUNT(o.order_no) AS orders, SUM(o.sales_amt) AS amt
      FROM reg LEFT JOIN o ON reg.mem_no = o.mem_no GROUP BY ALL
      UNION ALL
      SELECT NULL, NULL, NULL, 1, sales_amt FROM o WHERE mem_no IS NULL OR mem_no NOT IN (SELECT mem_no FROM reg))
SELECT gender, addr, COUNT(mem_no) AS members, COUNT(CASE WHEN mem_no IS NOT NULL AND amt IS NOT NULL THEN 1 END) AS purchasers,
       CAST(SUM(orders) AS BIGINT) AS orders, CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38,2)) AS tot_amt
FROM m GROUP BY gender, addr
"""
