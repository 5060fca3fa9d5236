"""Value tiers: customers graded by two years of spend and purchase frequency.

The grading uses spend and frequency only; no recency score is computed.
Frequency counts mart rows (order lines) by default, so a two-line order counts
twice; ``frequency="orders"`` counts distinct orders instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.bands import VALUE_TIERS, value_tier, value_tier_sql
from martforge.functions.dates import in_years
from martforge.functions.money import ratio
from martforge.plans.dealer_mart import SALES_MART_SQL, order_lines, per_registration
from martforge.sources.tables import DealerTables

MEMBER_COLUMNS = ("mem_no", "gender", "age", "addr", "join_date")


def tier_base(mart: DataFrame, first_year: int = 2020, last_year: int = 2021,
              frequency: str = "lines") -> DataFrame:
    """Spend (``tot_amt``) and frequency (``tot_fr``) per buyer over the
    inclusive year range; a NULL buyer is one group."""
    if frequency not in ("lines", "orders"):
        raise ValueError("frequency must be 'lines' or 'orders'")
    freq = F.count(F.lit(1)) if frequency == "lines" else F.count_distinct("order_no")
    return (mart.where(in_years(F.col("order_date"), first_year, last_year))
            .groupBy("mem_no")
            .agg(F.sum("sales_amt").alias("tot_amt"), freq.alias("tot_fr")))


def assign_tiers(members: DataFrame, base: DataFrame, tiers=VALUE_TIERS, repeated: Sequence[str] = ()) -> DataFrame:
    """Every register row with its buyer's spend, frequency and ``segmentation``.

    Customers with no purchase have NULL totals and fall to the last tier;
    buyers unknown to the register do not appear.  Columns of ``base`` named in
    ``repeated`` hold each order line once; they are multiplied by the buyer's number of
    register rows, which are counted where they meet the totals.
    """
    joined = members.select(*MEMBER_COLUMNS).join(base, "mem_no", "left")
    times = F.count(F.lit(1)).over(Window.partitionBy("mem_no"))
    return (joined.withColumns({c: (F.col(c) * times).cast(base.schema[c].dataType) for c in repeated})
            .withColumn("segmentation", value_tier(F.col("tot_amt"), F.col("tot_fr"), tiers)))


def tier_summary(tiered: DataFrame, ordered: bool = True) -> DataFrame:
    """Customers (register rows) and revenue per tier, in tier order (pass
    ``ordered=False`` when the rows feed another aggregation and the sort
    would only cost a shuffle)."""
    summary = tiered.groupBy("segmentation").agg(
        F.count("mem_no").alias("tot_mem"), F.sum("tot_amt").cast("decimal(38,2)").alias("tot_amt"))
    return summary.orderBy("segmentation") if ordered else summary


def tier_share(summary: DataFrame) -> DataFrame:
    """Tier rows plus a total row (``segmentation`` NULL), with each row's share
    of customers and revenue as doubles computed from exact sums.

    One rollup over the summary gives the tier rows and the total together;
    the total then reaches every row through a window over those few rows.
    """
    rolled = summary.rollup("segmentation").agg(
        F.grouping_id().alias("_level"), F.sum("tot_mem").cast("bigint").alias("tot_mem"),
        F.sum("tot_amt").cast("decimal(38,2)").alias("tot_amt"))
    everything = Window.partitionBy()
    all_mem = F.max(F.when(F.col("_level") == 1, F.col("tot_mem"))).over(everything)
    all_amt = F.max(F.when(F.col("_level") == 1, F.col("tot_amt"))).over(everything)
    return rolled.select(
        F.when(F.col("_level") == 0, F.col("segmentation")).alias("segmentation"), "tot_mem", "tot_amt",
        ratio(F.col("tot_mem"), all_mem).alias("mem_share"),
        ratio(F.col("tot_amt"), all_amt).alias("amt_share"))


def tier_migration(members: DataFrame, mart: DataFrame, base_year: int = 2020,
                   next_year: int = 2021, tiers=VALUE_TIERS, lines_once: bool = False) -> DataFrame:
    """Each register row's tier from ``base_year`` alone and ``next_year`` alone.

    Both years are graded from one pass over the mart: conditional sums and
    counts per buyer, then one join to the register.  With ``lines_once``, ``mart``
    holds each order line once, not once per register row of its buyer.
    """
    in_base = in_years(F.col("order_date"), base_year)
    in_next = in_years(F.col("order_date"), next_year)
    per_buyer = (mart.where(in_years(F.col("order_date"), min(base_year, next_year), max(base_year, next_year)))
                 .groupBy("mem_no")
                 .agg(F.sum(F.when(in_base, F.col("sales_amt"))).alias("amt_base"),
                      F.count(F.when(in_base, F.lit(1))).alias("fr_base"),
                      F.sum(F.when(in_next, F.col("sales_amt"))).alias("amt_next"),
                      F.count(F.when(in_next, F.lit(1))).alias("fr_next")))
    if lines_once:
        per_buyer = per_registration(per_buyer, members, ["amt_base", "fr_base", "amt_next", "fr_next"])
    joined = members.select("mem_no").join(per_buyer, "mem_no", "left")
    tier_base_col = value_tier(F.col("amt_base"), F.col("fr_base"), tiers)
    tier_next_col = value_tier(F.col("amt_next"), F.col("fr_next"), tiers)
    return joined.select("mem_no", tier_base_col.alias("tier_base"), tier_next_col.alias("tier_next"),
                         (tier_base_col != tier_next_col).alias("moved"))


def _tiered(spark: SparkSession, root: str, frequency: str = "lines") -> DataFrame:
    tables = DealerTables.load(spark, root)
    base = tier_base(order_lines(tables), frequency=frequency)
    return assign_tiers(tables.members, base, repeated=["tot_amt", "tot_fr"] if frequency == "lines" else ["tot_amt"])


def run_value_tier_base(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return per_registration(tier_base(order_lines(tables)), tables.members, ["tot_amt", "tot_fr"])


def run_value_tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    return _tiered(spark, root)


def run_value_tier_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return _tiered(spark, root, frequency="orders")


def run_value_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    return tier_summary(_tiered(spark, root))


def run_value_tier_share(spark: SparkSession, root: str) -> DataFrame:
    return tier_share(tier_summary(_tiered(spark, root), ordered=False))


def run_value_tier_migration(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return tier_migration(tables.members, order_lines(tables), lines_once=True)


VALUE_TIER_BASE_SQL = f"""
WITH mart AS ({SALES_MART_SQL})
SELECT mem_no, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS tot_amt, COUNT(*) AS tot_fr
FROM mart WHERE year(order_date) BETWEEN 2020 AND 2021 GROUP BY mem_no
"""

_TIER_CASE = value_tier_sql("b.tot_amt", "b.tot_fr")

VALUE_TIER_ASSIGNMENT_SQL = f"""
WITH base AS ({VALUE_TIER_BASE_SQL})
SELECT m.mem_no, m.gender, m.age, m.addr, m.join_date, b.tot_amt, b.tot_fr, {_TIER_CASE} AS segmentation
FROM car_members m LEFT JOIN base b ON m.mem_no = b.mem_no
"""

VALUE_TIER_BY_ORDERS_SQL = f"""
WITH mart AS ({SALES_MART_SQL}),
base AS (SELECT mem_no, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS tot_amt, COUNT(DISTINCT order_no) AS tot_fr
         FROM mart WHERE year(order_date) BETWEEN 2020 AND 2021 GROUP BY mem_no)
SELECT m.mem_no, m.gender, m.age, m.addr, m.join_date, b.tot_amt, b.tot_fr, {_TIER_CASE} AS segmentation
FROM car_members m LEFT JOIN base b ON m.mem_no = b.mem_no
"""

VALUE_TIER_SUMMARY_SQL = f"""
SELECT segmentation, COUNT(mem_no) AS tot_mem, CAST(SUM(tot_amt) AS DECIMAL(38,2)) AS tot_amt
FROM ({VALUE_TIER_ASSIGNMENT_SQL}) GROUP BY segmentation ORDER BY segmentation
"""

VALUE_TIER_SHARE_SQL = f"""
WITH s AS ({VALUE_TIER_SUMMARY_SQL}),
t AS (SELECT SUM(tot_mem) AS all_mem, SUM(tot_amt) AS all_amt FROM s),
r AS (SELECT segmentation, tot_mem, tot_amt FROM s
      UNION ALL SELECT NULL, CAST(all_mem AS BIGINT), CAST(all_amt AS DECIMAL(38,2)) FROM t)
SELECT r.segmentation, r.tot_mem, r.tot_amt,
       CAST(r.tot_mem AS DOUBLE) / NULLIF(CAST(t.all_mem AS DOUBLE), 0) AS mem_share,
       CAST(r.tot_amt AS DOUBLE) / NULLIF(CAST(t.all_amt AS DOUBLE), 0) AS amt_share
FROM r, t
"""

VALUE_TIER_MIGRATION_SQL = f"""
WITH mart AS ({SALES_MART_SQL}),
y AS (SELECT mem_no,
             SUM(CASE WHEN year(order_date) = 2020 THEN sales_amt END) AS a0,
             COUNT(CASE WHEN year(order_date) = 2020 THEN 1 END) AS f0,
             SUM(CASE WHEN year(order_date) = 2021 THEN sales_amt END) AS a1,
             COUNT(CASE WHEN year(order_date) = 2021 THEN 1 END) AS f1
      FROM mart GROUP BY mem_no),
t AS (SELECT m.mem_no,
        {value_tier_sql("y.a0", "y.f0")} AS tier_base,
        {value_tier_sql("y.a1", "y.f1")} AS tier_next
      FROM car_members m LEFT JOIN y ON m.mem_no = y.mem_no)
SELECT mem_no, tier_base, tier_next, tier_base <> tier_next AS moved FROM t
"""
