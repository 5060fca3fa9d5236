"""Do buyers come back: year-over-year retention of dealer buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.functions.money import ratio
from martforge.plans.dealer_mart import SALES_MART_SQL, order_buyers
from martforge.sources.tables import DealerTables


def retention_flags(mart: DataFrame, base_year: int = 2020, next_year: int = 2021) -> DataFrame:
    """One row per distinct buyer of ``base_year`` (a NULL buyer once):
    ``mem_base``, ``mem_next`` (the same number when they bought in
    ``next_year``) and ``retention_yn``.

    One aggregation per buyer with a flag per year replaces the join of two
    distinct buyer sets; a hot buyer is combined map-side.
    """
    years = mart.where(in_years(F.col("order_date"), min(base_year, next_year), max(base_year, next_year)))
    per_buyer = years.groupBy("mem_no").agg(
        F.max(in_years(F.col("order_date"), base_year)).alias("_base"),
        F.max(in_years(F.col("order_date"), next_year)).alias("_next"))
    mem_next = F.when(F.col("mem_no").isNotNull() & F.col("_next"), F.col("mem_no"))
    return per_buyer.where(F.col("_base")).select(
        F.col("mem_no").alias("mem_base"), mem_next.alias("mem_next"),
        F.when(mem_next.isNotNull(), "Y").otherwise("N").alias("retention_yn"))


def retention_summary(flags: DataFrame) -> DataFrame:
    """Base-year buyers, those retained, and the retention rate (one row)."""
    retained = F.count(F.when((F.col("retention_yn") == "Y") & F.col("mem_base").isNotNull(), F.lit(1)))
    counts = flags.agg(F.count("mem_base").alias("tot_mem"), retained.alias("retention_mem"))
    return counts.select("tot_mem", "retention_mem",
                         ratio(F.col("retention_mem"), F.col("tot_mem")).alias("retention_rate"))


def retention_cohorts(mart: DataFrame) -> DataFrame:
    """Retention from every year Y to Y + 1, for each Y with mart rows dated in
    both years: ``base_year, tot_mem, retention_mem, retention_rate``.

    Buyers are reduced to distinct (buyer, year) pairs, in which a window over each
    buyer's years finds who came back; one row per year is left after that.
    """
    active = (mart.where(F.col("order_date").isNotNull())
              .select("mem_no", F.year("order_date").alias("year")).distinct())
    following = F.lead("year").over(Window.partitionBy("mem_no").orderBy("year"))
    per_year = (active.withColumn("_again", following == F.col("year") + 1).groupBy("year")
                .agg(F.count("mem_no").alias("tot_mem"),
                     F.count_if(F.col("_again") & F.col("mem_no").isNotNull()).alias("retention_mem")))
    next_year = F.lead("year").over(Window.orderBy("year"))
    return (per_year.withColumn("_next", next_year).where(F.col("_next") == F.col("year") + 1)
            .select(F.col("year").cast("int").alias("base_year"), "tot_mem", "retention_mem",
                    ratio(F.col("retention_mem"), F.col("tot_mem")).alias("retention_rate")))


def _buyers(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return order_buyers(tables.orders, tables.members)


def run_retention_flags(spark: SparkSession, root: str) -> DataFrame:
    return retention_flags(_buyers(spark, root))


def run_retention_summary(spark: SparkSession, root: str) -> DataFrame:
    return retention_summary(retention_flags(_buyers(spark, root)))


def run_yearly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(_buyers(spark, root))


YEARLY_RETENTION_COHORTS_SQL = f"""
WITH mart AS ({SALES_MART_SQL}),
yrs AS (SELECT DISTINCT year(order_date) AS yr FROM mart WHERE order_date IS NOT NULL),
act AS (SELECT DISTINCT mem_no, year(order_date) AS yr FROM mart
        WHERE order_date IS NOT NULL AND mem_no IS NOT NULL),
per AS (SELECT a.yr, COUNT(*) AS tot_mem, COUNT(b.mem_no) AS retention_mem
        FROM act a LEFT JOIN act b ON a.mem_no = b.mem_no AND b.yr = a.yr + 1 GROUP BY a.yr)
SELECT CAST(yrs.yr AS INT) AS base_year, COALESCE(per.tot_mem, 0) AS tot_mem,
       COALESCE(per.retention_mem, 0) AS retention_mem,
       CAST(COALESCE(per.retention_mem, 0) AS DOUBLE) / NULLIF(COALESCE(per.tot_mem, 0), 0) AS retention_rate
FROM yrs LEFT JOIN per ON yrs.yr = per.yr
WHERE yrs.yr + 1 IN (SELECT yr FROM yrs)
"""
