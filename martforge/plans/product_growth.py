"""Which products grow: units, revenue and year-over-year growth per brand
and model, and each brand's fastest-growing models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.functions.money import growth
from martforge.plans.dealer_mart import SALES_MART_SQL, product_lines
from martforge.sources.tables import DealerTables


def product_sales(mart: DataFrame) -> DataFrame:
    """Units (``tot_quan``) and revenue (``tot_sales``) per brand and model,
    all years; orders without a line form the NULL group."""
    return mart.groupBy("brand", "model").agg(F.sum("quantity").cast("bigint").alias("tot_quan"),
                                              F.sum("sales_amt").cast("decimal(38,2)").alias("tot_sales"))


def product_sales_by_year(mart: DataFrame, base_year: int = 2020, next_year: int = 2021) -> DataFrame:
    """Revenue per brand and model in each of two years, side by side.

    The years are conditional sums rather than a filter, so a model sold only
    in other years keeps its row (of NULLs).
    """
    def revenue(year: int) -> F.Column:
        return F.sum(F.when(in_years(F.col("order_date"), year), F.col("sales_amt")))
    return mart.groupBy("brand", "model").agg(
        revenue(base_year).cast("decimal(38,2)").alias("tot_amt_base"),
        revenue(next_year).cast("decimal(38,2)").alias("tot_amt_next"))


def brand_growth(by_year: DataFrame) -> DataFrame:
    """``sum(next) / sum(base) - 1`` per brand: a ratio of sums, not a mean of
    model rates; NULL when a sum is NULL or the base is 0."""
    sums = by_year.groupBy("brand").agg(F.sum("tot_amt_base").alias("_base"),
                                        F.sum("tot_amt_next").alias("_next"))
    return sums.select("brand", growth(F.col("_next"), F.col("_base")).alias("growth"))


def model_growth(by_year: DataFrame) -> DataFrame:
    """Growth per model; a model not sold in the next year gets NULL, not -1."""
    return by_year.select("brand", "model",
                          growth(F.col("tot_amt_next"), F.col("tot_amt_base")).alias("growth"))


def model_growth_rank(growths: DataFrame) -> DataFrame:
    """Number each brand's models by descending growth (NULL growth last, ties
    by model name).  The input has one row per catalogue model, a bounded
    table, so an ordinary partitioned window suffices."""
    order = Window.partitionBy("brand").orderBy(F.col("growth").desc_nulls_last(),
                                                F.col("model").asc_nulls_first())
    return growths.withColumn("rnk", F.row_number().over(order))


def top_growth_models(growths: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` fastest-growing models of each brand.  Filtering on the row
    number lets Spark keep only ``k`` rows per brand before the shuffle."""
    return model_growth_rank(growths).where(F.col("rnk") <= k)


def _by_year(spark: SparkSession, root: str) -> DataFrame:
    return product_sales_by_year(product_lines(DealerTables.load(spark, root)))


def run_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return product_sales(product_lines(DealerTables.load(spark, root)))


def run_product_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return _by_year(spark, root)


def run_brand_growth(spark: SparkSession, root: str) -> DataFrame:
    return brand_growth(_by_year(spark, root))


def run_model_growth(spark: SparkSession, root: str) -> DataFrame:
    return model_growth(_by_year(spark, root))


def run_model_growth_rank(spark: SparkSession, root: str) -> DataFrame:
    return model_growth_rank(model_growth(_by_year(spark, root)))


def run_top_growth_models(spark: SparkSession, root: str) -> DataFrame:
    return top_growth_models(model_growth(_by_year(spark, root)))


PRODUCT_SALES_SQL = f"""
WITH mart AS ({SALES_MART_SQL})
SELECT brand, model, CAST(SUM(quantity) AS BIGINT) AS tot_quan, CAST(SUM(sales_amt) AS DECIMAL(38,2)) AS tot_sales
FROM mart GROUP BY brand, model
"""

PRODUCT_SALES_BY_YEAR_SQL = f"""
WITH mart AS ({SALES_MART_SQL})
SELECT brand, model,
       CAST(SUM(CASE WHEN year(order_date) = 2020 THEN sales_amt END) AS DECIMAL(38,2)) AS tot_amt_base,
       CAST(SUM(CASE WHEN year(order_date) = 2021 THEN sales_amt END) AS DECIMAL(38,2)) AS tot_amt_next
FROM mart GROUP BY brand, model
"""

BRAND_GROWTH_SQL = f"""
SELECT brand, CAST(SUM(tot_amt_next) AS DOUBLE) / NULLIF(CAST(SUM(tot_amt_base) AS DOUBLE), 0) - 1 AS growth
FROM ({PRODUCT_SALES_BY_YEAR_SQL}) GROUP BY brand
"""

MODEL_GROWTH_SQL = f"""
SELECT brand, model, CAST(tot_amt_next AS DOUBLE) / NULLIF(CAST(tot_amt_base AS DOUBLE), 0) - 1 AS growth
FROM ({PRODUCT_SALES_BY_YEAR_SQL})
"""

MODEL_GROWTH_RANK_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY brand ORDER BY growth DESC NULLS LAST, model ASC NULLS FIRST)
               AS INT) AS rnk
FROM ({MODEL_GROWTH_SQL})
"""

TOP_GROWTH_MODELS_SQL = f"SELECT * FROM ({MODEL_GROWTH_RANK_SQL}) WHERE rnk <= 2"
