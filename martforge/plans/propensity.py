"""Retention propensity: how likely each buyer of one year is to buy again the
next, learned from buyer profile and purchase features.

Features are built with one aggregation per buyer over the mart; the model is a
Spark ML logistic regression, trained in parallel over the executors.  The
scored table holds every buyer of the base year with the observed outcome
(``label``) beside the learned ``propensity``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.dates import in_years
from martforge.plans.dealer_mart import order_lines
from martforge.sources.storage import freeze
from martforge.sources.tables import DealerTables

FEATURES = ("age", "age_known", "is_man", "is_woman", "lines", "orders", "log_spend", "active_days",
            "recency_days", "tenure_days", "tenure_known")

#: Ages outside this range are treated as unknown.
PLAUSIBLE_AGE = (15, 100)


def buyer_features(members: DataFrame, mart: DataFrame, base_year: int = 2020,
                   next_year: int = 2021) -> DataFrame:
    """One row per buyer of ``base_year``: ``mem_no``, the features and
    ``label`` (1 when the buyer bought in ``next_year``).

    Purchase features and the label come from one aggregation per buyer over
    the two years; the register is reduced to one profile per member number
    (re-registrations merged) before it is joined.
    """
    year_end = F.lit(dt.date(base_year, 12, 31))
    in_base = in_years(F.col("order_date"), base_year)
    both = in_years(F.col("order_date"), min(base_year, next_year), max(base_year, next_year))
    activity = (mart.where(both & F.col("mem_no").isNotNull()).groupBy("mem_no").agg(
        F.count(F.when(in_base, F.lit(1))).alias("lines"),
        F.count_distinct(F.when(in_base, F.col("order_no"))).alias("orders"),
        F.sum(F.when(in_base, F.col("sales_amt"))).alias("_spend"),
        F.min(F.when(in_base, F.col("order_date"))).alias("_first"),
        F.max(F.when(in_base, F.col("order_date"))).alias("_last"),
        F.max(in_years(F.col("order_date"), next_year)).alias("_again"))
        .where(F.col("lines") > 0))
    gender = F.lower(F.trim(F.col("gender")))
    plausible = F.col("age").between(*PLAUSIBLE_AGE)
    profile = members.groupBy("mem_no").agg(
        F.max(F.when(plausible, F.col("age"))).alias("_age"),
        F.max((gender == "man").cast("int")).alias("is_man"),
        F.max((gender == "woman").cast("int")).alias("is_woman"),
        F.min("join_date").alias("_joined"))
    rows = activity.join(profile, "mem_no", "left")
    tenure = F.datediff(year_end, F.col("_joined"))
    return rows.select(
        "mem_no",
        F.coalesce(F.col("_age"), F.lit(0)).cast("double").alias("age"),
        F.col("_age").isNotNull().cast("double").alias("age_known"),
        F.coalesce(F.col("is_man"), F.lit(0)).cast("double").alias("is_man"),
        F.coalesce(F.col("is_woman"), F.lit(0)).cast("double").alias("is_woman"),
        F.col("lines").cast("double").alias("lines"), F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.coalesce(F.col("_spend").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.datediff("_last", "_first").cast("double").alias("active_days"),
        F.datediff(year_end, F.col("_last")).cast("double").alias("recency_days"),
        F.coalesce(tenure, F.lit(0)).cast("double").alias("tenure_days"),
        tenure.isNotNull().cast("double").alias("tenure_known"),
        F.coalesce(F.col("_again").cast("int"), F.lit(0)).alias("label"))


def fit_propensity(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit a standardised logistic regression of ``label`` on the features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, probabilityCol="_probability",
                           rawPredictionCol="_raw_prediction", predictionCol="_prediction"),
    ])
    return pipeline.fit(features)


def score_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``mem_no, label, propensity`` (probability of buying again)."""
    scored = model.transform(features)
    return scored.select("mem_no", "label",
                         vector_to_array(F.col("_probability")).getItem(1).alias("propensity"))


def retention_propensity(members: DataFrame, mart: DataFrame, base_year: int = 2020,
                         next_year: int = 2021) -> DataFrame:
    """Learn from every base-year buyer and score each of them.

    The features are frozen first: fitting passes over them many times and
    scoring once more, and none of those passes repeats the mart joins.
    """
    features = freeze(buyer_features(members, mart, base_year, next_year), "buyer_features")
    return score_propensity(fit_propensity(features), features)


def run_retention_propensity(spark: SparkSession, root: str) -> DataFrame:
    tables = DealerTables.load(spark, root)
    return retention_propensity(tables.members, order_lines(tables))
