"""Approximate counts stay within 5% of the exact ones; the retention model
ranks held-out buyers better than chance."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from martforge.plans import buyer_profiles, dealer_mart, propensity, retail_reports
from martforge.sources.tables import DealerTables, read_table
from tests.compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_yearly_buyers_within_five_percent(spark, folder):
    orders = read_table(spark, data_dir(folder), "shop_orders")
    exact = {r.order_year: r for r in retail_reports.yearly_buyer_counts(orders).collect()}
    for r in retail_reports.approx_yearly_buyers(orders).collect():
        assert r.buyers_estimate == pytest.approx(exact[r.order_year].buyers, rel=0.05)
        assert r.orders_estimate == pytest.approx(exact[r.order_year].orders, rel=0.05)
    assert len(exact) - 1 == retail_reports.approx_yearly_buyers(orders).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_buyer_profile_within_five_percent(spark, folder):
    tables = DealerTables.load(spark, data_dir(folder))
    profile = buyer_profiles.with_age_band(dealer_mart.order_buyers(tables.orders, tables.members))
    exact = {(r.gender, r.ageband): r for r in buyer_profiles.buyer_profile_by_year(profile).collect()
             if r.level == 0}
    approx = buyer_profiles.approx_buyer_profile_by_year(profile).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.gender, r.ageband)]
        for est, real in ((r.buyers_base, e.buyers_base), (r.buyers_next, e.buyers_next)):
            assert est == pytest.approx(real, rel=0.05)
            assert (est == 0) == (real == 0)


def _planted_tables(spark):
    """Made-up customers and purchases in which buyers with more 2020 lines
    come back in 2021 far more often: a known signal the model must find."""
    members, mart = [], []
    order_no = 0
    for i in range(1, 1601):
        members.append((i, "man" if i % 2 else "woman", 20 + i % 50, dt.date(2015, 1, 1)))
        lines = 1 + (i * 7919) % 5
        for j in range(lines):
            order_no += 1
            mart.append((order_no, i, dt.date(2020, 1 + (i + j) % 12, 1 + j), 1 + j % 3, f"m{j}",
                         Decimal("1000000.00")))
        roll = (i * 104729) % 100
        if (lines >= 3 and roll < 85) or (lines < 3 and roll < 20):
            order_no += 1
            mart.append((order_no, i, dt.date(2021, 3, 1), 1, "m0", Decimal("1000000.00")))
    member_df = spark.createDataFrame(members, "mem_no long, gender string, age int, join_date date")
    mart_df = spark.createDataFrame(
        mart, "order_no long, mem_no long, order_date date, store_cd int, model string, sales_amt decimal(29,2)")
    return member_df, mart_df


def _auc(scored):
    return BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label",
                                         metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))


def test_retention_propensity_finds_a_planted_signal_on_held_out_buyers(spark):
    members, mart = _planted_tables(spark)
    features = propensity.buyer_features(members, mart).cache()
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    assert _auc(propensity.score_propensity(propensity.fit_propensity(train), test)) > 0.75


def test_retention_propensity_is_calibrated_on_the_tables(spark):
    tables = DealerTables.load(spark, data_dir("sf0.1"))
    features = propensity.buyer_features(tables.members, dealer_mart.mart_from_tables(tables)).cache()
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    scored = propensity.score_propensity(propensity.fit_propensity(train), test).toPandas()
    base_rate = train.agg(F.avg("label")).first()[0]
    clipped = scored.propensity.clip(1e-6, 1 - 1e-6)
    model_loss = -(scored.label * np.log(clipped) + (1 - scored.label) * np.log(1 - clipped)).mean()
    constant_loss = -(scored.label * np.log(base_rate) + (1 - scored.label) * np.log(1 - base_rate)).mean()
    assert model_loss <= constant_loss + 0.005
    assert abs(scored.propensity.mean() - scored.label.mean()) < 0.03
    everyone = propensity.run_retention_propensity(spark, data_dir("sf0.01"))
    assert everyone.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
