"""Properties that must hold between analyses, on real and odd tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.plans import (
    buyer_profiles,
    member_mart,
    product_growth,
    retail_reports,
    retention,
    value_tiers,
)
from martforge.sources.tables import read_table
from tests.compare import data_dir, diff

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tier_counts_add_up_to_the_register(spark, folder):
    root = data_dir(folder)
    summary = value_tiers.run_value_tier_summary(spark, root)
    members = read_table(spark, root, "car_members")
    assert summary.agg(F.sum("tot_mem")).first()[0] == members.where("mem_no IS NOT NULL").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_first_equals_aggregate_first(spark, folder):
    root = data_dir(folder)
    orders, members = read_table(spark, root, "shop_orders"), read_table(spark, root, "shop_members")
    join_first = (orders.join(members.select("mem_no", "gender", "addr"), "mem_no", "left")
                  .groupBy("gender", "addr").agg(F.sum("sales_amt").alias("tot_amt")))
    extra, missing = diff(rows(retail_reports.spend_by_gender_address(orders, members)), rows(join_first))
    assert not extra and not missing


@pytest.mark.parametrize("folder", FOLDERS)
def test_retained_buyers_never_exceed_base_buyers(spark, folder):
    root = data_dir(folder)
    summary = retention.run_retention_summary(spark, root).first()
    assert summary.retention_mem <= summary.tot_mem
    cohorts = {r.base_year: r for r in retention.run_yearly_retention_cohorts(spark, root).collect()}
    assert (cohorts[2020].tot_mem, cohorts[2020].retention_mem) == (summary.tot_mem, summary.retention_mem)
    assert all(r.retention_mem <= r.tot_mem for r in cohorts.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_bands_cover_their_gender(spark, folder):
    root = data_dir(folder)
    by_gender = {r.gender: r.tot_mem for r in buyer_profiles.run_buyer_profile_by_gender(spark, root).collect()}
    per_band = buyer_profiles.run_buyer_profile_by_gender_ageband(spark, root).groupBy("gender") \
        .agg(F.sum("tot_mem").alias("s")).collect()
    for r in per_band:
        assert r.s >= by_gender[r.gender]


@pytest.mark.parametrize("folder", FOLDERS)
def test_multi_year_spend_restricted_to_one_year_is_the_yearly_spend(spark, folder):
    root = data_dir(folder)
    multi = member_mart.run_member_year_spend(spark, root).where("order_year = 2020").drop("order_year")
    extra, missing = diff(rows(multi), rows(member_mart.run_yearly_member_spend(spark, root)))
    assert not extra and not missing


@pytest.mark.parametrize("folder", FOLDERS)
def test_growth_ranks_are_gap_free_and_top_k_is_bounded(spark, folder):
    root = data_dir(folder)
    ranked = product_growth.run_model_growth_rank(spark, root)
    per_brand = ranked.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), F.max("rnk").alias("hi"),
                                            F.count_distinct("rnk").alias("d")).collect()
    assert all(r.n == r.hi == r.d for r in per_brand)
    top = product_growth.run_top_growth_models(spark, root)
    assert top.groupBy("brand").count().where("count > 2").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_range_partitioned_ranks_equal_plain_windows(spark, folder):
    from martforge.plans import order_history
    orders = read_table(spark, data_dir(folder), "shop_orders")
    by_member = Window.partitionBy("mem_no").orderBy(F.col("order_date").asc_nulls_first())
    plain = orders.select("mem_no", "order_no", "order_date", F.rank().over(by_member).alias("rnk"),
                          F.dense_rank().over(by_member).alias("dense_rnk"))
    ours = order_history.member_order_ranks(orders).select("mem_no", "order_no", "order_date", "rnk", "dense_rnk")
    extra, missing = diff(rows(ours), rows(plain))
    assert not extra and not missing
