"""Dealer analyses on small made-up rows whose results were worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from martforge.plans import buyer_profiles, dealer_mart, product_growth, retention, value_tiers
from martforge.sources.tables import DealerTables
from tests.rows import dealer


@pytest.fixture(scope="module")
def mart(spark):
    t = dealer(spark)
    return dealer_mart.sales_mart(t["orders"], t["members"], t["lines"], t["stores"], t["products"])


@pytest.fixture(scope="module")
def members(spark):
    return dealer(spark)["members"]


def test_mart_keeps_orders_without_lines_and_unknown_buyers(mart):
    rows = mart.collect()
    assert len(rows) == 13
    assert sum(r.sales_amt for r in rows if r.sales_amt is not None) == Decimal("1940000000.00")
    assert {r.order_no for r in rows if r.prod_cd is None} == {9}
    assert any(r.order_no == 10 and r.gender is None for r in rows)


def test_null_age_takes_the_last_band(mart):
    profile = buyer_profiles.with_age_band(mart)
    assert sorted({r.mem_no for r in profile.where("ageband = '60_plus'").collect()}) == [5, 99]


def test_tiers_first_match_wins(members, mart):
    tiered = value_tiers.assign_tiers(members, value_tiers.tier_base(mart, 2020, 2021))
    by_member = {r.mem_no: r.segmentation for r in tiered.collect()}
    assert by_member == {1: "1_VVIP", 2: "2_VIP", 3: "3_GOLD", 4: "4_SILVER", 5: "5_BRONZE",
                         6: "6_POTENTIAL", 7: "5_BRONZE"}
    by_orders = value_tiers.assign_tiers(members, value_tiers.tier_base(mart, 2020, 2021, frequency="orders"))
    assert {r.mem_no: r.segmentation for r in by_orders.collect()}[1] == "2_VIP"
    assert {r.mem_no: r.segmentation for r in by_orders.collect()}[2] == "3_GOLD"


def test_tier_summary_and_share(members, mart):
    tiered = value_tiers.assign_tiers(members, value_tiers.tier_base(mart, 2020, 2021))
    summary = value_tiers.tier_summary(tiered)
    rows = summary.collect()
    assert [r.segmentation for r in rows] == sorted(r.segmentation for r in rows)
    assert sum(r.tot_mem for r in rows) == 7
    assert {r.segmentation: r.tot_amt for r in rows}["6_POTENTIAL"] is None
    share = {r.segmentation: r for r in value_tiers.tier_share(summary).collect()}
    assert share[None].mem_share == 1.0 and share[None].amt_share == 1.0
    assert sum(r.mem_share for k, r in share.items() if k) == pytest.approx(1.0)


def test_retention(mart):
    flags = retention.retention_flags(mart, 2020, 2021)
    row = retention.retention_summary(flags).collect()[0]
    assert (row.tot_mem, row.retention_mem) == (4, 2)
    assert row.retention_rate == pytest.approx(0.5)
    cohorts = {r.base_year: r for r in retention.retention_cohorts(mart).collect()}
    assert (cohorts[2020].tot_mem, cohorts[2020].retention_mem) == (4, 2)
    assert set(cohorts) == {2019, 2020}


def test_growth_is_a_ratio_of_sums(mart):
    by_year = product_growth.product_sales_by_year(mart, 2020, 2021)
    brands = {r.brand: r.growth for r in product_growth.brand_growth(by_year).collect()}
    assert brands["A"] == pytest.approx(-0.48) and brands["B"] is None and brands[None] is None
    models = {r.model: r.growth for r in product_growth.model_growth(by_year).collect()}
    assert models["A1"] == pytest.approx(-0.8) and models["A2"] == pytest.approx(0.0)
    assert models["A3"] == pytest.approx(-0.8)
    assert models["B1"] is None and models["B2"] is None and models[None] is None
    top = product_growth.top_growth_models(product_growth.model_growth(by_year), 2).collect()
    assert sorted((r.brand or "", r.rnk, r.model or "") for r in top) == [
        ("", 1, ""), ("A", 1, "A2"), ("A", 2, "A1"), ("B", 1, "B1"), ("B", 2, "B2")]


def test_buyers_registered_twice_count_twice(spark):
    """Summing before the register join gives the mart's own totals."""
    t = dealer(spark)
    members = t["members"].unionByName(t["members"].where("mem_no in (1, 5)"))
    tables = DealerTables(orders=t["orders"], members=members, lines=t["lines"], stores=t["stores"], products=t["products"])
    mart = dealer_mart.mart_from_tables(tables)
    expected = value_tiers.tier_base(mart).collect()
    base = value_tiers.tier_base(dealer_mart.order_lines(tables))
    assert sorted(dealer_mart.per_registration(base, members, ["tot_amt", "tot_fr"]).collect(), key=str) == sorted(expected, key=str)
