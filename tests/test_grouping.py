"""Grouping by order number or by buyer and day: rows are dealt out by key
before any of them are held for grouping, and the results stay the same."""

import datetime as dt
from decimal import Decimal

import pytest
from martforge.plans import member_register, order_history, retail_reports
from martforge.sources.tables import SCHEMAS

DAY = dt.date(2020, 5, 1)
ORDERS = [(1, 7, DAY, 30, 1, Decimal("5.00")), (1, 7, DAY, 30, 1, Decimal("5.00")), (2, 7, None, 30, 1, None),
          (3, None, DAY, 31, 2, Decimal("2.00"))]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"])


def groups_before_dealing(df) -> bool:
    """Whether rows are grouped in the tasks that scan them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange"):]


def test_first_last_order_deals_out_first(orders):
    df = retail_reports.member_first_last_order(orders)
    assert not groups_before_dealing(df)
    assert sorted(map(tuple, df.collect()), key=str) == [(7, DAY, DAY, 2), (None, DAY, DAY, 1)]


def test_running_stats_deal_out_first(spark, orders):
    df = order_history.member_running_stats(orders)
    assert not groups_before_dealing(df)
    assert sorted((r.order_no, r.running_count, r.running_sum) for r in df.collect()) == [
        (1, 2, Decimal("10.00")), (1, 2, Decimal("10.00")), (2, 0, None), (3, 1, Decimal("2.00"))]


def test_year_report_deals_out_first(orders):
    df = member_register.single_orders(orders, 2020)
    assert not groups_before_dealing(df)
    assert sorted(r.order_no for r in df.collect()) == [1, 3]
