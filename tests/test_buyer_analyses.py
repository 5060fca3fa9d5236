"""Scores, audiences, moves, lifetimes and forecasts on small made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.plans import brand_moves, buyer_lifetimes, buyer_scores, campaigns
from martforge.streaming import quiet_buyers
from tests.rows import frame


def day(text):
    return dt.date.fromisoformat(text)


def shop_orders(spark, orders):
    """Orders of (number, buyer, date, amount), each delivered twice."""
    return frame(spark, "shop_orders", [(n, who, date and day(date), 1, 1, None if amount is None else Decimal(amount))
                                        for n, who, date, amount in orders for _ in range(2)])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equal_buyers_get_equal_scores(spark):
    orders = shop_orders(spark, [(n, n % 10, "2021-06-01", 5) for n in range(1, 11)] + [(20, 3, "2021-12-31", None), (21, None, "2021-12-31", 9),
                                                                                  (22, 4, "2022-01-01", 9), (23, 11, "2019-12-31", 9)])
    found = {row.mem_no: (row.recency_days, row.orders, row.tot_amt, row.r_score, row.f_score, row.m_score)
             for row in buyer_scores.score_buyers(buyer_scores.buyer_values(orders, 2020, 2021)).collect()}
    assert len(found) == 10 and found[3] == (0, 2, Decimal("5.00"), 5, 5, 1)
    assert {value for who, value in found.items() if who != 3} == {(213, 1, Decimal("5.00"), 1, 1, 1)}
    assert buyer_scores.score_buyers(buyer_scores.buyer_values(orders.limit(0), 2020, 2021)).count() == 0


def test_members_count_once_under_each_tag(spark):
    rosters = frame(spark, "roster_a", [(1, "Spring "), (1, "spring"), (2, "spring"), (1, "vip"), (None, "vip"), (3, None), (9, None)])
    orders = shop_orders(spark, [(1, 1, "2020-02-01", 10), (2, 1, "2021-02-01", 30), (3, 2, "2020-02-01", None), (4, 5, "2020-02-01", 99), (5, None, "2020-02-01", 99)])
    assert rows(campaigns.audience_spend(rosters, orders)) == sorted([
        ("spring", 2, 2, Decimal("10.00"), 1, Decimal("30.00"), 2.0), ("vip", 1, 1, Decimal("10.00"), 1, Decimal("30.00"), 2.0),
        (None, 2, 0, None, 0, None, None)], key=str)


@pytest.fixture(scope="module")
def catalogue(spark):
    return frame(spark, "car_products", [(1, "Ax ", "suv", "One", None), (1, "Ax ", "suv", "One", None), (2, "ax", "suv", "Two", None),
                                         (3, "BY", "suv", "Three", None), (4, None, "suv", "Four", None), (5, "cz", "suv", None, None)])


def test_moves_follow_each_customers_orders(spark, catalogue):
    orders = [(70000, 1, "2020-01-02", 1), (2, 1, "2020-01-02", 1), (3, 1, "2020-01-03", 1), (4, 1, "2020-01-04", 1), (5, 1, "2020-02-01", 1),
              (6, 2, "2020-01-05", 1), (7, None, "2020-01-05", 1), (8, 1, None, 1)]
    lines = [(2, 1, 1), (2, 3, 1), (2, 1, 5), (70000, 2, 1), (3, 4, 1), (5, 3, 1), (6, 1, 1), (7, 1, 1), (8, 1, 1), (99, 1, 1), (2, None, 1)]
    table = frame(spark, "car_orders", [(n, who, date and day(date), store) for n, who, date, store in orders for _ in range(2)])
    # order 2 (ax, by), then 70000 (ax) on the same day, then 5 (by); orders 3 and 4 have no brand
    found = brand_moves.brand_switching(table, frame(spark, "car_order_lines", lines), catalogue)
    assert rows(found) == [("ax", "ax", 1, 0.5), ("ax", "by", 1, 0.5), ("by", "ax", 1, 1.0)]


def test_lift_compares_with_chance(spark, catalogue):
    orders = frame(spark, "car_orders", [(n, 1, day("2020-01-01"), 1) for n in (1, 2, 3, 4, 5, 5)])
    lines = frame(spark, "car_order_lines", [(1, 1, 1), (1, 3, 1), (1, 3, 2), (2, 1, 1), (2, 3, 1), (3, 2, 1), (4, 3, 1), (5, 5, 1), (9, 1, 1), (9, 2, 1)])
    found = brand_moves.models_bought_together(orders, lines, catalogue)
    assert rows(found) == [("ax", "one", "by", "three", 2, 0.5, pytest.approx(2 * 4 / (2 * 3)))]
    assert brand_moves.models_bought_together(orders, lines.limit(0), catalogue).count() == 0


def test_open_cases_stay_in_the_lapse_curve(spark):
    orders = shop_orders(spark, [(1, 1, "2019-01-01", 1), (2, 1, "2020-01-01", 1), (3, 2, "2019-01-01", 1), (4, 2, "2022-01-01", 1),
                                 (5, 3, "2021-06-01", 1), (6, None, "2023-01-01", 1), (7, 3, None, 1)])
    lifetimes = buyer_lifetimes.buyer_lifetimes(orders)
    # the first buyer lapses 365 days after the second order, the second after the first one; the third is open
    assert rows(lifetimes) == [(1, 730, True), (2, 365, True), (3, 214, False)]
    assert rows(buyer_lifetimes.lapse_curve(lifetimes)) == [(365, 2, 1, 0.5), (730, 1, 1, 0.0)]


def test_cohorts_are_worth_what_they_spent(spark):
    orders = shop_orders(spark, [(1, 1, "2020-01-31", 10), (2, 1, "2020-03-01", 5), (3, 2, "2020-01-01", None), (4, 3, "2020-02-29", -2),
                                 (5, buyer_lifetimes.WALK_IN_CARD, "2020-01-01", 99), (6, None, "2020-01-01", 99)])
    assert [tuple(r) for r in buyer_lifetimes.cohort_value(orders).orderBy("cohort_month", "months_since").collect()] == [
        (day("2020-01-01"), 0, 2, 2, Decimal("10.00"), 5.0), (day("2020-01-01"), 2, 2, 1, Decimal("5.00"), 7.5),
        (day("2020-02-01"), 0, 1, 1, Decimal("-2.00"), -2.0)]


def test_late_orders_withdraw_alerts(spark, scratch):
    """Three deliveries; the second falls into a silence, the third ends another and moves the feed on."""
    def deliver(number, orders):
        shop_orders(spark, orders).coalesce(1).write.parquet(f"{scratch}/quiet/feed/part{number}")
        stream = spark.readStream.schema(shop_orders(spark, []).schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/quiet/feed")
        quiet_buyers.maintain_silences(stream, f"{scratch}/quiet/table", f"{scratch}/quiet/checkpoint")
        return rows(quiet_buyers.current_alerts(spark, f"{scratch}/quiet/table"))

    first = deliver(1, [(1, 1, "2020-01-01", 1), (2, 2, "2020-12-31", 1), (3, 2, "2020-12-31", 1), (4, None, "2021-12-31", 1), (5, 1, None, 1)])
    assert first == [(1, day("2020-01-01"), day("2020-06-29"), None)]
    assert deliver(2, [(6, 1, "2020-06-29", 1)]) == [(1, day("2020-06-29"), day("2020-12-26"), None)]
    assert deliver(3, [(7, 1, "2021-03-01", 1), (8, 3, "2021-06-29", 1)]) == [
        (1, day("2020-06-29"), day("2020-12-26"), day("2021-03-01")), (2, day("2020-12-31"), day("2021-06-29"), None)]
