"""Retail analyses on small made-up rows whose results were worked out by hand."""

from decimal import Decimal

import pytest

from martforge.plans import member_lists, member_mart, order_history, retail_reports, rosters
from tests.rows import retail


@pytest.fixture(scope="module")
def t(spark):
    return retail(spark)


def numbers(df, column="mem_no"):
    return sorted(r[column] for r in df.collect())


def test_text_tests_ignore_case_only(t):
    assert numbers(member_lists.members_outside_city(t["members"], "seoul")) == [2, 4, 5]
    assert numbers(member_lists.address_pattern_members(t["members"], "%ae%")) == [2, 5]
    assert numbers(member_lists.targeted_members(t["members"], "man", 20, "seoul")) == [1, 3, 6]


def test_between_is_inclusive_and_skips_null(t):
    assert numbers(member_lists.members_in_ageband_range(t["members"], 20, 40)) == [1, 2, 3]


def test_high_spenders_bounds_are_inclusive(t):
    rows = retail_reports.high_spenders(t["orders"], 30, 100_000).collect()
    assert [(r.mem_no, r.tot_amt) for r in rows] == [(1, Decimal("100000.00"))]


def test_rollup_keeps_real_nulls_apart_from_subtotals(t):
    rows = retail_reports.yearly_channel_rollup(t["orders"]).collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r.order_year == 2020 and r.channel_code is None) == 2
    grand = [r for r in rows if r.level == 3]
    assert len(grand) == 1 and grand[0].tot_amt == Decimal("359999.00")
    assert [r.order_year for r in rows][:1] == [2021] and rows[-1].level == 3


def test_running_stats_share_a_value_within_a_day(t):
    rows = order_history.member_running_stats(t["orders"]).where("mem_no = 1").orderBy("order_no").collect()
    assert [r.running_count for r in rows] == [1, 3, 3]
    assert [r.running_sum for r in rows] == [Decimal("50000.00"), Decimal("150000.00"), Decimal("150000.00")]
    assert [r.running_max for r in rows] == [Decimal("50000.00"), Decimal("60000.00"), Decimal("60000.00")]
    assert rows[1].running_avg == pytest.approx(50000.0)


def test_order_number_gaps(t):
    rows = order_history.order_number_gaps(t["orders"]).orderBy("rownumber").collect()
    assert [r.order_no for r in rows] == [1, 2, 3, 6, 7, 5, 8]
    assert [r.gap for r in rows] == [0, 0, 0, 2, 2, -1, 1]


def test_ranks_share_ties_and_leave_gaps(t):
    rows = order_history.global_order_ranks(t["orders"]).orderBy("rownumber").collect()
    assert [r.rnk for r in rows] == [1, 2, 2, 4, 5, 6, 7]
    assert [r.dense_rnk for r in rows] == [1, 2, 2, 3, 4, 5, 6]
    member = order_history.member_order_ranks(t["orders"]).where("mem_no = 1").orderBy("rownumber").collect()
    assert [(r.rownumber, r.rnk, r.dense_rnk) for r in member] == [(1, 1, 1), (2, 2, 2), (3, 2, 2)]


def test_set_operations_compare_whole_rows_null_safely(t):
    a, b = t["roster_a"], t["roster_b"]
    assert rosters.roster_union_distinct(a, b).count() == 6
    assert rosters.roster_union_all(a, b).count() == 9
    assert sorted(map(tuple, rosters.roster_intersect(a, b).collect()), key=str) == [(2, "b"), (None, "n")]
    assert sorted(map(tuple, rosters.roster_except(a, b).collect())) == [(1, "a"), (3, "c")]
    assert numbers(rosters.roster_key_match(a, b)) == [2, 2, 3]


def test_not_in_differs_from_anti_join_when_right_holds_null(t):
    a, b = t["roster_a"], t["roster_b"]
    assert rosters.roster_not_in(a, b).count() == 0
    assert sorted(map(tuple, rosters.roster_anti_join(a, b).collect()), key=str) == [(1, "a"), (None, "n")]
    without_null = b.where("mem_no IS NOT NULL")
    assert sorted(map(tuple, rosters.roster_not_in(a, without_null).collect())) == [(1, "a")]
    assert rosters.roster_not_in(a, b.limit(0)).count() == a.count()


def test_running_count_over_numbers(t):
    rows = sorted(map(tuple, rosters.roster_running_count(t["roster_b"]).collect()), key=str)
    assert rows == sorted([(None, "n", 0), (2, "b", 1), (3, "z", 2), (4, "d", 3)], key=str)


def test_member_mart_labels_by_amount(t):
    mart = {r.mem_no: r for r in member_mart.member_mart(t["members"], t["orders"], 2020).collect()}
    assert len(mart) == 7
    assert mart[1].purchased == "purchaser" and mart[1].order_counts == 2
    assert mart[2].purchased == "purchaser"
    assert mart[3].purchased == "non_purchaser" and mart[3].order_counts == 1
    assert mart[5].tot_amt is None and mart[5].order_counts is None


def test_reconciliation_reports_failures_as_results(t):
    mart = member_mart.member_mart(t["members"], t["orders"], 2020)
    row = member_mart.reconcile_member_mart(mart, t["members"], t["orders"], 2020).collect()[0]
    assert (row.mart_keys, row.mart_distinct_keys, row.unique_passed) == (7, 7, True)
    assert row.population_passed
    assert (row.mart_orders, row.source_orders, row.orders_passed) == (4, 5, False)
    assert (row.non_purchaser_orders, row.non_purchasers_passed) == (1, False)
    assert numbers(member_mart.non_purchaser_orders(mart, t["orders"], 2020), "order_no") == [6]
