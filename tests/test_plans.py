"""Plan shape: year filters reach the Parquet scan, no Python runs per row,
small dimensions are broadcast, and whole-table orderings are range
partitioned rather than gathered into one partition."""

import pytest

from martforge.plans import dealer_mart, member_mart, order_history, retail_reports, value_tiers
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_the_scan(spark):
    text = plan(member_mart.run_yearly_member_spend(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(order_date,2020-01-01)" in text
    assert "LessThan(order_date,2021-01-01)" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(retail_reports.run_members_per_gender(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<mem_no:bigint,gender:string>" in text


@pytest.mark.parametrize("job", [value_tiers.run_value_tier_summary, order_history.run_member_running_stats,
                                 dealer_mart.run_sales_mart_build])
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_dimensions_are_broadcast(spark):
    text = plan(value_tiers.run_value_tier_base(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in text


@pytest.mark.parametrize("job", [order_history.run_order_number_gaps, order_history.run_global_order_ranks,
                                 order_history.run_member_order_ranks])
def test_whole_table_order_never_gathers_raw_rows(spark, job):
    """Only aggregated rows (one per range or per date) may meet in one partition."""
    lines = plan(job(spark, data_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], "\n".join(lines[i:i + 3])
