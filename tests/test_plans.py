"""Physical plans: one pruned scan of the feed, pushed filters, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from bourse.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", ["yearly_stock_stats", "industry_yearly_report", "similar_trend_groups", "ticker_year_summary"]
)
def test_reports_scan_the_feed_once_in_the_jvm(spark, sf001, query):
    plan = plan_of(getattr(jobs, query)(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*stock_prices\.parquet", plan)
    assert len(scans) == 1, plan
    read = set(scans[0].replace(" ", "").split(","))
    read = {re.sub(r"#\d+L?$", "", c) for c in read}
    assert read <= {"ticker", "close", "low", "high", "volume", "date"}, read
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trend_report_pushes_its_start_date(spark, sf001):
    plan = plan_of(jobs.similar_trend_groups(spark, sf001))
    assert "GreaterThanOrEqual(date,2000-01-01)" in plan


def test_prices_are_not_shuffled_for_the_listing_join(spark, sf001):
    plan = plan_of(jobs.yearly_stock_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
