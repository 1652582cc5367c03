"""Physical plans: no nested-loop joins, no Python UDFs, pruned and pushed-down scans."""

import pytest

from viplens.plans import alerts, cleansing, daily, insights


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [daily.daily_new_vips, daily.daily_region_activity, daily.daily_new_vips_day_dedup, alerts.potential_vips,
     alerts.top_order_page_visitors, cleansing.geo_coverage, insights.daily_order_funnel],
)
def test_no_nested_loops_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(daily.daily_new_vips(spark, sf0001))
    assert "EqualTo(topic,user_action_log)" in plan
    scan = [ln for ln in plan.splitlines() if "action_log.parquet" in ln][0]
    assert "key" not in scan.split("ReadSchema")[-1]


def test_top_visitors_limits_before_shuffle(spark, sf0001):
    plan = _plan(alerts.top_order_page_visitors(spark, sf0001))
    assert "WindowGroupLimit" in plan
