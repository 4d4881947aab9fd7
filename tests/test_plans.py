"""Physical plans: JVM-side expressions, pushed filters, bounded top-k, no cross joins."""

import pytest

from editpulse.plans import dashboard, panels


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_reaches_the_scan(spark, sf001):
    df = panels.bots_vs_humans(spark, sf001, "2026-03-02 00:00:00", "2026-03-03 00:00:00")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(panels.bots_vs_humans(spark, sf001))
    assert "domainCount" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_avoids_a_global_sort(spark, sf001):
    p = plan(panels.most_edited_domains(spark, sf001))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "fn",
    [dashboard.dashboard_refresh,
     panels.interpolate_gaps],
)
def test_no_cross_joins(spark, sf001, fn):
    p = plan(fn(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
