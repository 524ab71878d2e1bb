"""Cross-report properties on the odd tables (nulls, copies, dirty labels)."""

from __future__ import annotations

import pytest

from bazaarlens import jobs
from table_folders import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _close(a, b):
    return a == pytest.approx(b, rel=1e-12, abs=1e-6)


def test_revenue_agrees_across_every_breakdown(spark, folder):
    cube = jobs.revenue_cube(spark, folder).collect()
    total = [r.revenue for r in cube if r.grouping_level == 3]
    assert len(total) == 1
    for level in (0, 1, 2):
        assert _close(sum(r.revenue or 0 for r in cube if r.grouping_level == level), total[0])
    daily = jobs.daily_revenue(spark, folder).collect()
    dated = sum(r.revenue for r in cube if r.grouping_level == 2 and r.month is not None)
    assert _close(sum(r.revenue for r in daily), dated)


def test_new_plus_returning_is_the_month(spark, folder):
    months = {r.month: r.revenue for r in jobs.revenue_cube(spark, folder).collect() if r.grouping_level == 2}
    rows = jobs.new_vs_returning(spark, folder).collect()
    assert {r.month for r in rows} == set(months)
    for r in rows:
        assert _close(r.new_customer_revenue + r.returning_customer_revenue, months[r.month] or 0.0)


def test_cohort_first_month_is_whole(spark, folder):
    rows = jobs.cohort_retention(spark, folder).collect()
    firsts = [r for r in rows if r.activity_month == r.cohort_month]
    assert firsts and all(r.retention_rate_pct == 100.0 for r in firsts)
    assert all(r.active_customers <= r.cohort_customers for r in rows)


def test_segments_partition_the_buyers(spark, folder):
    segments = jobs.rfm_segments(spark, folder).collect()
    scored = jobs.approx_quintile_rfm(spark, folder).count()
    # rfm_segments also counts null ids as one buyer; the quintile report leaves them out.
    assert sum(r.customers for r in segments) in (scored, scored + 1)
    assert sum(r.pct_of_revenue for r in segments) == pytest.approx(100.0, abs=0.05 * len(segments))
