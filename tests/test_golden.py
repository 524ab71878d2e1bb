"""The thirteen standard reports on the hand-worked shop, rows in order."""

from __future__ import annotations

import pytest

from bazaarlens.sources.export import STANDARD_REPORTS
from golden import EXPECTED, golden_tables


@pytest.mark.parametrize("copies", [False, True], ids=["plain", "with_copies"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_report(spark, name, copies):
    rows = [tuple(r) for r in STANDARD_REPORTS[name](golden_tables(spark, copies)).collect()]
    assert rows == EXPECTED[name]


def test_no_delivered_orders(spark):
    t = golden_tables(spark)
    t.order_headers = t.order_headers.where("status <> 'Delivered'")
    assert [tuple(r) for r in STANDARD_REPORTS["business_kpis"](t).collect()] == [
        (0, 0, None, None, None, None)
    ]
    assert STANDARD_REPORTS["status_mix"](t).count() == 2
    for name in ("monthly_trend", "rfm_customers", "rfm_segments", "cohort_retention", "top_products"):
        assert STANDARD_REPORTS[name](t).count() == 0
