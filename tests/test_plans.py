"""Physical plan shapes the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from bazaarlens import jobs
from bazaarlens.plans import customers
from bazaarlens.sources import open_shop
from bazaarlens.sources.export import STANDARD_REPORTS
from table_folders import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(STANDARD_REPORTS))
def test_no_python_or_cartesian_nodes(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_status_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.business_kpis(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Delivered)" in plan
    assert "ReadSchema: struct<item_id:string,order_id:bigint,line_total:decimal(18,2),profit:decimal(18,2)>" in plan


def test_top_products_plans_as_top_k(spark):
    assert "TakeOrderedAndProject" in _plan(jobs.top_products(spark, data_dir("sf0.001")))


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    before = sorted(jobs.rfm_segments(spark, folder).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(jobs.rfm_segments(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@pytest.mark.parametrize("name", ["late_arrival_audit", "order_fulfilment_lead_time"])
def test_dates_of_timestamps_ignore_the_session_time_zone(spark, name):
    folder = data_dir("sf0.001")
    utc = sorted(getattr(jobs, name)(spark, folder).drop("delivered_at").collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(getattr(jobs, name)(spark, folder).drop("delivered_at").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == shifted


def test_new_vs_returning_counts_buyers_without_expanding_rows(spark):
    plan = _plan(jobs.new_vs_returning(spark, data_dir("sf0.001")))
    assert "Expand" not in plan


def test_shared_order_grain_replaces_the_line_scan(spark, scratch):
    import os

    from bazaarlens.operators.lines import LINE_MEASURES, delivered_order_grain
    from bazaarlens.plans import sales
    from bazaarlens.sources import open_shop
    from bazaarlens.sources.export import SHARED_HEADER_COLUMNS

    t = open_shop(spark, data_dir("sf0.001"))
    path = os.path.join(scratch, "order_grain")
    delivered_order_grain(
        t.order_headers, t.order_items, SHARED_HEADER_COLUMNS, measures=tuple(LINE_MEASURES)
    ).write.parquet(path)
    shared = t.with_order_grain_base(spark.read.parquet(path))
    assert "order_items.parquet" in _plan(sales.business_kpis(t))
    assert "order_items.parquet" not in _plan(sales.business_kpis(shared))


def test_buyer_snapshots_are_summed_where_the_days_of_a_buyer_are(spark):
    plan = _plan(customers.customer_month_snapshots(open_shop(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(customer_id" in plan
    assert not re.search(r"hashpartitioning\(customer_id#\d+, snapshot_date", plan)
