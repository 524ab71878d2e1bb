"""Re-sent copies of rows never change a report."""

from __future__ import annotations

import pytest

from bazaarlens.plans import approx, audits, customers, orders, sales
from bazaarlens.sources import ShopTables, open_shop
from compare import assert_same_rows
from table_folders import data_dir

REPORTS = [
    sales.business_kpis, sales.monthly_trend, sales.status_mix, sales.category_performance,
    sales.top_products, sales.discount_impact, sales.city_performance, sales.channel_performance,
    sales.payment_mix_by_city, sales.category_revenue_share, sales.returns_by_category,
    sales.quarterly_revenue_share, sales.city_ranking, sales.payment_mix_by_tier, sales.revenue_cube,
    sales.month_over_month_growth, sales.top_products_per_category, sales.product_return_rates,
    sales.basket_size_distribution, sales.payment_method_trend, sales.order_value_distribution,
    sales.status_rates_by_channel_month, sales.discount_band_by_category, sales.loss_making_products,
    sales.price_realisation, sales.daily_revenue, sales.abc_product_classes,
    customers.rfm_customers, customers.rfm_segments, customers.segment_concentration,
    customers.new_vs_returning, customers.cohort_retention, customers.cohort_revenue_retention,
    customers.customer_order_sequence, customers.customer_360, customers.repeat_purchase_interval,
    customers.rfm_segment_migration, customers.demographic_revenue, customers.new_customers_by_city_month,
    customers.churn_risk_flags, customers.registration_to_first_order, customers.dormant_registrations,
    customers.cross_city_orders, customers.pareto_customer_revenue, customers.weekly_cohort_retention,
    customers.channel_mix_by_segment, orders.delivered_order_lines, orders.order_status_merge,
    orders.order_fulfilment_lead_time, orders.late_arrival_audit, audits.referential_integrity_audit,
    audits.line_arithmetic_check, audits.category_mismatch_audit, approx.approx_top_products,
]


@pytest.fixture(scope="module")
def bundles(spark):
    t = open_shop(spark, data_dir("sf0.001"))
    names = ["customers", "products", "order_headers", "order_items", "order_updates", "city_tiers"]
    plain = {n: getattr(t, n) for n in names}
    copied = dict(plain)
    for n in ("customers", "order_headers", "order_items", "order_updates"):
        # Re-send a sample of rows, some of them twice.
        sample = plain[n].sample(fraction=0.3, seed=11)
        copied[n] = plain[n].unionByName(sample).unionByName(sample.sample(fraction=0.5, seed=12))
    return ShopTables(**plain), ShopTables(**copied)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_copies_change_nothing(bundles, report):
    plain, copied = bundles
    assert_same_rows(report(copied).collect(), report(plain).collect())
