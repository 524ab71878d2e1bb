"""Runnable jobs: each takes a session and the folder holding the shop
tables (``<path>/<table>.parquet``) and returns the report DataFrame.

These are the entry points a scheduler or a notebook calls; the report
logic itself lives in :mod:`bazaarlens.plans` and works on any
DataFrames, which is how the tests drive it.  The parameters of a report
(``as_of``, ``n`` and the like) can be given by name.  If the folder is a
warehouse that ``warehouse_build`` made, reports read its stored lines of
delivered orders.

Jobs that write tables put them where ``target`` says.  Without it they use
a fresh folder below the session's ``spark.checkpoint.dir``, the shared
folder every executor can reach.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.config import job_folder
from bazaarlens.plans import approx, audits, customers, learning, orders, sales
from bazaarlens.sources import export, labels, loads, open_shop, report_changes, table_path, views, warehouse
from bazaarlens.sources.tables import read_delivered_order_lines


def _report(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The report ``plan`` as a job over the tables in a folder."""

    @wraps(plan)
    def run(spark: SparkSession, path: str, **parameters) -> DataFrame:
        return plan(open_shop(spark, path), **parameters)

    run.__module__ = __name__
    return run


business_kpis = _report(sales.business_kpis)
monthly_trend = _report(sales.monthly_trend)
status_mix = _report(sales.status_mix)
category_performance = _report(sales.category_performance)
top_products = _report(sales.top_products)
discount_impact = _report(sales.discount_impact)
city_performance = _report(sales.city_performance)
channel_performance = _report(sales.channel_performance)
payment_mix_by_city = _report(sales.payment_mix_by_city)
category_revenue_share = _report(sales.category_revenue_share)
returns_by_category = _report(sales.returns_by_category)
quarterly_revenue_share = _report(sales.quarterly_revenue_share)
city_ranking = _report(sales.city_ranking)
payment_mix_by_tier = _report(sales.payment_mix_by_tier)
revenue_cube = _report(sales.revenue_cube)
month_over_month_growth = _report(sales.month_over_month_growth)
top_products_per_category = _report(sales.top_products_per_category)
product_return_rates = _report(sales.product_return_rates)
basket_size_distribution = _report(sales.basket_size_distribution)
payment_method_trend = _report(sales.payment_method_trend)
order_value_distribution = _report(sales.order_value_distribution)
status_rates_by_channel_month = _report(sales.status_rates_by_channel_month)
discount_band_by_category = _report(sales.discount_band_by_category)
loss_making_products = _report(sales.loss_making_products)
price_realisation = _report(sales.price_realisation)
daily_revenue = _report(sales.daily_revenue)
abc_product_classes = _report(sales.abc_product_classes)
revenue_change_drivers = _report(sales.revenue_change_drivers)
city_gap_drivers = _report(sales.city_gap_drivers)
discount_response = _report(sales.discount_response)

rfm_customers = _report(customers.rfm_customers)
rfm_segments = _report(customers.rfm_segments)
new_vs_returning = _report(customers.new_vs_returning)
cohort_retention = _report(customers.cohort_retention)
segment_concentration = _report(customers.segment_concentration)
cohort_revenue_retention = _report(customers.cohort_revenue_retention)
customer_order_sequence = _report(customers.customer_order_sequence)
customer_360 = _report(customers.customer_360)
repeat_purchase_interval = _report(customers.repeat_purchase_interval)
rfm_segment_migration = _report(customers.rfm_segment_migration)
demographic_revenue = _report(customers.demographic_revenue)
new_customers_by_city_month = _report(customers.new_customers_by_city_month)
churn_risk_flags = _report(customers.churn_risk_flags)
registration_to_first_order = _report(customers.registration_to_first_order)
dormant_registrations = _report(customers.dormant_registrations)
cross_city_orders = _report(customers.cross_city_orders)
pareto_customer_revenue = _report(customers.pareto_customer_revenue)
weekly_cohort_retention = _report(customers.weekly_cohort_retention)
channel_mix_by_segment = _report(customers.channel_mix_by_segment)

order_fulfilment_lead_time = _report(orders.order_fulfilment_lead_time)
late_arrival_audit = _report(orders.late_arrival_audit)
revenue_restatement = _report(orders.revenue_restatement)

data_quality_audit = _report(audits.data_quality_audit)
referential_integrity_audit = _report(audits.referential_integrity_audit)
line_arithmetic_check = _report(audits.line_arithmetic_check)
category_mismatch_audit = _report(audits.category_mismatch_audit)

approx_monthly_buyers = _report(approx.approx_monthly_buyers)
approx_order_value_percentiles = _report(approx.approx_order_value_percentiles)
approx_quintile_rfm = _report(approx.approx_quintile_rfm)
approx_top_products = _report(approx.approx_top_products)

rfm_kmeans_clusters = _report(learning.rfm_kmeans_clusters)
churn_propensity_model = _report(learning.churn_propensity_model)
category_demand_forecast = _report(learning.category_demand_forecast)
segment_transition_steady_state = _report(learning.segment_transition_steady_state)
segment_transitions = _report(learning.segment_transitions)
customer_lifetime_value_forecast = _report(learning.customer_lifetime_value_forecast)


def _load(spark: SparkSession, path: str, name: str, target: str | None) -> DataFrame:
    target = target or f"{job_folder(spark, 'load_' + name)}/{name}"
    return loads.load_table(spark, table_path(path, name), name, target)


def load_customers(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the customer extract, checked and deduplicated, into a table."""
    return _load(spark, path, "customers", target)


def load_products(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the product catalogue, checked and deduplicated, into a table."""
    return _load(spark, path, "products", target)


def load_order_headers(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the order headers, checked and deduplicated, into a table."""
    return _load(spark, path, "order_headers", target)


def load_order_items(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the order lines, checked and deduplicated, into a table."""
    return _load(spark, path, "order_items", target)


def warehouse_build(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Build or replace the warehouse in the folder ``target``: loaded tables, current orders and delivered lines."""
    return warehouse.build_warehouse(spark, path, target or job_folder(spark, "warehouse"))


def delivered_order_lines(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the delivered order-line fact table, partitioned by order date."""
    target = target or f"{job_folder(spark, 'delivered_order_lines')}/delivered_order_lines"
    orders.write_delivered_order_lines(open_shop(spark, path), target)
    return read_delivered_order_lines(spark, target)


def order_status_merge(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the orders with their latest status, and the changes for unknown orders."""
    folder = target or job_folder(spark, "order_status_merge")
    t = open_shop(spark, path)
    merged, quarantine = orders.merge_order_status(t.order_headers, t.order_updates)
    loads.write_table(merged, f"{folder}/orders")
    loads.write_table(quarantine, f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/orders")


def order_status_history(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write every status each order has held, with the time it was valid."""
    target = target or f"{job_folder(spark, 'order_status_history')}/order_status_history"
    loads.write_table(orders.order_status_history(open_shop(spark, path)), target)
    return spark.read.parquet(target)


def label_standardisation(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the tables with one spelling for each label, and list every spelling found."""
    return labels.standardise_labels(open_shop(spark, path), target or job_folder(spark, "label_standardisation"))


def customer_month_snapshots(
    spark: SparkSession, path: str, target: str | None = None, first: str = "2023-01", last: str = "2023-12"
) -> DataFrame:
    """Write each buyer's orders up to every month end and over the 90 days after it, for models to learn from."""
    target = target or f"{job_folder(spark, 'customer_month_snapshots')}/customer_month_snapshots"
    loads.write_table(customers.customer_month_snapshots(open_shop(spark, path), first, last), target)
    return spark.read.parquet(target)


def report_changes_since(
    spark: SparkSession, path: str, target: str | None = None, since: str = "2024-01-01 00:00"
) -> DataFrame:
    """Write the standard reports as they stood at ``since`` and as of now, and list every figure that differs."""
    target = target or job_folder(spark, "report_changes_since")
    return report_changes.report_changes_since(open_shop(spark, path), target, since)


def register_shop_views(spark: SparkSession, path: str) -> DataFrame:
    """Register the deduplicated tables as SQL views and count their rows."""
    return views.register_shop_views(open_shop(spark, path))


def report_pack_export(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Write the thirteen standard reports, one table each."""
    return export.export_reports(open_shop(spark, path), target or job_folder(spark, "report_pack_export"))


def clean_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distinct order lines whose stored totals pass every arithmetic check."""
    return audits.clean_lines(open_shop(spark, path).order_items)
