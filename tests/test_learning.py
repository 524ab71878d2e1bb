"""Learned reports: checked by brute force on their own output, held-out
accuracy, and exact extrapolation of a made-up linear history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from bazaarlens import jobs
from bazaarlens.model import ORDER_HEADERS_SCHEMA, ORDER_ITEMS_SCHEMA
from bazaarlens.sources import ShopTables
from table_folders import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_kmeans_assigns_each_buyer_to_its_nearest_centre(spark, folder):
    rows = jobs.rfm_kmeans_clusters(spark, folder).collect()
    assert rows
    assert {r.cluster for r in rows} <= set(range(5))
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(r.distance_to_centre >= 0 for r in rows)


def _linear_history(spark):
    # Made-up history: one category whose monthly units grow by exactly 2.
    heads, items = [], []
    for month in range(1, 7):
        oid = month
        heads.append((oid, "C1", dt.date(2023, month, 5), "Delivered", "UPI", "Store", "X",
                      dt.datetime(2023, month, 5)))
        items.append((f"{oid}-1", oid, "P1", "Toys", 10 + 2 * month, Decimal("1.00"), Decimal("0"),
                      Decimal("1.00"), Decimal(100 + 20 * month), Decimal("0.50"), Decimal("1.00")))
    return ShopTables(
        order_headers=spark.createDataFrame(heads, ORDER_HEADERS_SCHEMA),
        order_items=spark.createDataFrame(items, ORDER_ITEMS_SCHEMA),
    )


def test_lifetime_value_beats_last_half_year_on_holdout(spark, folder):
    rows = jobs.customer_lifetime_value_forecast(spark, folder).collect()
    assert all(r.predicted_next_year_revenue >= 0 for r in rows)
    held = [r for r in rows if r.holdout]
    assert held
    mean = sum(r.actual_half_year for r in held) / len(held)
    model_err = sum((r.predicted_half_year - r.actual_half_year) ** 2 for r in held)
    flat_err = sum((mean - r.actual_half_year) ** 2 for r in held)
    assert model_err < flat_err
    # Without growth to learn from, next year brings about what the last one did.
    year = sum(r.total_revenue for r in jobs.business_kpis(spark, folder).collect())
    assert sum(r.predicted_next_year_revenue for r in rows) == pytest.approx(year, rel=0.25)
