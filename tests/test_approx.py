"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

import pytest

from bazaarlens import jobs
from compare import duckdb_rows
from table_folders import data_dir

DATASETS = ["sf0.01", "odd"]

EXACT_BUYERS = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS buyers
FROM (SELECT DISTINCT * FROM order_headers) h
WHERE status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1
"""

ORDER_VALUES = """
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND order_date IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items)
SELECT strftime(h.order_date, '%Y-%m') AS month, sum(i.line_total)::DOUBLE AS v
FROM h JOIN i ON h.order_id = i.order_id
GROUP BY h.order_id, 1
HAVING sum(i.line_total) IS NOT NULL
"""

BUYER_MEASURES = """
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered' AND customer_id IS NOT NULL),
     i AS (SELECT DISTINCT * FROM order_items),
     l AS (SELECT * FROM i JOIN h USING (order_id))
SELECT customer_id, -(DATE '2024-01-01' - max(order_date)) AS r, count(DISTINCT order_id) AS f,
       sum(line_total)::DOUBLE AS m
FROM l GROUP BY customer_id
"""

UNITS = """
WITH h AS (SELECT DISTINCT * FROM order_headers WHERE status = 'Delivered'),
     i AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND quantity IS NOT NULL)
SELECT i.product_id, sum(i.quantity) AS units FROM i JOIN h ON i.order_id = h.order_id GROUP BY 1
"""


def _folder(dataset):
    folder = data_dir(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    return folder


@pytest.mark.parametrize("dataset", DATASETS)
def test_monthly_buyers_within_five_percent(spark, dataset):
    folder = _folder(dataset)
    got = {r.month: r.approx_buyers for r in jobs.approx_monthly_buyers(spark, folder).collect()}
    _, exact = duckdb_rows(folder, EXACT_BUYERS)
    assert set(got) == {m for m, _ in exact}
    for month, buyers in exact:
        assert abs(got[month] - buyers) <= 0.05 * buyers


def _nearest_rank(values, p):
    values = sorted(values)
    rank = max(1, math.ceil(p * len(values)))
    return values[rank - 1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_order_value_percentiles_within_one_percent(spark, dataset):
    folder = _folder(dataset)
    _, rows = duckdb_rows(folder, ORDER_VALUES)
    by_month = {}
    for month, v in rows:
        by_month.setdefault(month, []).append(v)
    got = jobs.approx_order_value_percentiles(spark, folder).collect()
    assert {r.month for r in got} == set(by_month)
    for r in got:
        values = by_month[r.month]
        assert r.orders == len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = _nearest_rank(values, p)
            assert abs(est - exact) <= 0.01 * abs(exact) + 1e-9, (r.month, p, est, exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_quintile_scores_close_to_exact(spark, dataset):
    folder = _folder(dataset)
    _, rows = duckdb_rows(folder, BUYER_MEASURES)
    n = len(rows)
    got = {r.customer_id: r for r in jobs.approx_quintile_rfm(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for idx, name in ((1, "r_score"), (2, "f_score"), (3, "m_score")):
        values = [r[idx] for r in rows]
        ordered = sorted(v for v in values if v is not None)
        for row in rows:
            x = row[idx]
            better = len(ordered) if x is None else sum(1 for v in ordered if v > x)
            exact = 5 - (5 * better) // n
            score = getattr(got[row[0]], name)
            if score != exact:
                assert abs(score - exact) <= 1
                # Only buyers whose rank lies within 1% of n of a boundary may differ.
                assert min(abs(better - k * n / 5) for k in range(1, 5)) <= 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters(spark, dataset):
    folder = _folder(dataset)
    _, rows = duckdb_rows(folder, UNITS)
    total = sum(u for _, u in rows)
    got = {r.product_id: r.est_units for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, units in rows:
        if units >= 0.01 * total:
            assert pid in got
        if units < 0.009 * total:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - units) <= 0.001 * total
