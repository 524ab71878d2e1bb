"""Reports stay exact on tables where one customer, one product and one
order each hold about a third of all rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from bazaarlens import jobs, model
from bazaarlens.plans import report_sql, reports_with_sql
from compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    # All rows below are made up for the test.
    rng = random.Random(7)
    folder = str(tmp_path_factory.mktemp("skewed"))
    customers = [(f"C{i:04d}", rng.choice(["Arunpur", "Belvani", None]), rng.randint(15, 80),
                  rng.choice(["M", "F"]), "Store", dt.date(2022, 1, 1) + dt.timedelta(days=i % 700))
                 for i in range(300)]
    products = [(f"P{i:04d}", f"Item {i % 40}", rng.choice(["Toys", "Home", None]), D("100.00"), D("60.00"))
                for i in range(100)]
    headers, items = [], []
    for oid in range(1, 3001):
        customer = "C0000" if oid % 3 == 0 else f"C{rng.randint(1, 299):04d}"
        status = rng.choice(["Delivered"] * 6 + ["Returned", "Cancelled", " delivered"])
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 364))
        headers.append((oid, customer, day, status, rng.choice(["UPI", "COD"]),
                        rng.choice(["Store", "Website"]), rng.choice(["Arunpur", "Belvani"]),
                        dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 400))))
    for n in range(9000):
        # One order takes a third of the lines; one product is on a third of them.
        oid = 42 if n % 3 == 0 else rng.randint(1, 3000)
        product = "P0000" if n % 3 == 1 else f"P{rng.randint(1, 99):04d}"
        qty = rng.randint(1, 3)
        disc = D(rng.choice(["0", "5", "10.5", "20"]))
        sale = (D("100.00") * (100 - disc) / 100).quantize(D("0.01"))
        total = sale * qty
        items.append((f"{oid}-{n}", oid, product, rng.choice(["Toys", "Home"]), qty, D("100.00"), disc,
                      sale, total, D("60.00"), total - D("60.00") * qty))
    updates = [(i, rng.randint(1, 3000), rng.choice(["Shipped", "Delivered"]), dt.datetime(2023, 6, 1),
                dt.datetime(2023, 6, 2)) for i in range(500)]
    tiers = [("Arunpur", "S1", "Tier 1"), ("Belvani", "S2", "Tier 2")]
    tables = {
        "customers": (customers, model.CUSTOMERS_SCHEMA),
        "products": (products, model.PRODUCTS_SCHEMA),
        "order_headers": (headers, model.ORDER_HEADERS_SCHEMA),
        "order_items": (items, model.ORDER_ITEMS_SCHEMA),
        "order_updates": (updates, model.ORDER_UPDATES_SCHEMA),
        "city_tiers": (tiers, model.CITY_TIERS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_exact_on_skewed_tables(spark, skewed, name):
    df = getattr(jobs, name)(spark, skewed)
    cols, expected = duckdb_rows(skewed, report_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
