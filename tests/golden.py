"""A small shop whose reports were worked out by hand.

All rows are made up for the tests.  They cover: two orders of one buyer
on the same day, delivered orders without lines, a buyer missing from the
customer table, a line whose category differs from the product's, two
products sharing a name, a loss-making line, discounts on and between the
band edges, and a spend that rounds up onto an RFM threshold.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from bazaarlens import model
from bazaarlens.sources import ShopTables

CUSTOMERS = [
    ("C1", "Alpha", 30, "F", "Store", dt.date(2022, 11, 5)),
    ("C2", "Beta", 41, "M", "Website", dt.date(2023, 1, 2)),
    ("C3", "Alpha", 25, "F", "Mobile App", dt.date(2023, 3, 1)),
    ("C4", "Beta", 55, "M", "Store", dt.date(2023, 4, 1)),
]

PRODUCTS = [
    ("P1", "Lamp", "Home", D("100"), D("60")),
    ("P2", "Lamp", "Home", D("200"), D("150")),
    ("P3", "Kite", "Toys", D("4999.50"), D("3000")),
]

_T = dt.datetime(2024, 1, 1)
HEADERS = [
    (1, "C1", dt.date(2023, 1, 10), "Delivered", "UPI", "Store", "Alpha", _T),
    (2, "C1", dt.date(2023, 1, 10), "Delivered", "COD", "Website", "Alpha", _T),
    (3, "C1", dt.date(2023, 12, 2), "Delivered", "UPI", "Website", "Beta", _T),
    (4, "C2", dt.date(2023, 1, 20), "Delivered", "UPI", "Store", "Beta", _T),
    (5, "C2", dt.date(2023, 12, 1), "Delivered", "COD", "Mobile App", "Beta", _T),
    (6, "C3", dt.date(2023, 3, 5), "Returned", "UPI", "Store", "Alpha", _T),
    (7, "C3", dt.date(2023, 3, 6), "Cancelled", "COD", "Store", "Alpha", _T),
    (8, "C9", dt.date(2023, 3, 15), "Delivered", "UPI", "Store", "Alpha", _T),
    (9, "C2", dt.date(2023, 2, 14), "Delivered", "UPI", "Store", "Beta", _T),
]


def _line(item, order, product, category, qty, unit, disc, sale, total, cost, profit):
    return (item, order, product, category, qty, D(unit), D(disc), D(sale), D(total), D(cost), D(profit))


ITEMS = [
    _line("I1", 1, "P1", "Home", 2, "100", "0", "100", "200", "60", "80"),
    _line("I2", 1, "P2", "Home", 1, "200", "10", "180", "180", "150", "30"),
    _line("I3", 2, "P1", "Home", 1, "100", "20", "80", "80", "60", "20"),
    _line("I4", 3, "P2", "Gifts", 1, "200", "30", "140", "140", "150", "-10"),
    _line("I5", 5, "P3", "Toys", 1, "4999.50", "0", "4999.50", "4999.50", "3000", "1999.50"),
    _line("I6", 6, "P1", "Home", 1, "100", "0", "100", "100", "60", "40"),
    _line("I7", 8, "P2", "Home", 1, "200", "10.5", "179", "179", "150", "29"),
    _line("I8", 99, "P1", "Home", 1, "100", "0", "100", "100", "60", "40"),
]


def golden_tables(spark, copies: bool = False) -> ShopTables:
    """The golden shop; with ``copies`` every table also holds re-sent rows."""

    def frame(rows, schema):
        if copies:
            rows = rows + rows[::2]
        return spark.createDataFrame(rows, schema)

    return ShopTables(
        customers=frame(CUSTOMERS, model.CUSTOMERS_SCHEMA),
        products=spark.createDataFrame(PRODUCTS, model.PRODUCTS_SCHEMA),
        order_headers=frame(HEADERS, model.ORDER_HEADERS_SCHEMA),
        order_items=frame(ITEMS, model.ORDER_ITEMS_SCHEMA),
    )


# Expected rows of the thirteen standard reports, in output order.
EXPECTED = {
    "business_kpis": [(5, 3, 5779.0, 2149.0, 37.2, 1156.0)],
    "monthly_trend": [
        ("2023-01", 2, 1, 460.0, 130.0, 153.0),
        ("2023-03", 1, 1, 179.0, 29.0, 179.0),
        ("2023-12", 2, 2, 5140.0, 1990.0, 2570.0),
    ],
    "status_mix": [("Delivered", 7, 77.8), ("Cancelled", 1, 11.1), ("Returned", 1, 11.1)],
    "category_performance": [
        ("Toys", 1, 1, 5000.0, 2000.0, 40.0, 0.0),
        ("Home", 3, 5, 639.0, 159.0, 24.9, 10.1),
        ("Gifts", 1, 1, 140.0, -10.0, -7.1, 30.0),
    ],
    "top_products": [
        ("Kite", "Toys", 1, 5000.0, 2000.0, 0.0),
        ("Lamp", "Home", 3, 499.0, 49.0, 16.8),
        ("Lamp", "Home", 3, 280.0, 100.0, 10.0),
    ],
    "discount_impact": [
        ("0% (No Discount)", 2, 5200.0, 40.0),
        ("11-20%", 1, 80.0, 25.0),
        ("1-10%", 1, 180.0, 16.7),
        ("20%+", 2, 319.0, 6.0),
    ],
    "rfm_customers": [
        ("C1", "Alpha", 30, "F", dt.date(2023, 12, 2), 3, 600.0, 30, 5, 3, 1, 9, "Potential Loyalists"),
        ("C2", "Beta", 41, "M", dt.date(2023, 12, 1), 1, 5000.0, 31, 4, 1, 2, 7, "Potential Loyalists"),
    ],
    "rfm_segments": [
        ("Potential Loyalists", 2, 2.0, 31.0, 2800.0, 5600.0, 96.9),
        ("Lost", 1, 1.0, 292.0, 179.0, 179.0, 3.1),
    ],
    "new_vs_returning": [
        ("2023-01", 380.0, 80.0, 1, 1),
        ("2023-03", 179.0, 0.0, 1, 0),
        ("2023-12", 0.0, 5139.5, 0, 2),
    ],
    "city_performance": [
        ("Beta", 2, 2, 5140.0, 1990.0, 2570.0),
        ("Alpha", 2, 3, 639.0, 159.0, 320.0),
    ],
    "channel_performance": [
        ("Mobile App", 1, 5000.0, 5000.0, 40.0),
        ("Store", 2, 559.0, 186.0, 24.9),
        ("Website", 2, 220.0, 110.0, 4.5),
    ],
    "payment_mix_by_city": [
        ("Alpha", "UPI", 2, 66.7),
        ("Alpha", "COD", 1, 33.3),
        ("Beta", "UPI", 3, 75.0),
        ("Beta", "COD", 1, 25.0),
    ],
    "cohort_retention": [
        ("2023-01", 2, "2023-01", 2, 100.0),
        ("2023-01", 2, "2023-02", 1, 50.0),
        ("2023-01", 2, "2023-12", 2, 100.0),
        ("2023-03", 1, "2023-03", 1, 100.0),
    ],
}
