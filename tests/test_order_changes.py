"""Status history, restated revenue, change drivers and label spellings on small shops worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

from bazaarlens import model
from bazaarlens.plans import customers, orders, sales
from bazaarlens.sources import ShopTables, open_shop
from bazaarlens.sources.labels import label_spellings, standardise_labels, with_standard_labels
from bazaarlens.sources.report_changes import report_changes_since, shops_then_and_now
from bazaarlens.sources.export import export_reports
from compare import assert_same_rows


def at(month: int, day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2023, month, day, hour)


def header(order, date, status, arrived, city="Alpha"):
    return (order, "C1", date, status, "UPI", "Store", city, arrived)


def line(order, total, product="P1", category="Home", quantity=1, price=None):
    return (f"{order}-{product}-{total}-{quantity}", order, product, category, quantity, D(price or total), D(0), D(total), D(total), None, None)


def shop(spark, headers=(), items=(), updates=(), **others) -> ShopTables:
    """The tables, each with every other row sent twice."""
    rows = {"order_headers": headers, "order_items": items, "order_updates": updates, **others}
    return ShopTables(**{name: spark.createDataFrame([*r, *r[::2]], model.TABLES[name][0]) for name, r in rows.items()})


def test_status_history(spark):
    headers = [header(1, None, "Pending", at(1, 1)), header(2, None, None, at(1, 1)), header(3, None, "Shipped", at(1, 1))]
    updates = [
        (10, 1, "Shipped", at(1, 5), at(2, 1)),
        (11, 1, "Pending", at(1, 3), at(1, 4)),  # no change
        (12, 1, "Delivered", at(1, 7), at(1, 8)),
        (13, 1, "delivered", at(1, 7), at(1, 7)),  # same instant, the greater update_id wins
        (14, 1, None, at(1, 8), at(1, 8)),
        (15, 1, "Delivered", at(1, 9), at(1, 9)),
        (16, 2, "Pending", at(1, 2), at(1, 2)),
        (17, 99, "Pending", at(1, 2), at(1, 2)),
    ]
    t = shop(spark, headers, updates=updates)
    found = orders.order_status_history(t).collect()
    assert_same_rows(
        found,
        [
            (1, 1, "Pending", None, at(1, 5), False),
            (1, 2, "Shipped", at(1, 5), at(1, 7), False),
            (1, 3, "delivered", at(1, 7), at(1, 9), False),
            (1, 4, "Delivered", at(1, 9), None, True),
            (2, 1, None, None, at(1, 2), False),
            (2, 2, "Pending", at(1, 2), None, True),
            (3, 1, "Shipped", None, None, True),
        ],
    )
    current = {r.order_id: r.status for r in orders.order_status_merge(t).collect()}
    assert {r.order_id: r.status for r in found if r.is_current} == current


def test_status_history_of_one_order_with_most_changes(spark):
    start = dt.datetime(2023, 1, 1)
    updates = [(i, 1, "ABAC"[i % 4], start + dt.timedelta(minutes=i), start) for i in range(3000)]
    found = orders.order_status_history(shop(spark, [header(1, None, "A", start)], updates=updates)).orderBy("status_no").collect()
    assert [r.status_no for r in found] == list(range(1, 3001))
    assert all(a.valid_to == b.valid_from and a.status != b.status for a, b in zip(found, found[1:]))


def test_restated_revenue(spark):
    january = dt.date(2023, 1, 10)
    # January closes with the second of February.
    headers = [
        header(1, january, "Delivered", at(1, 11)),
        header(2, january, "Delivered", at(2, 3, 0)),
        header(3, january, "Shipped", at(2, 2, 23)),
        header(4, january, "Delivered", at(1, 11)),
        header(5, january, "Shipped", at(1, 11)),
        header(6, dt.date(2023, 2, 1), "Pending", at(2, 1)),
        header(7, None, "Delivered", at(2, 1)),
        header(8, dt.date(2023, 3, 1), "Delivered", at(5, 1)),
    ]
    updates = [
        (1, 3, "Delivered", at(1, 20), at(2, 3, 0)),  # arrives after the close
        (2, 4, "Returned", at(2, 10), at(2, 11)),
        (3, 5, "Delivered", at(1, 15), at(1, 16)),
        (4, 5, "Shipped", at(1, 12), at(2, 20)),  # late, but older than the one before
        (5, 8, "Returned", at(5, 2), at(5, 2)),
    ]
    items = [line(1, "1"), line(1, "0.10"), line(2, "20"), line(3, "300"), line(4, "4000"), line(5, "50000"), line(6, "7"), line(7, "7"), line(8, "7")]
    found = orders.revenue_restatement(shop(spark, headers, items, updates)).collect()
    assert_same_rows(found, [("2023-01", 54001.1, 20.0, 300.0, 4000.0, 50321.1)])


def test_change_drivers(spark):
    base, new = dt.date(2023, 7, 1), dt.date(2023, 12, 31)
    headers = [header(1, base, "Delivered", at(7, 1)), header(2, new, "Delivered", at(12, 31)), header(3, new, "Returned", at(12, 31))]
    items = [
        line(1, "180", quantity=2, price="100"),  # 2 units at 100, sold for 90 each
        line(2, "330", quantity=3, price="120"),  # 3 units at 120, sold for 110 each
        line(1, "50", product="P2"),
        line(2, "70", product="P3"),
        line(2, "5", category=None),
        line(3, "999"),
        line(2, "999", quantity=0, product="P1"),
    ]
    found = sales.revenue_change_drivers(shop(spark, headers, items)).collect()
    assert_same_rows(found, [(None, 0.0, 5.0, 0.0, 0.0, 0.0, 5.0), ("Home", 230.0, 400.0, 90.0, 60.0, 0.0, 20.0)])
    other = sales.revenue_change_drivers(shop(spark, headers, items), new_from="2023-10-01", new_to="2023-12-30").collect()
    assert_same_rows(other, [("Home", 230.0, 0.0, 0.0, 0.0, 0.0, -230.0)])


def test_label_spellings(spark, scratch):
    cities = ["ALPHA", "ALPHA", "Alpha ", "beta", "Beta", "\tBeta\n", "beta", None, " "]
    t = shop(
        spark,
        [header(i, None, "Delivered" if i % 2 else "delivered ", at(1, 1), city) for i, city in enumerate(cities)],
        [line(1, "5")],
        [(1, 1, "DELIVERED", at(1, 1), at(1, 1))],
        customers=[("C1", "beta", 30, "F", "Store", None)],
        products=[("P1", "Lamp", "home", D(1), None)],
        city_tiers=[("Alpha", "S", "Tier 1")],
    )
    found = {(r.kind, r.spelling): (r.standard, r.row_count) for r in label_spellings(t).collect()}
    assert found == {
        ("city", "ALPHA"): ("Alpha", 2),  # less frequent, but listed with the tiers
        ("city", "Alpha "): ("Alpha", 1),
        ("city", "beta"): ("beta", 3),
        ("city", "Beta"): ("beta", 1),
        ("city", "\tBeta\n"): ("beta", 1),
        ("city", " "): ("", 1),
        ("category", "Home"): ("Home", 1),  # a tie
        ("category", "home"): ("Home", 1),
        ("status", "Delivered"): ("delivered", 4),
        ("status", "delivered "): ("delivered", 5),
        ("status", "DELIVERED"): ("delivered", 1),
        ("channel", "Store"): ("Store", 10),
        ("payment_method", "UPI"): ("UPI", 9),
    }
    standardise_labels(t, scratch)
    written = open_shop(spark, scratch)
    assert written.order_headers.count() == t.order_headers.count()
    again = ShopTables(**{n: getattr(written, n) for n in model.TABLES if n != "city_tiers"}, city_tiers=t.city_tiers)
    spellings = label_spellings(again)
    assert spellings.where("spelling != standard").isEmpty()
    for name, df in with_standard_labels(again, spellings).items():
        assert_same_rows(df.collect(), getattr(written, name).collect())


def test_city_gap_adds_up(spark):
    headers = [
        header(1, dt.date(2023, 1, 1), "Delivered", at(1, 1), city=" ALPHA\t"),
        header(2, dt.date(2023, 1, 2), "Delivered", at(1, 2), city="Beta"),
        header(3, dt.date(2023, 1, 2), "Delivered", at(1, 2), city="Elsewhere"),
        header(4, dt.date(2023, 1, 2), "Pending", at(1, 2), city="Beta"),
    ]
    items = [line(1, "30", quantity=3), line(2, "50", quantity=2), line(2, "10", category=None), line(3, "70"), line(4, "70")]
    tiers = [("Alpha", "X", "T1"), ("Beta", "Y", "T2"), ("Gamma", "Z", "T3")]
    found = sales.city_gap_drivers(shop(spark, headers, items, city_tiers=tiers)).collect()
    # Revenue 30, 60 and 0: 30 on average; 45 per buyer and order, 15 per unit, Home at 16 per unit.
    assert_same_rows(
        found,
        [
            ("Alpha", 30.0, 0.0, 15.0, 0.0, 0.0, 3.0, -18.0),
            ("Beta", 60.0, 30.0, 15.0, 0.0, 0.0, -3.0, 18.0),
            ("Gamma", 0.0, -30.0, -30.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    assert all(abs(r["gap"] - sum(r[f"{c}_effect"] for c in ("buyers", "frequency", "basket", "mix", "price"))) < 0.05 for r in found)


def test_discount_response_finds_the_planted_slope(spark):
    """Units of P1 grow by a tenth of its discount's change, those of the others stay."""
    headers = [header(m, dt.date(2023, m, 1), "Delivered", at(m, 1)) for m in (1, 2)]
    row = lambda order, product, category, units, discount: (
        f"{order}{product}", order, product, category, units, D(10), D(discount), None, D(10 * units), None, D(4 * units)
    )
    items = [row(1, "P1", "Home", 100, 0), row(1, "P2", "Home", 100, 5), row(2, "P1", "Home", 300, 10), row(2, "P2", "Home", 100, 5)]
    items += [row(1, "P3", "Toys", 5, 5), row(2, "P3", "Toys", 7, 5)]
    home, toys = sales.discount_response(shop(spark, headers, items)).collect()
    assert home["product_months"] == 4 and math.isclose(home["units_gain_pct"], 100 * math.log(0.75 / 0.5) / 10)
    assert math.isclose(home["needed_gain_pct"], 10 / (4 - 0.1)) and home["pays_off"]
    assert toys["units_gain_pct"] is None and toys["pays_off"] is None


def test_snapshots_never_look_ahead(spark):
    days = [dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 5, 1), dt.date(2023, 6, 30)]
    headers = [header(i, day, "Delivered", at(7, 1)) for i, day in enumerate(days)]
    items = [line(0, "5"), line(0, "6", category="Toys"), line(1, "7"), line(3, "9", category=None)]
    found = customers.customer_month_snapshots(shop(spark, headers, items), "2023-01", "2023-06").collect()
    end = lambda month, day: dt.date(2023, month, day)
    assert_same_rows(
        found,
        [
            ("C1", end(1, 31), 1, 11.0, 2, 0, 1, 11.0, 2, 7.0),
            ("C1", end(2, 28), 2, 18.0, 2, 27, 2, 18.0, 1, 0.0),
            ("C1", end(3, 31), 2, 18.0, 2, 58, 2, 18.0, 1, 0.0),
            ("C1", end(4, 30), 2, 18.0, 2, 88, 2, 18.0, None, None),
            ("C1", end(5, 31), 3, 18.0, 2, 30, 1, 0.0, None, None),
            ("C1", end(6, 30), 4, 27.0, 2, 0, 2, 9.0, None, None),
        ],
    )


def test_report_changes_since(spark, scratch):
    day = dt.date(2023, 3, 1)
    headers = [header(1, day, "Delivered", at(3, 1)), header(2, day, "Pending", at(3, 1)), header(3, day, "Delivered", at(6, 1))]
    items = [line(1, "100"), line(2, "40"), line(3, "7")]
    updates = [(1, 2, "Delivered", at(3, 5), at(5, 1)), (2, 1, "Delivered", at(3, 2), at(3, 2))]
    others = {"customers": [("C1", "Alpha", 30, "F", "Store", dt.date(2022, 1, 1))], "products": []}
    t = shop(spark, headers, items, updates, **others)
    found = {(r["report_name"], r["key_1"], r["key_2"], r["figure"]): tuple(r)[4:] for r in report_changes_since(t, scratch, "2023-04-01").collect()}
    assert found["business_kpis", None, None, "total_orders"] == (1, 3)
    assert found["business_kpis", None, None, "total_revenue"] == (100, 147)
    assert ("business_kpis", None, None, "total_customers") not in found
    assert found["status_mix", "Pending", None, "order_count"] == (1, None)
    assert found["payment_mix_by_city", "Alpha", "UPI", "orders"] == (1, 3)
    assert spark.read.parquet(f"{scratch}/then/business_kpis").first()["total_orders"] == 1
    assert report_changes_since(t, scratch, "2023-07-01").count() == 0


def test_reports_of_both_times_read_the_same_stored_lines(spark, scratch):
    headers = [header(1, None, "Delivered", at(3, 1)), header(2, None, "Delivered", at(6, 1))]
    t = shop(spark, headers, [line(1, "100"), line(2, "40")], customers=[], products=[])
    shops = shops_then_and_now(t, at(4, 1))
    assert [shops[time].fact_lines.count() for time in ("then", "now")] == [1, 2]
    assert set(shops["then"].fact_lines.inputFiles()) == set(shops["now"].fact_lines.inputFiles())
    assert export_reports(t, scratch, names=["business_kpis", "discount_impact"]).count() == 2


def test_standard_labels_shuffle_no_table_by_a_frequent_label(spark, scratch):
    t = shop(
        spark,
        [header(1, None, "Delivered", at(1, 1))],
        [line(1, "5"), line(1, "6", category="home"), line(1, "7")],
        [(1, 1, "Delivered", at(1, 1), at(1, 1))],
        customers=[("C1", "Alpha", 30, "F", "Store", None)],
        products=[("P1", "Lamp", "Home", D(1), None)],
        city_tiers=[("Alpha", "S", "Tier 1")],
    )
    lines = with_standard_labels(t, standardise_labels(t, scratch))["order_items"]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r.category for r in lines.collect()} == {"Home"}
