"""Streaming jobs on small made-up landing files: schema rejection,
cross-batch deduplication, late changes and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.streaming import alerts, ingest, status


def _line(i, order):
    return (f"{order}-{i}", order, "P1", "Home", 1, D("10.00"), D("0.00"), D("10.00"), D("10.00"), D("6.00"), D("4.00"))


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_rejects_bad_files_and_drops_repeats_across_batches(spark, scratch):
    landing, table, rejects, ckpt = (os.path.join(scratch, n) for n in ("in", "lines", "rejects", "ckpt"))
    schema = model.ORDER_ITEMS_SCHEMA
    _land(spark, [_line(1, 1), _line(2, 1)], schema, landing)
    # A made-up file whose quantity column has the wrong type.
    bad = spark.createDataFrame([_line(9, 9)], schema).withColumn("quantity", F.col("quantity").cast("string"))
    bad.coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_line_files(spark, landing, table, rejects, ckpt, max_files_per_trigger=1)
    # Restart with a file re-sending an earlier line plus a new one.
    _land(spark, [_line(2, 1), _line(1, 2)], schema, landing)
    ingest.ingest_line_files(spark, landing, table, rejects, ckpt, max_files_per_trigger=1)
    rows = sorted(r.item_id for r in ingest.read_line_table(spark, table).collect())
    assert rows == ["1-1", "1-2", "2-1"]
    rejected = spark.read.parquet(rejects).collect()
    assert len(rejected) == 1 and "quantity" in rejected[0].reason
    # Running again with nothing new changes nothing.
    ingest.ingest_line_files(spark, landing, table, rejects, ckpt, max_files_per_trigger=1)
    assert ingest.read_line_table(spark, table).count() == 3


def _change(uid, order, status_text, day, arrived):
    return (uid, order, status_text, dt.datetime(2023, 1, day), dt.datetime(2023, 2, arrived))


def test_status_upsert_keeps_the_latest_change_whatever_arrives_last(spark, scratch):
    t0 = dt.datetime(2023, 1, 1)
    heads = spark.createDataFrame(
        [(1, "C1", dt.date(2023, 1, 1), "Pending", "UPI", "Store", "X", t0),
         (2, "C2", dt.date(2023, 1, 1), "Pending", "UPI", "Store", "X", t0)],
        model.ORDER_HEADERS_SCHEMA,
    )
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    schema = model.ORDER_UPDATES_SCHEMA
    _land(spark, [_change(10, 1, "Shipped", 3, 1), _change(11, 1, "Delivered", 5, 2)], schema, landing)
    status.upsert_status_stream(spark, heads, landing, work, fold_after=2, max_files_per_trigger=1)
    # A change that arrives late but happened earlier, a tie decided by update_id,
    # a repeat of an applied change, and a change for an unknown order.
    _land(
        spark,
        [_change(9, 1, "Returned", 4, 3), _change(20, 2, "Shipped", 6, 3), _change(21, 2, "Cancelled", 6, 3),
         _change(11, 1, "Delivered", 5, 2), _change(30, 77, "Shipped", 6, 3)],
        schema,
        landing,
    )
    current = status.upsert_status_stream(spark, heads, landing, work, fold_after=2, max_files_per_trigger=1)
    got = {r.order_id: (r.status, r.status_updated_at) for r in current.collect()}
    assert got == {1: ("Delivered", dt.datetime(2023, 1, 5)), 2: ("Cancelled", dt.datetime(2023, 1, 6))}
    quarantined = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [r.order_id for r in quarantined] == [77]


def test_a_status_version_left_unfinished_is_not_read(spark, scratch):
    t0 = dt.datetime(2023, 1, 1)
    heads = spark.createDataFrame([(1, "C1", None, "Pending", None, None, None, t0)], model.ORDER_HEADERS_SCHEMA)
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    _land(spark, [_change(1, 1, "Shipped", 3, 1), _change(2, 5, "Shipped", 3, 1)], model.ORDER_UPDATES_SCHEMA, landing)
    status.upsert_status_stream(spark, heads, landing, work, fold_after=1)
    assert os.path.exists(f"{work}/versions/upto=0/_SUCCESS")
    # What a stop in the middle of the next version would leave behind.
    os.makedirs(f"{work}/versions/upto=7")
    _land(spark, [_change(3, 1, "Delivered", 4, 1)], model.ORDER_UPDATES_SCHEMA, landing)
    later = spark.createDataFrame([(5, "C2", None, "Pending", None, None, None, t0)], model.ORDER_HEADERS_SCHEMA).unionAll(heads)
    current = status.upsert_status_stream(spark, later, landing, work, fold_after=9)
    assert {r.order_id: r.status for r in current.collect()} == {1: "Delivered", 5: "Shipped"}


def test_buyer_alerts_fire_once_per_customer(spark, scratch):
    landing, work = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    schema = model.ORDER_HEADERS_SCHEMA

    def head(order, customer, state, hour):
        return (order, customer, dt.date(2023, 1, 1), state, "UPI", "Store", "X", dt.datetime(2023, 1, 1, hour))

    _land(spark, [head(1, "A", "Pending", 1), head(2, "A", "Delivered", 2), head(3, "B", "Delivered", 2)], schema, landing)
    _land(spark, [head(7, "B", "Delivered", 1), head(8, "B", "Delivered", 1)], schema, landing)
    alerts.new_buyer_alerts(spark, landing, work)
    _land(spark, [head(4, "A", "Delivered", 3), head(5, None, "Delivered", 3), head(6, "C", " Delivered", 3)], schema, landing)
    got = alerts.new_buyer_alerts(spark, landing, work, max_files_per_trigger=1).collect()
    assert sorted((r.customer_id, r.first_order_id) for r in got) == [("A", 2), ("B", 7)]


def test_incremental_report_before_any_file_lands(spark, scratch):
    from bazaarlens.streaming import delivered

    heads, lines, work = (os.path.join(scratch, n) for n in ("heads", "lines", "job"))
    os.makedirs(heads)
    os.makedirs(lines)
    rows = delivered.running_kpis_stream(spark, heads, lines, work).collect()
    assert [tuple(r) for r in rows] == [(0, 0, None, None, None, None)]
    head = (1, "C1", dt.date(2023, 1, 5), "Delivered", "UPI", "Store", "X", dt.datetime(2023, 1, 5))
    _land(spark, [head], model.ORDER_HEADERS_SCHEMA, heads)
    _land(spark, [_line(1, 1), _line(2, 1)], model.ORDER_ITEMS_SCHEMA, lines)
    rows = delivered.running_kpis_stream(spark, heads, lines, work).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 20.0, 8.0, 40.0, 20.0)]


def _head(order, customer, day, status_text="Delivered"):
    return (order, customer, dt.date(2023, 1, day), status_text, "UPI", "Store", "X", dt.datetime(2023, 1, day))


def test_incremental_report_keeps_one_state_row_per_line_order_and_buyer(spark, scratch, monkeypatch):
    from bazaarlens.streaming import delivered

    heads, lines, work = (os.path.join(scratch, n) for n in ("heads", "lines", "job"))
    ended = []
    monkeypatch.setattr(delivered, "run_available", lambda query: (query.awaitTermination(), ended.append(query.lastProgress)))
    _land(spark, [_head(n, f"C{n % 3}", 5) for n in range(20)], model.ORDER_HEADERS_SCHEMA, heads)
    _land(spark, [_line(i, n) for n in range(20) for i in range(4)], model.ORDER_ITEMS_SCHEMA, lines)
    rows = delivered.running_kpis_stream(spark, heads, lines, work).collect()
    assert [tuple(r)[:3] for r in rows] == [(20, 3, 800.0)]
    kept = sum(state["numRowsTotal"] for progress in ended for state in progress["stateOperators"])
    assert kept <= 80 + 20 + 3


def test_incremental_report_counts_parts_of_an_order_once_over_batches_and_restarts(spark, scratch):
    from bazaarlens.streaming import delivered

    heads, lines, work = (os.path.join(scratch, n) for n in ("heads", "lines", "job"))
    run = lambda: [tuple(r) for r in delivered.daily_revenue_stream(spark, heads, lines, work, max_files_per_trigger=1).collect()]
    day = dt.date(2023, 1, 5)
    # Two files with lines of order 1, one of them re-sent, and lines of order 2 before its header.
    _land(spark, [_head(1, "A", 5), _head(3, "A", 5), _head(4, "B", 5, " Delivered")], model.ORDER_HEADERS_SCHEMA, heads)
    _land(spark, [_line(1, 1), _line(2, 1), _line(1, 2), _line(1, 4)], model.ORDER_ITEMS_SCHEMA, lines)
    _land(spark, [_line(2, 1), _line(3, 1), _line(2, 2)], model.ORDER_ITEMS_SCHEMA, lines)
    assert run() == [(day, 1, 3, 30.0)]
    # The header of order 1 again, that of order 2, and one more line of each.
    _land(spark, [_head(1, "A", 5), _head(2, None, 5)], model.ORDER_HEADERS_SCHEMA, heads)
    _land(spark, [_line(4, 1), _line(3, 2), _line(1, 1)], model.ORDER_ITEMS_SCHEMA, lines)
    assert run() == [(day, 2, 7, 70.0)]
    assert run() == [(day, 2, 7, 70.0)]
