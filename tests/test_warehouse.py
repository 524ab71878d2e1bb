"""The warehouse: what it holds, how it is replaced, and that reports read its stored lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bazaarlens import jobs, model
from bazaarlens.sources import SchemaMismatch, open_shop, table_path, warehouse
from bazaarlens.sources.export import STANDARD_REPORTS
from bazaarlens.sources.tables import live_folder
from compare import assert_same_rows
from table_folders import data_dir


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    counts = jobs.warehouse_build(spark, data_dir("odd"), target=folder)
    return folder, {r.table_name: r.row_count for r in counts.collect()}


def files(folder: str) -> dict[str, int]:
    found = (os.path.join(root, name) for root, _, names in os.walk(folder) for name in names)
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_holds_the_loaded_and_derived_tables(spark, built):
    folder, counts = built
    raw = open_shop(spark, data_dir("odd"))
    orders = raw.order_headers.select("order_id").distinct()
    expected = {name: getattr(raw, name).distinct().count() for name in warehouse.LOADED_TABLES}
    expected["current_orders"] = expected["order_headers"]
    expected["unknown_order_updates"] = raw.order_updates.distinct().join(orders, "order_id", "left_anti").count()
    expected["delivered_order_lines"] = jobs.delivered_order_lines(spark, data_dir("odd")).count()
    assert counts == expected
    assert {x for x in os.listdir(folder) if x.endswith(".parquet")} == {f"{name}.parquet" for name in expected}
    assert not os.path.exists(os.path.join(folder, warehouse.STAGED))


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_standard_reports_are_the_same_from_the_warehouse(spark, built, name):
    report = getattr(jobs, name)
    assert_same_rows(report(spark, built[0]).collect(), report(spark, data_dir("odd")).collect())


def test_reports_scan_the_stored_lines_only(spark, built):
    read = {os.path.relpath(x.removeprefix("file://"), built[0]).split("/")[0] for x in jobs.top_products(spark, built[0]).inputFiles()}
    assert read == {"delivered_order_lines.parquet", "products.parquet"}


def test_replaced_by_a_rerun_and_kept_by_a_failed_one(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "warehouse")
    first = jobs.warehouse_build(spark, data_dir("sf0.001"), target=folder).collect()
    size = len(files(folder))
    assert jobs.warehouse_build(spark, data_dir("sf0.001"), target=folder).collect() == first
    assert len(files(folder)) == size
    kpis = jobs.business_kpis(spark, folder).collect()

    before = files(folder)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.orders, "write_delivered_order_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.warehouse_build(spark, data_dir("odd"), target=folder)
    assert files(folder) == before

    with monkeypatch.context() as patch:
        copied = []
        write = warehouse.write_table

        def stops_while_copying(df, target):
            if os.path.dirname(target) == folder:
                copied.append(target)
                if len(copied) == 3:
                    raise OSError("stopped")
            write(df, target)

        patch.setattr(warehouse, "write_table", stops_while_copying)
        with pytest.raises(OSError):
            jobs.warehouse_build(spark, data_dir("odd"), target=folder)
    # The new tables were complete, so readers have them, and the next build tidies up.
    assert live_folder(spark, folder) != folder
    odd = jobs.business_kpis(spark, data_dir("odd")).collect()
    assert jobs.business_kpis(spark, folder).collect() == odd != kpis
    jobs.warehouse_build(spark, data_dir("sf0.001"), target=folder)
    assert live_folder(spark, folder) == folder and jobs.business_kpis(spark, folder).collect() == kpis


@pytest.mark.parametrize("table", warehouse.LOADED_TABLES)
def test_one_bad_file_among_many_fails_the_load(spark, scratch, table):
    schema, key = model.TABLES[table]
    rows = spark.read.parquet(table_path(data_dir("sf0.001"), table)).limit(60)
    for at, column in enumerate(f for f in schema.names if f != key):
        for kind, bad in (("absent", rows.drop(column)), ("text", rows.withColumn(column, F.struct(column)))):
            source, target = os.path.join(scratch, f"{column}-{kind}"), os.path.join(scratch, "loaded")
            for part in range(3):
                (bad if part == at % 3 else rows).coalesce(1).write.mode("append").parquet(source)
            with pytest.raises(SchemaMismatch):
                jobs.loads.load_table(spark, source, table, target)
            assert not os.path.exists(target)
        if at == 2:
            break


def test_a_bad_input_leaves_the_warehouse_as_it_was(spark, built, scratch):
    for name in ("customers", "products", "order_headers", "order_items", "order_updates"):
        df = spark.read.parquet(table_path(data_dir("sf0.001"), name))
        df.write.parquet(table_path(scratch, name))
        if name == "order_updates":
            df.drop("status").write.mode("append").parquet(table_path(scratch, name))
    before = files(built[0])
    with pytest.raises(SchemaMismatch):
        jobs.warehouse_build(spark, scratch, target=built[0])
    assert files(built[0]) == before


def test_a_new_warehouse_writes_and_compares_its_rows_once(spark, scratch, monkeypatch):
    written = []
    write = warehouse.write_table
    monkeypatch.setattr(warehouse, "write_table", lambda df, target: (written.append(target), write(df, target)))
    folder = os.path.join(scratch, "warehouse")
    jobs.warehouse_build(spark, data_dir("sf0.001"), target=folder)
    assert [os.path.basename(os.path.dirname(x)) for x in written] == [warehouse.STAGED] * 2
    loaded = open_shop(spark, folder)
    facts = warehouse.orders.delivered_order_lines(loaded, repeated=False)
    assert "Aggregate" not in facts._jdf.queryExecution().optimizedPlan().toString()


def test_a_new_warehouse_that_fails_while_moving_leaves_nothing(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "warehouse")
    monkeypatch.setattr(warehouse, "_make_current", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.warehouse_build(spark, data_dir("sf0.001"), target=folder)
    assert not files(folder)
