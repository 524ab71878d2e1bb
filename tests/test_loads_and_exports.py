"""Validated loads, session views and the report export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.plans.orders import merge_order_status
from bazaarlens.sources import SchemaMismatch, open_shop, table_path
from bazaarlens.sources.export import STANDARD_REPORTS, export_reports
from bazaarlens.sources.loads import load_table, write_table
from bazaarlens.sources.views import register_shop_views
from compare import assert_same_rows
from table_folders import data_dir
from golden import golden_tables


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_load_collapses_copies_and_keeps_values(spark, folder, scratch):
    target = os.path.join(scratch, "order_headers")
    loaded = load_table(spark, table_path(folder, "order_headers"), "order_headers", target)
    raw = spark.read.parquet(table_path(folder, "order_headers"))
    assert loaded.schema.simpleString() == model.ORDER_HEADERS_SCHEMA.simpleString()
    assert loaded.count() == raw.distinct().count() == raw.select("order_id").distinct().count()
    # Rerunning gives the same table.
    again = load_table(spark, table_path(folder, "order_headers"), "order_headers", target)
    assert sorted(again.collect()) == sorted(raw.distinct().collect())


def test_load_fails_without_output_on_a_type_mismatch(spark, folder, scratch):
    bad = os.path.join(scratch, "bad_customers.parquet")
    spark.read.parquet(table_path(folder, "customers")).withColumn("age", F.col("age").cast("string")).write.parquet(bad)
    target = os.path.join(scratch, "customers")
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "customers", target)
    assert not os.path.exists(target)


def test_load_fails_on_a_missing_column(spark, folder, scratch):
    bad = os.path.join(scratch, "bad_products.parquet")
    spark.read.parquet(table_path(folder, "products")).drop("price").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "products", os.path.join(scratch, "products"))


def test_csv_load_reads_the_declared_types(spark, folder, scratch):
    src = os.path.join(scratch, "items.csv")
    raw = spark.read.parquet(table_path(folder, "order_items"))
    raw.write.option("header", True).csv(src)
    loaded = load_table(spark, src, "order_items", os.path.join(scratch, "items"), source_format="csv")
    assert loaded.schema.simpleString() == model.ORDER_ITEMS_SCHEMA.simpleString()
    assert loaded.count() == raw.distinct().count()


def test_views_are_queryable_by_name(spark):
    counts = {r.view_name: r.row_count for r in register_shop_views(golden_tables(spark, copies=True), "t_").collect()}
    assert counts == {"t_shop_customers": 4, "t_shop_products": 3, "t_shop_orders": 9, "t_shop_order_items": 8}
    assert spark.sql("SELECT count(*) FROM t_shop_orders WHERE status = 'Delivered'").first()[0] == 7


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_writes_every_report_and_replaces_earlier_output(spark, scratch, fmt):
    t = golden_tables(spark)
    first = {r.report_name: r.row_count for r in export_reports(t, scratch, fmt).collect()}
    assert set(first) == set(STANDARD_REPORTS)
    for name, rows in first.items():
        assert rows == STANDARD_REPORTS[name](t).count()
    again = {r.report_name: r.row_count for r in export_reports(t, scratch, fmt, ["status_mix"]).collect()}
    assert again == {"status_mix": 3}
    reader = spark.read.option("header", True).csv if fmt == "csv" else spark.read.parquet
    assert reader(os.path.join(scratch, "status_mix")).count() == 3


def test_status_merge_ignores_arrival_order_and_replays(spark, folder):
    t = open_shop(spark, folder)
    merged, quarantine = merge_order_status(t.order_headers, t.order_updates)
    shuffled = t.order_updates.unionByName(t.order_updates).orderBy(F.rand(11))
    again, _ = merge_order_status(t.order_headers, shuffled)
    assert sorted(merged.collect()) == sorted(again.collect())
    known = t.order_headers.select("order_id").distinct()
    assert quarantine.join(known, "order_id").count() == 0
    assert quarantine.count() == t.order_updates.distinct().join(known, "order_id", "left_anti").count()


def test_schema_check_runs_again_when_files_change(spark, folder, scratch):
    from bazaarlens.sources import read_table

    path = os.path.join(scratch, "customers.parquet")
    good = spark.read.parquet(table_path(folder, "customers"))
    good.write.parquet(path)
    assert read_table(spark, path, "customers").count() == good.count()
    assert read_table(spark, path, "customers").count() == good.count()
    good.withColumn("age", F.col("age").cast("string")).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "customers")


def test_profile_of_an_empty_table_lists_every_column(spark):
    from bazaarlens.plans.audits import profile_table

    empty = spark.createDataFrame([], model.CITY_TIERS_SCHEMA)
    rows = sorted(tuple(r) for r in profile_table(empty, "city_tiers").collect())
    assert rows == [("city_tiers", c, 0, 0, 0, 0) for c in sorted(model.CITY_TIERS_SCHEMA.names)]


def test_profile_tells_instants_apart_that_read_the_same(spark):
    from bazaarlens.plans.audits import profile_table

    # Both are half past one in New York, on the night when the clocks go back.
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.range(2).select(F.timestamp_seconds(F.lit(1699162200) + F.col("id") * 3600).alias("at"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert profile_table(times, "times").first()["distinct_count"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("name", sorted(STANDARD_REPORTS))
def test_reports_read_a_shared_order_grain_table_unchanged(spark, folder, name):
    from bazaarlens.operators.lines import LINE_MEASURES, delivered_order_grain
    from bazaarlens.sources.export import SHARED_HEADER_COLUMNS

    t = open_shop(spark, folder)
    base = delivered_order_grain(
        t.order_headers, t.order_items, SHARED_HEADER_COLUMNS, measures=tuple(LINE_MEASURES)
    ).cache()
    shared = t.with_order_grain_base(base)
    assert_same_rows(STANDARD_REPORTS[name](shared).collect(), STANDARD_REPORTS[name](t).collect())
    base.unpersist()


def test_fact_table_is_partitioned_by_order_date(spark, folder, scratch):
    from bazaarlens.plans.orders import delivered_order_lines, write_delivered_order_lines
    from bazaarlens.sources.tables import read_delivered_order_lines

    t = open_shop(spark, folder)
    target = os.path.join(scratch, "facts")
    write_delivered_order_lines(t, target)
    days = [d for d in os.listdir(target) if d.startswith("order_date=")]
    assert len(days) > 300 and "order_date=__HIVE_DEFAULT_PARTITION__" in days
    back = read_delivered_order_lines(spark, target)
    assert back.columns == delivered_order_lines(t).columns
    assert_same_rows(back.collect(), delivered_order_lines(t).collect())
    # A date filter reads only that day's folder.
    plan = back.where("order_date = DATE'2023-03-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan


def test_reports_over_csv_extracts_equal_parquet(spark, scratch):
    from bazaarlens.plans import customers, sales

    source = data_dir("sf0.001")
    for name in model.TABLES:
        write_table(spark.read.parquet(table_path(source, name)), table_path(scratch, name, "csv"), "csv")
    from_csv = open_shop(spark, scratch, fmt="csv")
    from_parquet = open_shop(spark, source)
    for report in (sales.business_kpis, sales.category_performance, customers.rfm_segments, sales.payment_mix_by_tier):
        assert_same_rows(report(from_csv).collect(), report(from_parquet).collect())


def test_export_joins_lines_to_their_orders_once(spark, scratch, monkeypatch):
    given = []
    report = STANDARD_REPORTS["discount_impact"]
    monkeypatch.setitem(STANDARD_REPORTS, "discount_impact", lambda t: given.append(t) or report(t))
    t = golden_tables(spark)
    export_reports(t, scratch, names=["discount_impact"])
    assert given[0].fact_lines is not None
    for name in ("category_performance", "top_products"):
        assert_same_rows(STANDARD_REPORTS[name](given[0]).collect(), STANDARD_REPORTS[name](t).collect())
    assert_same_rows(report(given[0]).collect(), report(t).collect())
