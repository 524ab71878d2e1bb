"""What has changed in the standard reports since they were last presented."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model
from bazaarlens.operators.lines import LINE_MEASURES, distinct_by_key, distinct_lines, line_measures
from bazaarlens.plans import sales
from bazaarlens.sources.export import SHARED_HEADER_COLUMNS, STANDARD_REPORTS, export_reports, stored
from bazaarlens.sources.tables import FACT_COLUMNS, ShopTables

TIMES = ("then", "now")

#: The columns that name a row of each standard report; the others are its figures.
REPORT_KEYS = {
    "business_kpis": [],
    "monthly_trend": ["month"],
    "status_mix": ["status"],
    "category_performance": ["category"],
    "top_products": ["product_id"],
    "discount_impact": ["discount_band"],
    "rfm_customers": ["customer_id"],
    "rfm_segments": ["segment"],
    "new_vs_returning": ["month"],
    "city_performance": ["city"],
    "channel_performance": ["channel"],
    "payment_mix_by_city": ["city", "payment_method"],
    "cohort_retention": ["cohort_month", "activity_month"],
}


def shops_then_and_now(t: ShopTables, moment: dt.datetime) -> dict[str, ShopTables]:
    """The shop with the orders that had arrived by ``moment`` and their status at that time, and as it is now.

    Customers, products and lines count in full both times.  Lines are joined to
    their orders and summed once; each shop reads those of the orders that were
    delivered at its time.
    """
    arrived = F.coalesce(F.col("ingested_at") <= F.lit(moment), F.lit(False))
    changes = distinct_by_key(t.order_updates, "update_id").where(F.col("status").isNotNull())
    change = F.struct("updated_at", "update_id", "status")
    latest = changes.groupBy("order_id").agg(F.max(F.when(arrived, change)).alias("change_then"), F.max(change).alias("change_now"))
    names = model.ORDER_HEADERS_SCHEMA.names
    heads = distinct_by_key(t.order_headers.select(*names), "order_id").join(latest, "order_id", "left")
    status = {time: F.coalesce(f"change_{time}.status", "status") for time in TIMES}
    heads = stored(heads.select(*names, arrived.alias("arrived"), *[s.alias(f"status_{time}") for time, s in status.items()]), "orders_then_and_now")
    there = {"then": F.col("arrived"), "now": F.lit(True)}
    delivered = [(there[time] & F.col(f"status_{time}").eqNullSafe(model.DELIVERED)).alias(time) for time in TIMES]
    sold = heads.select("order_id", *SHARED_HEADER_COLUMNS, *delivered).where(F.col("then") | F.col("now"))
    columns = [c for c in FACT_COLUMNS if c in t.order_items.columns and c not in ("item_id", "order_id")]
    lines = stored(distinct_lines(t.order_items, columns).drop("item_id").join(sold, "order_id"), "lines_then_and_now")
    sums = stored(lines.groupBy("order_id", *SHARED_HEADER_COLUMNS, *TIMES).agg(*line_measures(tuple(LINE_MEASURES))), "sums_then_and_now")
    shops = {}
    for time in TIMES:
        merged = heads.where(there[time]).withColumn("status", F.col(f"status_{time}")).select(*names)
        shop = ShopTables(customers=t.customers, products=t.products, order_items=t.order_items, order_headers=merged)
        shops[time] = shop.with_fact_lines(lines.where(time).drop(*TIMES)).with_order_grain_base(sums.where(time).drop(*TIMES))
    return shops


def _figures(report: DataFrame, name: str, time: str) -> DataFrame:
    """One row for each numeric figure of a report."""
    keys = REPORT_KEYS[name]
    figures = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    pairs = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in figures])
    named = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    return report.select(
        F.lit(name).alias("report_name"), *[k.alias(f"key_{i}") for i, k in enumerate(named, 1)], F.lit(time).alias("time"), F.inline(pairs)
    )


def report_changes_since(t: ShopTables, output: str, since: str | dt.datetime = "2024-01-01 00:00") -> DataFrame:
    """Every figure of the standard reports that differs from what they said at ``since``.

    The reports are made twice: from the orders that had arrived by ``since``
    (UTC unless it names a time zone) with their status at that time, and from
    all orders with their current status.  Both packs are kept, in
    ``<output>/then`` and ``<output>/now``.  Returns report_name, key_1 and
    key_2 (the row's key, null where the report has fewer; a product's id for
    top_products), figure, value_then and value_now, which are null where the
    report has no such row or value.
    """
    moment = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    found = []
    for time, shop in shops_then_and_now(t, moment).items():
        export_reports(shop, f"{output}/{time}")
        for name in STANDARD_REPORTS:
            written = shop.order_items.sparkSession.read.parquet(f"{output}/{time}/{name}")
            report = sales.best_sellers(shop) if name == "top_products" else written
            found.append(_figures(report, name, time))
    value = lambda time: F.max(F.when(F.col("time") == time, F.col("value"))).alias(f"value_{time}")
    both = reduce(DataFrame.unionAll, found).groupBy("report_name", "key_1", "key_2", "figure").agg(value("then"), value("now"))
    return both.where(~F.col("value_then").eqNullSafe(F.col("value_now")))
