"""Run the standard report pack and write one table per report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bazaarlens.config import checkpointed, job_folder
from bazaarlens.operators.lines import LINE_MEASURES, shop_order_grain
from bazaarlens.plans import customers, orders, sales
from bazaarlens.sources.loads import write_table
from bazaarlens.sources.tables import ShopTables

# The thirteen standard reports, in the order they are run.
STANDARD_REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "business_kpis": sales.business_kpis,
    "monthly_trend": sales.monthly_trend,
    "status_mix": sales.status_mix,
    "category_performance": sales.category_performance,
    "top_products": sales.top_products,
    "discount_impact": sales.discount_impact,
    "rfm_customers": customers.rfm_customers,
    "rfm_segments": customers.rfm_segments,
    "new_vs_returning": customers.new_vs_returning,
    "city_performance": sales.city_performance,
    "channel_performance": sales.channel_performance,
    "payment_mix_by_city": sales.payment_mix_by_city,
    "cohort_retention": customers.cohort_retention,
}

# Header columns the order-grain reports of the pack group or count by.
SHARED_HEADER_COLUMNS = ("customer_id", "order_date", "city", "channel", "payment_method")

# Reports of the pack that read per-order totals (the shared table).
ORDER_GRAIN_REPORTS = frozenset(
    {
        "business_kpis",
        "monthly_trend",
        "rfm_customers",
        "rfm_segments",
        "new_vs_returning",
        "city_performance",
        "channel_performance",
    }
)

# Reports of the pack that total single lines of delivered orders.
LINE_REPORTS = frozenset({"category_performance", "top_products", "discount_impact"})

EXPORT_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint folder and read from there."""
    folder = job_folder(df.sparkSession, name)
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def export_reports(
    t: ShopTables, output: str, fmt: str = "parquet", names: Sequence[str] | None = None
) -> DataFrame:
    """Write each report to ``<output>/<report>`` (replacing earlier output of
    that report) as Parquet or CSV with a header, and return the rows
    written per report.

    Row counts are read back from the written files, so they are what a
    reader of the output sees.  Three of the reports total the lines of
    delivered orders and seven their sums per order.  Both tables are built
    once, in the shared checkpoint folder, so re-sent lines are dropped and
    joined to their orders once, not in every report.  Tables that ``t``
    already brings along are used as they are.
    """
    chosen = list(names) if names is not None else list(STANDARD_REPORTS)
    unknown = [n for n in chosen if n not in STANDARD_REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    spark = None
    written = []
    shared = t
    if t.fact_lines is None and LINE_REPORTS.intersection(chosen):
        shared = t.with_fact_lines(stored(orders.delivered_order_lines(t).drop("item_id"), "report_pack_lines"))
    if t.order_grain_base is None and ORDER_GRAIN_REPORTS.intersection(chosen):
        base = shop_order_grain(shared, SHARED_HEADER_COLUMNS, measures=tuple(LINE_MEASURES))
        shared = shared.with_order_grain_base(checkpointed(base))
    for name in chosen:
        df = STANDARD_REPORTS[name](shared)
        spark = df.sparkSession
        target = f"{output.rstrip('/')}/{name}"
        write_table(df, target, fmt)
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        rows = (reader.csv(target) if fmt == "csv" else reader.parquet(target)).count()
        written.append((name, rows))
    if spark is None:
        raise ValueError("no reports chosen")
    return spark.createDataFrame(written, EXPORT_SCHEMA)
