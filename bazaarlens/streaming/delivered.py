"""Reports kept current from streams of order headers and order lines.

Headers and lines arrive as separate file streams, in any relative order.
Streaming queries that run one after another keep a report current:

1. Lines are deduplicated in the state store (re-sent rows can land in any
   later batch) and each batch's new lines are summed per order.  These
   parts are stored, so later steps handle orders, not lines, and an order
   with very many lines is no single task's work.
2. Parts and delivered headers meet in one state row per order.  Whatever a
   batch adds to the report (an order's parts once its header is there) is
   summed per report key and stored.
3. For reports that count buyers, the buyers of new orders are deduplicated
   per report key in the state store.

The stored report is the sum of what all batches added.  Every batch costs
its own rows plus state lookups, never a pass over everything seen so far,
and the final report equals the batch report over the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model
from bazaarlens.functions import as_double, exact_ratio, month_of, percent_of, round_half_up
from bazaarlens.streaming.common import (
    ensure_folder,
    file_stream,
    read_batches,
    run_available,
    use_disk_state_store,
    write_batch,
)

MEASURES = {
    "units": lambda: F.sum("quantity"),
    "rev": lambda: F.sum("line_total").cast("decimal(38,2)"),
    "prof": lambda: F.sum("profit").cast("decimal(38,2)"),
    "rev_n": lambda: F.count("line_total"),
}
_MEASURE_FIELDS = [
    T.StructField("units", T.LongType()),
    T.StructField("rev", T.DecimalType(38, 2)),
    T.StructField("prof", T.DecimalType(38, 2)),
    T.StructField("rev_n", T.LongType()),
]
PART_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), *_MEASURE_FIELDS])
ADDED_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("orders", T.LongType()), *_MEASURE_FIELDS])
BUYER_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("customer_id", T.StringType())])
BUYER_COUNT_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("buyers", T.LongType())])


def _run(stream: DataFrame, mode: str, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all that has landed in batches, each given to ``on_batch``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    run_available(writer.trigger(availableNow=True).start())


def sum_new_lines(
    spark: SparkSession, line_landing: str, parts: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Store the sums per order of each batch's lines in ``parts``, every distinct line once."""

    def on_lines(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.groupBy("order_id").agg(*[m().alias(n) for n, m in MEASURES.items()]), parts, batch_id)

    lines = (
        file_stream(spark, line_landing, model.ORDER_ITEMS_SCHEMA, max_files_per_trigger)
        .select("item_id", "order_id", "quantity", "line_total", "profit")
        .dropDuplicates(["item_id"])
    )
    _run(lines, "append", on_lines, checkpoint)


def delivered_order_states(
    spark: SparkSession, header_landing: str, parts: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The orders that a batch touches, each with its delivered header and the parts known so far.

    ``header_at``, ``last_at`` and the ``at`` of a part name the batch by its
    time, which is one value within a batch, logged and so the same in a replay.
    """
    header = F.struct("customer_id", "order_date")
    heads = (
        file_stream(spark, header_landing, model.ORDER_HEADERS_SCHEMA, max_files_per_trigger)
        .where(F.col("status") == F.lit(model.DELIVERED))
        .select("order_id", header.alias("header"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in PART_SCHEMA[1:]])
    )
    no_header = F.lit(None).cast(heads.schema["header"].dataType)
    sums = file_stream(spark, f"{parts}/batch=*", PART_SCHEMA)
    events = heads.unionByName(sums.withColumn("header", no_header)).withColumn("at", F.current_timestamp())
    part = F.when(F.col("header").isNull(), F.struct("at", *MEASURES))
    return events.groupBy("order_id").agg(
        F.max("header").alias("header"),
        F.min(F.when(F.col("header").isNotNull(), F.col("at"))).alias("header_at"),
        F.max("at").alias("last_at"),
        F.collect_list(part).alias("parts"),
    )


def added_orders(states: DataFrame, key: Column) -> DataFrame:
    """What a batch adds to the report: one row per new part, ``orders`` being 1 on an order's first.

    An order's parts all count in the batch that brings its header, later
    ones as they come.
    """
    fresh = F.filter("parts", lambda part: (part["at"] == F.col("last_at")) | (F.col("header_at") == F.col("last_at")))
    orders = states.where(F.col("header").isNotNull()).select("header.*", "parts", fresh.alias("fresh"))
    is_new = F.size("fresh") == F.size("parts")
    rows = orders.select(key.cast("string").alias("key"), "customer_id", is_new.alias("is_new"), F.posexplode("fresh").alias("no", "part"))
    first = F.col("is_new") & (F.col("no") == 0)
    return rows.select("key", "customer_id", first.cast("long").alias("orders"), *[f"part.{m}" for m in MEASURES])


def run_incremental_report(
    spark: SparkSession,
    header_landing: str,
    line_landing: str,
    workdir: str,
    key: Column,
    shape: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    count_buyers: bool = True,
) -> DataFrame:
    """Process all landed files (resuming from ``workdir``'s checkpoints),
    rewrite the stored report and return it.

    ``shape`` makes the report from one row per report key: orders, buyers
    (if ``count_buyers``), units, rev, prof and rev_n (non-null line totals).
    """
    use_disk_state_store(spark)
    parts, added, buyers, counts, report = (f"{workdir}/{name}" for name in ("parts", "added", "buyers", "buyer_counts", "report"))
    sum_new_lines(spark, line_landing, parts, f"{workdir}/line_progress", max_files_per_trigger)

    def on_orders(states: DataFrame, batch_id: int) -> None:
        rows = added_orders(states, key).persist()
        sums = [F.sum(c).alias(c) for c in ("orders", *MEASURES)]
        write_batch(rows.groupBy("key").agg(*sums), added, batch_id)
        if count_buyers:
            new = rows.where((F.col("orders") == 1) & F.col("customer_id").isNotNull())
            write_batch(new.select("key", "customer_id").distinct(), buyers, batch_id)
        rows.unpersist()

    ensure_folder(spark, f"{parts}/batch=-1")
    _run(delivered_order_states(spark, header_landing, parts, max_files_per_trigger), "update", on_orders, f"{workdir}/order_progress")
    totals = read_batches(spark, added, ADDED_SCHEMA).groupBy("key").agg(*[F.sum(c).alias(c) for c in ADDED_SCHEMA.names[1:]])

    if count_buyers:
        ensure_folder(spark, f"{buyers}/batch=-1")
        seen = file_stream(spark, f"{buyers}/batch=*", BUYER_SCHEMA).dropDuplicates(["key", "customer_id"])
        _run(seen, "append", lambda new, batch_id: write_batch(new.groupBy("key").agg(F.count("*").alias("buyers")), counts, batch_id), f"{workdir}/buyer_progress")
        counted = read_batches(spark, counts, BUYER_COUNT_SCHEMA)
        counted = counted.groupBy(F.col("key").alias("buyer_key")).agg(F.sum("buyers").alias("buyers"))
        totals = totals.join(counted, F.col("key").eqNullSafe(F.col("buyer_key")), "left")

    shape(totals).write.mode("overwrite").parquet(report)
    return spark.read.parquet(report)


def _daily_shape(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("key").isNotNull()).select(
        F.col("key").cast("date").alias("order_date"),
        "orders",
        F.col("units").cast("bigint").alias("units"),
        as_double("rev").alias("revenue"),
    )


def _monthly_shape(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("key").alias("month"),
        "orders",
        F.coalesce("buyers", F.lit(0).cast("bigint")).alias("active_customers"),
        round_half_up("rev").alias("revenue"),
        round_half_up("prof").alias("profit"),
        exact_ratio("rev", "rev_n").alias("avg_order_value"),
    )


def _kpi_shape(totals: DataFrame) -> DataFrame:
    one = totals.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("buyers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.sum("rev").alias("rev"),
        F.sum("prof").alias("prof"),
    )
    return one.select(
        "total_orders",
        "total_customers",
        round_half_up("rev").alias("total_revenue"),
        round_half_up("prof").alias("total_profit"),
        percent_of("prof", "rev").alias("profit_margin_pct"),
        exact_ratio("rev", "total_orders").alias("avg_order_value"),
    )


def daily_revenue_stream(spark, header_landing, line_landing, workdir, max_files_per_trigger=None):
    """Delivered orders, units and revenue per order day (null days left out)."""
    return run_incremental_report(
        spark, header_landing, line_landing, workdir, F.col("order_date"), _daily_shape,
        max_files_per_trigger, count_buyers=False,
    )


def monthly_trend_stream(spark, header_landing, line_landing, workdir, max_files_per_trigger=None):
    """The monthly trend report, kept current as headers and lines land."""
    return run_incremental_report(
        spark, header_landing, line_landing, workdir, month_of("order_date"), _monthly_shape,
        max_files_per_trigger,
    )


def running_kpis_stream(spark, header_landing, line_landing, workdir, max_files_per_trigger=None):
    """The one-row headline figures, kept current as headers and lines land."""
    return run_incremental_report(
        spark, header_landing, line_landing, workdir, F.lit("all"), _kpi_shape,
        max_files_per_trigger,
    )
