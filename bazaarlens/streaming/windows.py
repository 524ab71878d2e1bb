"""Hourly delivered revenue by ingestion time, with a lateness watermark.

Order headers stream in; each delivered header is joined to its order's
summed lines (a stream-static join against the line table), and revenue
is totalled per one-hour window of ``ingested_at``.  The watermark lets
Spark close a window ``lateness`` after the latest ingestion time seen;
a header arriving after its window closed is dropped, and closed windows
are appended to the output exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.config import checkpointed
from bazaarlens.operators import order_grain
from bazaarlens.streaming.common import file_stream, run_available, use_disk_state_store


def hourly_revenue_stream(
    spark: SparkSession,
    header_landing: str,
    order_items: DataFrame,
    workdir: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the windowed stream over every landed header file and return the
    closed windows: window_start, window_end, orders, revenue."""
    use_disk_state_store(spark)
    out = f"{workdir}/hourly"
    # The static side of a stream-static join is re-read by every batch:
    # total the lines per order once, in the shared checkpoint folder.
    per_order = checkpointed(order_grain(order_items, measures=["line_total"]))
    delivered = (
        file_stream(spark, header_landing, model.ORDER_HEADERS_SCHEMA, max_files_per_trigger)
        .where(F.col("status") == F.lit(model.DELIVERED))
        .withWatermark("ingested_at", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
        .select("order_id", "ingested_at")
    )
    hourly = (
        delivered.join(per_order, "order_id")
        .groupBy(F.window("ingested_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("line_total").alias("rev"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "orders",
            F.col("rev").cast("double").alias("revenue"),
        )
    )
    query = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    run_available(query)
    return spark.read.parquet(out)
