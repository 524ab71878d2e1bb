"""One alert per customer, the first time a delivered order of theirs arrives.

Customers seen so far are keyed state of the stream: each with their earliest
delivered header and the first and the last batch that brought one.  A
customer is new in a batch if those two are the same.  A batch costs its own
rows and as many look-ups, never a pass over earlier alerts, and a replayed
batch writes the same alerts again in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model
from bazaarlens.streaming.common import file_stream, read_batches, run_available, use_disk_state_store, write_batch

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_order_id", T.LongType()),
        T.StructField("first_seen_at", T.TimestampType()),
    ]
)


def new_buyer_alerts(
    spark: SparkSession,
    header_landing: str,
    workdir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed header file and return all alerts emitted so far.

    An alert names the customer's delivered header with the earliest
    ingested_at (then order_id) of its batch.  By default all files that have
    landed are one batch, so their order doesn't matter;
    ``max_files_per_trigger`` splits a backlog into batches by the age of the files.
    """
    use_disk_state_store(spark)
    alerts_path = f"{workdir}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_batch") == F.col("last_batch"))
        alerts = fresh.select("customer_id", F.col("first.order_id").alias("first_order_id"), F.col("first.ingested_at").alias("first_seen_at"))
        write_batch(alerts, alerts_path, batch_id)

    headers = file_stream(spark, header_landing, model.ORDER_HEADERS_SCHEMA, max_files_per_trigger)
    delivered = headers.where((F.col("status") == F.lit(model.DELIVERED)) & F.col("customer_id").isNotNull())
    # Within a batch the current time is one value, which is logged and so the same in a replay.
    buyers = delivered.withColumn("batch_time", F.current_timestamp()).groupBy("customer_id").agg(
        F.min(F.struct("ingested_at", "order_id")).alias("first"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("last_batch"),
    )
    query = (
        buyers.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, alerts_path, ALERT_SCHEMA)
