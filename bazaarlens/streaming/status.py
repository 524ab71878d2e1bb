"""Streaming upsert of the order status change feed.

The current status of an order is the change with the greatest
(updated_at, update_id).  That maximum doesn't depend on the order of
arrival, and taking it twice changes nothing.  So each micro-batch only
appends its changes to a log, in a partition of its own that a replay
rewrites, and readers take the maximum.  A batch costs its own rows and
never touches what is stored.

When enough batches have gathered, the log is folded into a new version that
keeps what can still matter: each known order's latest change, and all
changes of unknown orders.  A version counts once it is complete, and the
batches it covers stay where they are, so a stop at any point loses nothing.
Versions before the latest, and batches up to its number, are no longer read;
whoever runs the stream may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.operators import distinct_by_key
from bazaarlens.plans.orders import merge_order_status
from bazaarlens.sources.loads import write_table
from bazaarlens.streaming.common import complete_parts, file_stream, path_exists, read_batches, run_available, write_batch

# Batches that are read one by one before they are folded into a version.
FOLD_AFTER = 64


def read_changes(spark: SparkSession, workdir: str) -> DataFrame:
    """All changes that can still matter: the latest version and the batches after it."""
    version = max(complete_parts(spark, f"{workdir}/versions", "upto"), default=None)
    later = read_batches(spark, f"{workdir}/changes", model.ORDER_UPDATES_SCHEMA, after=version)
    if version is None:
        return later
    return spark.read.schema(model.ORDER_UPDATES_SCHEMA).parquet(f"{workdir}/versions/upto={version}").unionAll(later)


def fold_changes(spark: SparkSession, order_headers: DataFrame, workdir: str, least_batches: int = FOLD_AFTER) -> None:
    """Write a new version of the log if ``least_batches`` or more have gathered since the last one."""
    folded = max(complete_parts(spark, f"{workdir}/versions", "upto"), default=-1)
    batches = [b for b in complete_parts(spark, f"{workdir}/changes", "batch") if b > folded]
    if len(batches) < max(1, least_batches):
        return
    changes = distinct_by_key(read_changes(spark, workdir), "update_id")
    known = order_headers.select("order_id").distinct()
    order = F.struct("updated_at", "update_id", "status", "ingested_at")
    latest = (
        changes.where(F.col("status").isNotNull())
        .groupBy("order_id")
        .agg(F.max(order).alias("latest"))
        .select("latest.update_id", "order_id", "latest.status", "latest.updated_at", "latest.ingested_at")
    )
    kept = latest.join(known, "order_id", "left_semi").unionByName(changes.join(known, "order_id", "left_anti"))
    write_table(kept.select(*model.ORDER_UPDATES_SCHEMA.names), f"{workdir}/versions/upto={max(batches)}")


def upsert_status_stream(
    spark: SparkSession,
    order_headers: DataFrame,
    update_landing: str,
    workdir: str,
    fold_after: int = FOLD_AFTER,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every landed change file to the log in ``workdir`` and return the
    current order table.

    Changes that name no known order are listed in ``<workdir>/quarantine``.
    They stay in the log, so they apply once their order is known.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(distinct_by_key(batch, "update_id"), f"{workdir}/changes", batch_id)

    stream = file_stream(spark, update_landing, model.ORDER_UPDATES_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    fold_changes(spark, order_headers, workdir, fold_after)
    current, unknown = merge_order_status(order_headers, read_changes(spark, workdir))
    write_table(unknown, f"{workdir}/quarantine")
    return current
