"""Continuous ingest of order line files into the line table.

A first stream carries the paths of newly landed files (``binaryFile``
with only the path selected reads no file content) and checks each file's
footer against the declared schema; files that do not match go to a
rejects table, the rows of the others to a staging folder.  A second
stream deduplicates the staged lines by item_id in the state store, so a
re-sent copy landing many batches after its original is still dropped,
and appends new lines to the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model
from bazaarlens.sources.tables import SchemaMismatch, check_schema
from bazaarlens.streaming.common import (
    ensure_folder,
    file_stream,
    path_exists,
    run_available,
    use_disk_state_store,
    write_batch,
)

# The fixed schema of Spark's binaryFile source; only ``path`` is read.
FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())]
)


def _split_by_schema(spark: SparkSession, paths: list[str], schema: T.StructType):
    good, bad = [], []
    for path in paths:
        try:
            check_schema(spark.read.parquet(path), schema, path)
            good.append(path)
        except SchemaMismatch as err:
            bad.append((path, str(err)))
        except Exception as err:
            bad.append((path, f"unreadable: {type(err).__name__}"))
    return good, bad


def ingest_line_files(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run the ingest from ``landing`` into ``table`` as two streams.

    The first stream carries new file paths; each batch checks the files'
    footers, records mismatching files in ``rejects`` and appends the rows
    of matching files to a staging folder below ``checkpoint``.  The second
    stream reads the staging folder, drops every line whose item_id it has
    seen before (state kept in RocksDB, so a batch costs its own rows, not
    the table so far) and appends the rest to ``table`` through Spark's
    exactly-once file sink.  A batch replayed after a crash may stage its
    rows twice; the second stream's deduplication absorbs that.

    With ``available_now`` both streams process everything present and
    stop; a later run with the same ``checkpoint`` picks up only newer
    files.  Returns the two streaming queries.
    """
    schema = model.ORDER_ITEMS_SCHEMA
    staging = f"{checkpoint}/staged"
    use_disk_state_store(spark)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One path per landed file; a batch holds at most maxFilesPerTrigger of them.
        paths = [r.path for r in batch.select("path").distinct().collect()]
        good, bad = _split_by_schema(session, paths, schema)
        write_batch(session.createDataFrame(bad, REJECT_SCHEMA), rejects, batch_id)
        if good:
            session.read.schema(schema).parquet(*good).write.mode("append").parquet(staging)

    reader = (
        spark.readStream.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing).select(F.col("path"))
    staged = files.writeStream.foreachBatch(stage_batch).option(
        "checkpointLocation", f"{checkpoint}/validate"
    )
    staged = staged.trigger(availableNow=True) if available_now else staged
    first = staged.start()
    if available_now:
        run_available(first)

    ensure_folder(spark, staging)
    lines = file_stream(spark, staging, schema).dropDuplicates(["item_id"])
    sink = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/dedupe")
    )
    sink = sink.trigger(availableNow=True) if available_now else sink
    second = sink.start(table)
    if available_now:
        run_available(second)
    return first, second


def read_line_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested line table with its declared columns (committed files only)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], model.ORDER_ITEMS_SCHEMA)
    return spark.read.schema(model.ORDER_ITEMS_SCHEMA).parquet(table)
