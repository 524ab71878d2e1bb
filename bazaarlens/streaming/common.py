"""Pieces shared by the streaming jobs.

Every job records its progress in a Structured Streaming checkpoint and
writes each micro-batch's output into its own ``batch=<id>`` partition,
replacing that partition if it already exists.  A batch that is replayed
after a crash (same id, same input) therefore rewrites exactly what it
wrote before: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of the JVM heap,
    so state for hundreds of millions of keys does not exhaust executors."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if missing, so a stream over it can start before the
    first file lands."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<folder>/batch=<id>``, replacing it."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def complete_parts(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers of the folders ``<folder>/<name>=<number>`` that were written to the end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    marks = hadoop.fs.Path(f"{folder}/{name}=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(mark.getPath().getParent().getName().split("=")[1]) for mark in fs.globStatus(marks) or []]


def read_batches(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    before: int | None = None,
    after: int | None = None,
) -> DataFrame:
    """Rows written by earlier batches (all, or those with ids below ``before`` and above ``after``).

    Returns an empty frame with ``schema`` when nothing has been written.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    df = spark.read.schema(with_batch).parquet(folder)
    if before is not None:
        df = df.where(F.col("batch") < F.lit(before))
    if after is not None:
        df = df.where(F.col("batch") > F.lit(after))
    return df.select(*schema.names)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
