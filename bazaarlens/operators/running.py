"""Global running totals without a single-task window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sends every row to
one task.  ``running_total`` gets the same result in parallel:

1. range-partition the rows on the sort order (Spark samples the keys,
   so partitions stay balanced even when many rows tie on a leading key,
   because the order ends in a unique key);
2. number the rows and sum the value within each range partition;
3. total each partition (one row per partition), turn those totals into
   offsets, and add each partition's offset to its rows.

The offsets table has one row per range partition, a bound fixed by the
partition count, so it is broadcast.  Range bounds come from sampling,
so two evaluations of the same plan may cut the rows differently; the
range-partitioned rows are therefore checkpointed once to the shared
checkpoint folder, and both the running sums and the offsets read that
one copy with its partition ids fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based rank in ``order``), ``running`` (sum of
    ``value`` up to and including the row) and ``grand_total``.

    ``order`` must end in a unique key so the order is total.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    )

    local = Window.partitionBy("_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumn("_local_pos", F.row_number().over(local)).withColumn(
        "_local_sum", F.sum(value).over(upto)
    )

    per_part = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_offset"),
        F.sum("_s").over(before).alias("_sum_offset"),
        F.sum("_s").over(Window.partitionBy()).alias("grand_total"),
    )
    joined = numbered.join(F.broadcast(offsets), "_part")
    running = F.when(
        F.col("_sum_offset").isNull(), F.col("_local_sum")
    ).otherwise(F.col("_sum_offset") + F.coalesce(F.col("_local_sum"), F.lit(0)))
    return joined.withColumn("position", F.col("_pos_offset") + F.col("_local_pos")).withColumn(
        "running", running
    ).drop("_part", "_local_pos", "_local_sum", "_pos_offset", "_sum_offset")


def number_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    previous_of: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1, 2, ... within each ``group`` value in ``order``)
    and ``previous`` (``previous_of`` on the row before, null on the first).

    Equivalent to ``row_number`` and ``lag`` over ``partitionBy(group)``,
    but one group may span several range partitions, so a group holding a
    third of all rows is numbered by many tasks.  Each (partition, group)
    piece is numbered locally; a small table with one row per piece gives
    the rows of the group in earlier partitions and the value on the last
    of them.  ``order`` must make rows within a group unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n, F.col(group), *order).withColumn("_part", F.spark_partition_id())
    )
    piece = Window.partitionBy("_part", group).orderBy(*order)
    local = ranged.withColumn("_local_pos", F.row_number().over(piece)).withColumn(
        "_local_prev", F.lag(previous_of).over(piece)
    )
    pieces = local.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(previous_of), F.col("_local_pos")).alias("_last"),
    )
    before = Window.partitionBy(group).orderBy("_part")
    offsets = pieces.select(
        F.col("_part").alias("_o_part"),
        F.col(group).alias("_o_group"),
        F.coalesce(
            F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(before).alias("_prev_last"),
    )
    # Null is a group of its own, so the key match is null-safe.
    same_piece = (local["_part"] == offsets["_o_part"]) & local[group].eqNullSafe(offsets["_o_group"])
    joined = local.join(offsets, same_piece).drop("_o_part", "_o_group")
    return joined.withColumn("position", F.col("_offset") + F.col("_local_pos")).withColumn(
        "previous",
        F.when(F.col("_local_pos") == 1, F.col("_prev_last")).otherwise(F.col("_local_prev")),
    ).drop("_part", "_local_pos", "_local_prev", "_offset", "_prev_last")
