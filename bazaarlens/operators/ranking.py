"""Top-k selections that stay distributed.

``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject``: each task keeps its own best k and only those
reach the final merge.

``top_k_per_group`` runs in two rounds.  A group may hold a third of all
rows, so the first round ranks inside (group, salt) buckets, where the
salt is a hash of the row's tie-break key, and keeps k rows per bucket.
The second round ranks the at most ``salt_buckets * k`` survivors of each
group.  The result equals a single ``row_number`` over the group because
every row of the true top k is also in the top k of its own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (which should end in a unique key)."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_key: Sequence[str] = (),
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (ties need a unique key).

    ``salt_key`` names the columns hashed into ``salt_buckets`` buckets for
    the first round; leave it empty to rank in one round.
    """
    if salt_key:
        salt = (F.pmod(F.xxhash64(*salt_key), F.lit(salt_buckets))).alias("_salt")
        salted = df.select("*", salt)
        first = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            salted.withColumn("_bucket_rank", F.row_number().over(first))
            .where(F.col("_bucket_rank") <= k)
            .drop("_salt", "_bucket_rank")
        )
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
