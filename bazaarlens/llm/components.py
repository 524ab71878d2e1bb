"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed

#: Links that one task handles. A graph with fewer needs no shuffle at all.
TASK_LINKS = 200_000


def _to_least(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Links of `neighbours` rows (node, other) to the least node around `node`."""
    least = neighbours.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    `links` has the node columns `a` and `b`; loops and nulls are ignored.
    Returns (node, component), one row per node of a link between two
    nodes; no links give no rows.

    Alternates two steps until nothing moves: every node ties its larger
    neighbours to the least node it sees, then its smaller ones. Links never
    grow in number, and a node with many of them is summed up before it is
    shuffled, so a hub costs no single task.
    """
    edges = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    tasks = 1 + edges.count() // TASK_LINKS
    edges = edges.coalesce(tasks)
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _to_least(both, both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .where("node != other")
            .distinct()
            .coalesce(tasks)
        )
        small = _to_least(large, large)
        edges = checkpointed(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionAll(small.select("node", F.col("least").alias("other")))
            .where("node != other")
            .distinct()
            .coalesce(tasks)
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
