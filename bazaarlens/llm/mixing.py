"""Mixing sources to target weights by a hierarchical token budget.

Documents are the leaves of a tree, such as domain, language and source. The
token budget is handed down: each node shares its part among its children by
weight. A child that can't use its share, because it has too few tokens even
when repeated, leaves the rest to its siblings; only what a whole family can't
use goes to the family's own siblings. Each leaf then takes its documents in a
seeded order, whole epochs first and a prefix of the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed, job_folder
from bazaarlens.llm.quality_rules import BLANKS

#: The seeded order is cut into so many stretches, of which one is sorted.
STRETCHES = 4096
UNKNOWN = "unknown"


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    split = F.split(F.coalesce(text, F.lit("")), BLANKS)
    edges = (F.element_at(split, 1) == "").cast("int") + (F.element_at(split, -1) == "").cast("int")
    return F.greatest(F.size(split) - edges, F.lit(0)).cast("long")


def share_budget(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, epochs: int
) -> DataFrame:
    """Token budgets of the `leaves` (the levels and their available `tokens`).

    `weights` gives the weight of values by level; others weigh 1. Returns the
    leaves with a column `budget`, without those below a value of weight 0. A
    node is full when its documents have been used `epochs` times.
    """
    for level in levels:
        # They have no room, so their families must not count on it.
        leaves = leaves.where(~F.col(level).isin([value for value, own in weights.get(level, {}).items() if not own]))
    nodes = leaves.withColumns({"room": F.col("tokens") * F.lit(float(epochs)), "budget": F.lit(float(budget))})
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        weight = F.lit(1.0)
        for value, own in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(own)).otherwise(weight)
        children = nodes.groupBy(*path).agg(F.sum("room").alias("space"), F.first("budget").alias("given"))
        children = children.withColumn("weight", weight).where("weight > 0 AND space > 0")
        family = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        # Those who fill up first come first: each is full if its share of what they leave is enough.
        order = family.orderBy(F.col("space") / F.col("weight"), level)
        before = F.coalesce(F.sum("space").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("full", F.col("space") * rest <= F.col("weight") * (F.col("given") - before))
        used = F.sum(F.when(F.col("full"), F.col("space")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
        share = F.when(F.col("full"), F.col("space")).otherwise((F.col("given") - used) * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
        nodes = nodes.drop("budget").join(children.select(*path, share.alias("budget")), path)
    return nodes.drop("room")


def _place(seed: int, epoch: str) -> Column:
    """A document's place in the seeded order of its leaf's epoch."""
    return F.xxhash64("doc_id", F.lit(seed), epoch)


def _stored(leaves: DataFrame) -> DataFrame:
    """`leaves` written and read again, so that joins are planned by their real size."""
    path = job_folder(leaves.sparkSession, "source_mix")
    leaves.write.parquet(path)
    return leaves.sparkSession.read.parquet(path)


def mix_sources(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    budget_share: float = 0.8,
    epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Rows of `docs` in the proportions of `weights`, over the tree of `levels`.

    The budget is `budget_share` of all tokens in `docs`, which needs doc_id,
    text and the level columns. Returns the columns of `docs` and `epoch`
    (from 0), which replaces a column of that name: a document comes once for each epoch that it is used in, at
    most `epochs` times.

    A leaf's last document may go over its budget. Null levels count as
    "unknown" in the tree. Documents without a word take no budget and are
    left out, as are values of weight 0. Rows that share a doc_id are taken
    together; an empty table gives no rows.

    Only counts by stretch of the seeded order are added up; the one stretch
    in which a leaf's budget runs out is sorted. So a leaf with most of the
    documents is never one task's work, and texts are not shuffled.
    """
    named = {level: F.coalesce(F.col(level).cast("string"), F.lit(UNKNOWN)) for level in levels}
    counted = docs.select("doc_id", *[value.alias(level) for level, value in named.items()], count_tokens(F.col("text")).alias("tokens"))
    counted = checkpointed(counted.where("tokens > 0"))
    leaves = counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = share_budget(leaves, levels, weights, total * budget_share, epochs)
    plan = shared.select(
        *levels,
        F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("left"),
    )
    plan = _stored(plan)

    placed = counted.join(plan, levels).withColumn("place", _place(seed, "whole"))
    stretch = F.shiftright("place", 64 - STRETCHES.bit_length() + 1)
    sums = placed.groupBy(*levels, "left", stretch.alias("stretch")).agg(F.sum("tokens").alias("tokens"))
    upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("stretch"))
    last = sums.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("tokens"))
    last = last.where("before < left AND upto >= left").select(*levels, "stretch", "before")
    inside = placed.withColumn("stretch", stretch).join(last, [*levels, "stretch"])
    running = F.sum("tokens").over(
        Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends = (
        inside.withColumn("upto", F.col("before") + running)
        .where("upto >= left")
        .groupBy(*levels)
        .agg(F.min("place").alias("end"))
    )
    cuts = plan.join(ends, levels, "left").select(*[F.col(level).alias(f"_{level}") for level in levels], "whole", "end")
    cuts = _stored(cuts).withColumnsRenamed({"whole": "_whole", "end": "_end"})

    same_leaf = [value == F.col(f"_{level}") for level, value in named.items()]
    times = F.col("_whole").cast("int") + F.coalesce((_place(seed, "_whole") <= F.col("_end")).cast("int"), F.lit(0))
    found = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return found.join(cuts, same_leaf).where(times > 0).select(
        *[docs[name] for name in docs.columns if name != "epoch"], F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch")
    )
