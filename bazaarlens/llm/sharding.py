"""Even shards that keep linked documents together, by label propagation.

Every linked document starts in a shard chosen by hash and then moves, turn by
turn, to the shard where most of its neighbours are. A shard only takes as many
as fit its quota. Documents without links are free to fill the gaps, so in the
end all shards have the same number of rows, give or take one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.operators.running import number_within_groups


def _by_shard(values: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def propagate(links: DataFrame, shards: int, quota: float) -> DataFrame:
    """(doc_id, shard) of every linked document.

    `links` has the columns a and b. In each turn half of the documents may
    move, so that neighbours don't swap places for ever. If more want to
    enter a shard than its `quota` of linked documents has room for, a hash
    decides who does. It ends when no document, free to move in that turn or
    not, wants to enter a shard that has room. Neighbours are counted by shard
    before they are shuffled, so a document with very many links is no task's
    burden.
    """
    both = links.where("a != b").select(F.col("a").alias("doc_id"), F.col("b").alias("other"))
    both = checkpointed(both.unionAll(both.select(F.col("other").alias("doc_id"), F.col("doc_id").alias("other"))).distinct())
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    placed = checkpointed(both.select("doc_id").distinct().withColumn("shard", start))
    for turn in count():
        around = both.join(placed.withColumnsRenamed({"doc_id": "other", "shard": "to"}), "other")
        votes = around.groupBy("doc_id", "to").agg(F.count("*").alias("n"))
        best = votes.groupBy("doc_id").agg(F.max(F.struct("n", F.xxhash64("to", F.lit(turn)), "to")).alias("best"))
        here = votes.withColumnsRenamed({"to": "shard", "n": "now"})
        awake = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(2)) == 0
        wish = F.when(F.col("best.n") > F.coalesce("now", F.lit(0)), F.col("best.to")).otherwise(F.col("shard"))
        wishes = checkpointed(
            placed.join(best, "doc_id").join(here, ["doc_id", "shard"], "left").select(
                "doc_id", "shard", wish.alias("to"), awake.alias("awake")
            )
        )
        flows = wishes.groupBy("shard", "to", "awake").agg(F.count("*").alias("n")).collect()
        held = [sum(r["n"] for r in flows if r["shard"] == s) for s in range(shards)]
        if not any(r["to"] != r["shard"] and quota - held[r["to"]] >= 1 for r in flows):
            break
        moving = [r for r in flows if r["awake"] and r["to"] != r["shard"]]
        wanted = [sum(r["n"] for r in moving if r["to"] == s) for s in range(shards)]
        staying = [held[s] - sum(r["n"] for r in moving if r["shard"] == s) for s in range(shards)]
        admitted = [min(1.0, max(0.0, quota - stay) / max(1, want)) for stay, want in zip(staying, wanted)]
        chance = F.pmod(F.xxhash64("doc_id", F.lit(turn), F.lit("door")), F.lit(1 << 20)) / (1 << 20)
        enters = F.col("awake") & (chance < F.get(_by_shard(admitted), F.col("to")))
        placed = wishes.select("doc_id", F.when(enters, F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return placed


def balance(rows: DataFrame, shards: int) -> DataFrame:
    """Even out the column `shard` and number each shard's rows from 0 in `slot`.

    Shards end up with equal counts, at most one apart. Rows over a shard's
    count move to shards with gaps: those with `linked` false first.
    """
    order = [F.col("linked").cast("int").desc(), F.col("together"), F.col("doc_id")]
    numbered = number_within_groups(rows, "shard", order, "doc_id")
    sizes = {r["shard"]: r["n"] for r in numbered.groupBy("shard").agg(F.max("position").alias("n")).collect()}
    have = [sizes.get(s, 0) for s in range(shards)]
    total = sum(have)
    even = [total // shards] * shards
    for shard in sorted(range(shards), key=lambda s: -have[s])[: total % shards]:
        even[shard] += 1
    # Rows that move are numbered over all shards; each gap takes the next ones.
    place, moved, filled = F.col("position") - 1, 0, 0
    first_over, gaps = [], []
    for shard in range(shards):
        first_over.append(moved - even[shard])
        moved += max(0, have[shard] - even[shard])
        if have[shard] < even[shard]:
            gaps.append((shard, have[shard] - filled, filled := filled + even[shard] - have[shard]))
    over = place >= F.get(_by_shard(even), F.col("shard"))
    mover = place + F.get(_by_shard(first_over), F.col("shard")).cast("long")
    to, slot = F.col("shard"), place
    for shard, shift, end in reversed(gaps):
        to = F.when(over & (mover < end), shard).otherwise(to)
        slot = F.when(over & (mover < end), mover + shift).otherwise(slot)
    return numbered.withColumns({"slot": slot.cast("long"), "shard": to.cast("int")}).drop("position", "previous")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of `docs` (doc_id, text) into one of `shards` even shards.

    Documents with equal texts are linked and kept together as far as the
    shards' sizes allow. Returns doc_id, size (UTF-8 bytes of the text plus
    8), text_crc32, shard (from 0) and slot (from 0, without gaps). The
    shards' numbers of rows differ by one at most.

    A null text counts as empty, and null and empty texts are not linked.
    Rows that repeat a doc_id, or have none, get a slot each. An empty table
    gives no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("together"),
        )
    )
    same = ["together", "text_crc32", "size"]
    groups = rows.where("size > 8").groupBy(*same).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    links = rows.join(groups.where("a < last"), same).select("a", F.col("doc_id").alias("b")).where("a != b")
    placed = propagate(links, shards, rows.count() / shards)
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    started = rows.join(placed, "doc_id", "left").select(
        *rows.columns, F.coalesce("shard", start).alias("shard"), F.col("shard").isNotNull().alias("linked")
    )
    return balance(started, shards).select("doc_id", "size", "text_crc32", "shard", "slot")
