"""Near-duplicate documents by MinHash with tensored bands.

Documents are compared by their sets of five-word shingles. An ordinary
banding scheme needs a fresh group of minhashes for each of its tables.
Here each document has two small collections of half keys, HALVES in each,
and every pair of a left and a right half is the key of one table:
HALVES**2 tables for 2 * HALVES half keys, so minhashes grow with the square
root of the tables.

With two minhashes in a half key, documents of similarity s share a given
key with chance s**4; at s = 0.75 all 144 keys miss with a chance of about
1 in 10,000. Shared keys only propose pairs: the full sets decide.

All members of a bucket are compared with its first one. Where others are left
that may be linked with each other, their rarest shingles find the pairs:
sorted from rare to common, two similar sets share one of their first few. So
a bucket of many unlike texts around one template costs no comparison of all
with all, and none of its links is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.llm.components import components
from bazaarlens.llm.textbytes import chunks, mix, shingles

HALVES = 12
PER_HALF = 2
SHINGLE_WORDS = 5
PERCENT = 75
#: Equal half keys that a pair must have. Of 24, documents of similarity 0.75 have
#: 13 or 14 on average, and fewer than 4 with a chance of about 1 in 80,000.
LEAST_HALVES = 4
#: Documents of each rare shingle that the first pass compares with all others that
#: have it; each later pass takes four times as many.
LEADERS = 32


def _half_keys(found: np.ndarray, bounds: np.ndarray, halves: int) -> np.ndarray:
    """The 2 * halves half keys of each non-empty set, one row per set."""
    seeds = np.random.default_rng(7).integers(1, 2**63, (2 * halves, PER_HALF, 2), dtype=np.uint64)
    keys = np.zeros((len(bounds) - 1, 2 * halves), np.uint64)
    for at, half in enumerate(seeds):
        for flip, factor in half:
            least = np.minimum.reduceat((found ^ flip) * (factor | np.uint64(1)), bounds[:-1])
            keys[:, at] = mix(keys[:, at] + least)
    return keys


def _signatures(halves: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                found, bounds = shingles(data, offsets, SHINGLE_WORDS)
                sizes = np.diff(bounds)
                full = sizes > 0
                keys = np.zeros((len(sizes), 2 * halves), np.uint64)
                prints = np.zeros((len(sizes), 2), np.uint64)
                if full.any():
                    starts = bounds[:-1][full]
                    keys[full] = _half_keys(found, np.append(starts, len(found)), halves)
                    prints[full, 0] = np.add.reduceat(mix(found), starts)
                    prints[full, 1] = np.add.reduceat(mix(found ^ np.uint64(0x9E3779B97F4A7C15)), starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes),
                        pa.array(prints[:, 0].view(np.int64)),
                        pa.array(prints[:, 1].view(np.int64)),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), 2 * halves).cast(
                            pa.list_(pa.int64())
                        ),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "halves"],
                )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that has as many as it should."""
    for batch in batches:
        for first, data, offsets in chunks(batch.column(1)):
            found, bounds = shingles(data, offsets, SHINGLE_WORDS)
            part = batch.slice(first, len(bounds) - 1)
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(found.view(np.int64)))
            right = pa.array(np.diff(bounds) == part.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([part.column(0), sets], ["doc_id", "shingles"]).filter(right)


def _table_keys(sets: DataFrame, halves: int) -> DataFrame:
    """The keys (doc_id, key) of each document for all pairs of a left and a right half that others have too.

    A half key that only one document has can't be part of a shared key. The
    last bit of each half key tells its side.
    """
    sided = F.transform("halves", lambda x, at: F.shiftleft(x, 1) + (at >= halves).cast("long"))
    half = sets.select("doc_id", F.explode(sided).alias("half"))
    sides = _shared(half, "half").groupBy("doc_id").agg(F.collect_list("half").alias("halves"))
    left, right = F.filter("halves", lambda x: x % 2 == 0), F.filter("halves", lambda x: x % 2 != 0)
    return (
        sides.select("doc_id", right.alias("right"), F.explode(left).alias("left"))
        .select("doc_id", "left", F.explode("right").alias("right"))
        .select("doc_id", F.xxhash64("left", "right").alias("key"))
    )


def _shared(keys: DataFrame, by: str) -> DataFrame:
    """The rows of `keys` whose key `by` two or more documents have, with the smallest of these as `leader`."""
    spread = keys.groupBy(by).agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    return keys.join(spread.where("leader < last").drop("last"), by)


def _close_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _likely(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) that may be similar enough.

    `documents` has the number of shingles and the last bits of the half keys
    of each. A pair must agree in LEAST_HALVES half keys: texts that merely
    share a common passage rarely do.
    """
    for side in ("a", "b"):
        known = F.struct("n_shingles", "bits").alias(f"of_{side}")
        pairs = pairs.join(documents.select(F.col("doc_id").alias(side), known), side)
    same = F.size(F.filter(F.zip_with("of_a.bits", "of_b.bits", lambda x, y: x == y), lambda x: x))
    close = _close_sizes(F.col("of_a.n_shingles"), F.col("of_b.n_shingles"), percent)
    return pairs.where(close & (same >= LEAST_HALVES)).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (a, b) whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.where(100 * common >= percent * union).select("a", "b")


def _placed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """`rows` with their component: a document without links is its own."""
    return rows.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents in buckets where some that the leader has met are still apart from each other."""
    others = _placed(members.where("doc_id != leader").select("doc_id", "key"), groups)
    spread = others.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    return others.join(spread.where("least < most"), "key").select("doc_id").distinct()


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which similar sets find each other: (key, doc_id, n, at, small).

    The shingles of a set are sorted from rare to common; `at` is a shingle's
    place among the n. The first shingle that two similar sets have in common
    comes after at most n - percent * n / 100 others in either, and in the
    smaller set even earlier: `small` marks these places.
    """
    single = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    counts = single.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = single.join(counts, "key").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "key"))).alias("found"))
    # Shingles that no other set has come first, and needn't be listed.
    alone = F.col("n") - F.size("found")
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    near = F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)) + 1
    first = ranked.where(reach > 0).select("doc_id", "n", alone.alias("alone"), F.posexplode(F.slice("found", 1, reach.cast("int"))))
    at = F.col("pos") + F.col("alone")
    return first.select("col.key", "doc_id", "n", at.alias("at"), near.alias("near")).withColumn("small", F.col("at") < F.col("near")).drop("near")


def _meetings(rare: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of a leader and another document with its rare shingle that may be similar enough."""
    other = leaders.select("key", F.struct("n", "doc_id", "at", "small", "component").alias("x"))
    pairs = rare.select("key", F.struct("n", "doc_id", "at", "small", "component").alias("y")).join(other, "key")
    x, y = F.col("x"), F.col("y")
    first = F.struct(x["n"], x["doc_id"]) < F.struct(y["n"], y["doc_id"])
    most = F.least(x["n"] - x["at"], y["n"] - y["at"])
    enough = (100 + percent) * most >= percent * (x["n"] + y["n"])
    fits = (x["component"] != y["component"]) & F.when(first, x["small"]).otherwise(y["small"])
    pairs = pairs.where(fits & enough & _close_sizes(x["n"], y["n"], percent))
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _links_by_rare_shingles(rare: DataFrame, sets: DataFrame, links: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The components once all documents with a rare shingle in common are compared or connected.

    In each turn some documents of every shingle meet all others that have it,
    those of small components first, and then leave it. A shingle is done
    when its documents are all connected or none is left that could be the
    smaller one of a pair.
    """
    leaders = LEADERS
    while True:
        sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
        placed = _placed(rare, groups).join(sizes, "component", "left").fillna(1, "members")
        spread = placed.groupBy("key").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.max("small").alias("any_small")
        )
        placed = checkpointed(placed.join(spread.where("least < most AND any_small").select("key"), "key"))
        if placed.isEmpty():
            return groups
        slot = F.pmod(F.xxhash64("doc_id", F.lit(leaders)), F.lit(leaders)).alias("slot")
        row = F.struct("members", "doc_id", "n", "at", "small", "component")
        chosen = placed.where("small").groupBy("key", slot).agg(F.min(row).alias("row"))
        chosen = checkpointed(chosen.select("key", "row.*"))
        found = checkpointed(_similar(_meetings(placed, chosen, percent), sets, percent))
        if not found.isEmpty():
            links = links.unionAll(found)
            groups = checkpointed(components(links).withColumnRenamed("node", "doc_id"))
        rare = placed.drop("component", "members").join(chosen.select("key", "doc_id"), ["key", "doc_id"], "left_anti")
        leaders *= 4


def near_duplicates(docs: DataFrame, percent: int = PERCENT, halves: int = HALVES) -> DataFrame:
    """Groups of documents linked by `percent` or more shingle similarity.

    `docs` needs doc_id and text; other columns are ignored. Returns one row
    per document: doc_id, n_shingles, component_id (the smallest doc_id it
    can reach over links, itself included) and kept (it is that smallest).

    Null, empty and blank texts have no shingles and stay alone. Rows that
    repeat a doc_id count once, by the largest set; rows without a doc_id
    are left out. An empty table gives an empty result.

    Equal sets collapse to one before any comparison, so a group of exact
    copies costs one row. In each bucket of a shared key all members are
    compared with one leader, not with each other; rare shingles find the
    links among those that this leaves apart.
    """
    signed = docs.select("doc_id", "text").mapInArrow(
        _signatures(halves), "doc_id long, n_shingles long, print_a long, print_b long, halves array<long>"
    )
    signed = checkpointed(signed.where("doc_id IS NOT NULL"))
    rows = signed.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "print_a", "print_b")).alias("set"))
    rows = rows.select("doc_id", "set.*")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = checkpointed(rows.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("doc_id")))
    distinct = signed.join(classes, ["doc_id", *prints]).dropDuplicates(["doc_id", *prints])
    distinct = checkpointed(distinct.select("doc_id", "n_shingles", "halves"))

    members = checkpointed(_shared(_table_keys(distinct, halves), "key"))
    compared = distinct.select("doc_id", "n_shingles").join(members.select("doc_id").distinct(), "doc_id")
    texts = docs.select("doc_id", "text").join(compared, "doc_id")
    sets = checkpointed(texts.mapInArrow(_sets, "doc_id long, shingles array<long>"))
    bits = F.transform("halves", lambda x: (x % 127).cast("tinyint"))
    pairs = members.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = _likely(pairs, distinct.select("doc_id", "n_shingles", bits.alias("bits")), percent)
    links = checkpointed(_similar(likely, sets, percent))
    groups = checkpointed(components(links).withColumnRenamed("node", "doc_id"))
    # Every further turn shuffles the sets it compares, so settled ones stay out.
    unsettled = checkpointed(sets.join(_unsettled(members, groups), "doc_id").dropDuplicates(["doc_id"]))
    rare = checkpointed(_rare_shingles(unsettled, percent))
    groups = _links_by_rare_shingles(rare, unsettled, links, groups, percent)

    of_class = _placed(classes, groups).select(*prints, "component")
    component = F.coalesce("component", "doc_id")
    return rows.join(of_class, prints, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
