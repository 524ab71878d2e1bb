"""Removing passages that occur more than once, with suffix arrays.

A byte goes if it lies in a string of `length` bytes that also starts
somewhere else. To find such strings in any number of documents, each one is
sent to a shard by its own content: its anchor is the short string in it with
the smallest hash, so equal strings have equal anchors and meet. Neighbouring
strings mostly share their anchor and travel as one stretch of text.

An anchor that occurs once needs no comparison. Equal stretches are one row
with a count. A string reaches far to one side of its anchor at least, so
different stretches can only share one if they agree on one side. Those that do
are cut into pieces of at most REACH strings. The bytes that all strings of a
piece have in common are its core, and only pieces of equal cores can share a
string. For these a core is as good as a single letter: suffix arrays over the
cores with the few bytes around them tell which strings repeat.

A core with more text than a shard holds, as in a passage of very many
documents, has its pieces halved. Halves have longer cores, which fewer of them
share, and less text around these; pieces of one string have none, and are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed
from bazaarlens.llm.suffix_arrays import common_prefixes, suffix_array
from bazaarlens.llm.textbytes import Hasher, chunks

ANCHOR_BYTES = 32
#: Strings in a piece, a power of two.
REACH = 32
#: Letters in one suffix array, give or take a core, and the most that a core may bring.
SHARD_BYTES = 1 << 16


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` values in a row, by first place."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings of `length` bytes that share an anchor.

    Returns the text, the anchor's hash, the stretch's hash, its first byte in
    the text, its size in bytes, the anchor's first byte and the hashes of what comes before and after the
    anchor: half of what a string has besides it. Where the stretch has
    less there, the stretch's own hash stands in. Each string is in one stretch.
    """
    empty = np.zeros(0, np.int64)
    width = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return (empty,) * 8
    hasher = Hasher(data)
    grams = hasher.grams(ANCHOR_BYTES)
    # The place in the low bits makes the first of equal hashes the smallest.
    bits = np.uint64(int(len(data)).bit_length())
    places = np.arange(len(grams), dtype=np.uint64)
    least = _window_minima((grams >> bits << bits) | places, width)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends
    fresh = np.ones(len(anchor), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]) | (ends[1:] != ends[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[whole[first]], last[whole[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    stop = last + length
    own, at, half = hasher.of(first, stop), anchor[first], width // 2
    before = np.where(at - half >= first, hasher.of(np.maximum(at - half, 0), at), own)
    after = at + ANCHOR_BYTES
    after = np.where(after + half <= stop, hasher.of(after, np.minimum(after + half, len(data))), own)
    hashes = [x.view(np.int64) for x in (grams[at], own, before, after)]
    return text, *hashes[:2], first - offsets[text], stop - first, at - offsets[text], *hashes[2:]


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                text, *columns = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + first)), *map(pa.array, columns)],
                    ["doc_key", "anchor", "print", "start", "size", "at", "before", "after"],
                )

    return run


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] for each pair, as a binary column."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    taken = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(taken)]).cast(pa.binary())


def _cut(length: int):
    """The pieces of the wanted stretches of each text.

    `first` is the place of a piece's first string among those of its stretch.
    Pieces end where the way to the anchor is a multiple of REACH, so equal
    strings are in pieces of equal cores.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in chunks(batch.column(0)):
                wanted = batch.column(1).slice(row, len(offsets) - 1)
                text = np.repeat(offsets[:-1], pc.list_value_length(wanted).to_numpy())
                anchor, name, start, size, at, alone = wanted.flatten().flatten()
                far = at.to_numpy() - start.to_numpy()
                near = far - size.to_numpy() + length
                pieces = far // REACH - near // REACH + 1
                of = np.repeat(np.arange(len(pieces)), pieces)
                step = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                least = (far[of] // REACH - step) * REACH
                last = np.maximum(near[of], least)
                most = np.minimum(far[of], least + REACH - 1)
                place = (text + at.to_numpy())[of]
                core, end = place - least, place - least - REACH + 1 + length
                rows = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.take(rows) for column in (anchor, name, alone)),
                        pa.array(far[of] - most),
                        pa.array(Hasher(data).of(core, end).view(np.int64)),
                        _slices(data, place - most, core),
                        _slices(data, end, place - last + length),
                    ],
                    ["anchor", "print", "alone", "first", "core", "left", "right"],
                )

    return run


def _halved(pieces: DataFrame, reach: int) -> DataFrame:
    """Pieces of up to `reach` strings as pieces of up to half as many, whose cores are longer by as much."""
    half = reach // 2
    left, right = F.octet_length("left"), F.octet_length("right")
    kept = F.least(left, F.lit(half - 1))
    halves = F.array(
        F.when(
            left >= half,
            F.struct(
                F.col("first"),
                F.xxhash64("core", F.lit(0), F.substring("left", left - half + 1, F.lit(half))).alias("core"),
                F.substring("left", F.lit(1), left - half).alias("left"),
                F.substring("right", F.lit(1), F.lit(half - 1)).alias("right"),
            ),
        ),
        F.when(
            right >= half,
            F.struct(
                (F.col("first") + left - kept).alias("first"),
                F.xxhash64("core", F.lit(1), F.substring("right", F.lit(1), F.lit(half))).alias("core"),
                F.substring("left", left - kept + 1, kept).alias("left"),
                F.substring("right", F.lit(half + 1), right).alias("right"),
            ),
        ),
    )
    return pieces.select("anchor", "print", "alone", F.explode(F.array_compact(halves)).alias("half")).select(
        "anchor", "print", "alone", "half.*"
    )


def repeats_within(rows: list[tuple[int, bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each row, the runs of starts whose `length` letters also start elsewhere in the rows.

    A row has a core, the bytes around it and how many of these come before it.
    Each core is one letter, unlike any byte.
    """
    mark = 256  # between rows, so no string of a row goes past it
    data = np.frombuffer(b"".join(part[:at] + b"-" + part[at:] + b"-" for _, part, at in rows), np.uint8).astype(np.int64)
    sizes = np.array([len(part) + 2 for _, part, _ in rows])
    ends = np.cumsum(sizes)
    data[ends - 1] = mark
    _, letters = np.unique([core for core, _, _ in rows], return_inverse=True)
    data[ends - sizes + [at for _, _, at in rows]] = mark + 1 + letters
    before, shared = common_prefixes(data, suffix_array(data))
    room = np.repeat(ends - 1, sizes) - np.arange(len(data))
    found = np.flatnonzero((shared >= length) & (room >= length))
    twice = np.zeros(len(data) + 2, bool)
    twice[found + 1] = True
    twice[before[found] + 1] = True
    edges = np.flatnonzero(twice[1:] != twice[:-1])
    runs: list[list[tuple[int, int]]] = [[] for _ in rows]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        row = int(np.searchsorted(ends, a, "right"))
        runs[row].append((a - int(ends[row] - sizes[row]), b - int(ends[row] - sizes[row])))
    return runs


def _compare(length: int):
    """Suffix arrays over the pieces in a partition, which come sorted by core."""

    def results(rows: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
        runs = repeats_within([(core, part, at) for core, _, part, at in rows], length)
        out = [(core, kind, a, b) for (core, kind, *_), found in zip(rows, runs) for a, b in found]
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["core", "kind", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, int]] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield results(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + 2
        if held:
            yield results(held)

    return run


def _repeated_starts(pieces: DataFrame) -> DataFrame:
    """The runs of strings in each stretch (anchor, print, from, to) that other pieces have too."""
    reach, found = REACH, None
    while True:
        pieces = checkpointed(pieces.withColumn("kind", F.xxhash64("left", "right")))
        cores = pieces.groupBy("core").agg(F.count("*").alias("n"), (F.min("kind") < F.max("kind")).alias("differ"))
        pieces = checkpointed(pieces.join(cores.where("n > 1").drop("n"), "core"))
        kinds = checkpointed(
            pieces.groupBy("core", "kind", "differ").agg(
                F.count("*").alias("copies"), F.min(F.struct("left", "right")).alias("around")
            )
        )
        left, right = F.col("around.left"), F.col("around.right")
        letters = F.octet_length(left) + F.octet_length(right) + 2
        large = checkpointed(kinds.where("differ").groupBy("core").agg(F.sum(letters).alias("n")).where(F.col("n") > SHARD_BYTES).select("core"))
        kinds = kinds.join(large, "core", "left_anti")
        compared = (
            kinds.where("differ")
            .select("core", "kind", F.concat(left, right).alias("part"), F.octet_length(left).alias("at"))
            .repartition("core")
            .sortWithinPartitions("core", "kind")
            .mapInArrow(_compare(reach), "core long, kind long, from long, to long")
        )
        whole = kinds.where("copies > 1").select("core", "kind", F.lit(0).cast("long").alias("from"), (letters - reach).cast("long").alias("to"))
        runs = pieces.where("alone").join(compared.unionAll(whole), ["core", "kind"])
        runs = runs.select("anchor", "print", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))
        found = runs if found is None else found.unionAll(runs)
        if large.isEmpty():
            return found
        pieces, reach = _halved(pieces.join(large, "core"), reach), reach // 2


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the union of the spans, the bytes removed and the number of runs."""
    kept, done, removed, runs = [], 0, 0, 0
    for a, b in sorted((s["from"], s["to"]) for s in spans):
        if a > done or not runs:
            kept.append(text[done:a])
            runs += 1
            removed += b - a
        elif b > done:
            removed += b - done
        done = max(done, b)
    return b"".join([*kept, text[done:]]), removed, runs


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            rows.append((len(data), *_without(data, spans.as_py() or [])))
        sizes, kept, removed, runs = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text of `docs` (doc_id, text) without its repeated passages.

    Returns doc_id, n_bytes (of the text in UTF-8), n_removed, n_spans
    (removed runs) and kept (the remaining bytes; a cut may fall inside a
    character). All occurrences of a repeated string go, the first included.
    Strings are compared in the texts as given and never reach into another
    text.

    A null text counts as empty. Rows that share a doc_id, or have none, are
    told apart by their text; exact repeats of a row count as further
    occurrences. An empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    places = checkpointed(
        keyed.where(F.octet_length("text") >= length)
        .select("doc_key", "text")
        .mapInArrow(_find_stretches(length), "doc_key long, anchor long, print long, start long, size long, at long, before long, after long")
    )
    # Per anchor: how many stretches there are, and whether they differ.
    anchors = places.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("print") < F.max("print")).alias("differ")
    )
    shared = places.join(anchors.where("n > 1"), "anchor")
    kinds = checkpointed(
        shared.groupBy("anchor", "print").agg(
            F.count("*").alias("copies"),
            F.max("differ").alias("differ"),
            F.min(F.struct("doc_key", "start", "size", "at", "before", "after")).alias("one"),
        )
    )
    different = kinds.where("differ")
    sides = different.select("anchor", "print", F.explode(F.array("one.before", "one.after")).alias("side")).distinct()
    agreed = sides.groupBy("anchor", "side").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b")
    alike = sides.join(agreed, ["anchor", "side"]).select("anchor", "print").distinct()
    chosen = different.join(alike, ["anchor", "print"])
    stretch = F.struct("anchor", "print", "one.start", "one.size", "one.at", (F.col("copies") == 1).alias("alone"))
    wanted = chosen.groupBy("one.doc_key").agg(F.collect_list(stretch).alias("wanted"))
    texts = keyed.join(wanted, "doc_key").dropDuplicates(["doc_key"]).select("text", "wanted")
    pieces = texts.mapInArrow(
        _cut(length), "anchor long, print long, alone boolean, first long, core long, left binary, right binary"
    )
    copied = kinds.where("copies > 1").select(
        "anchor", "print", F.lit(0).cast("long").alias("from"), (F.col("one.size") - length + 1).alias("to")
    )
    starts = checkpointed(_repeated_starts(pieces).unionAll(copied))
    spans = (
        places.join(starts, ["anchor", "print"])
        .select("doc_key", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + length - 1).alias("to"))
        .distinct()
        .groupBy("doc_key")
        .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    )
    return keyed.join(spans, "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def passage_digests(stripped: DataFrame) -> DataFrame:
    """The counts of `remove_repeated_passages` and the hash of what was kept."""
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
