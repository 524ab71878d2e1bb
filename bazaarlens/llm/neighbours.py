"""Approximate nearest neighbours over balanced posting lists.

The space is cut into regions of equal population, each with a centre. A
vector is listed under its nearest centre and, if it lies near a boundary,
under the others that are nearly as close. A query finds the centres around it
by walking a graph that links each centre to its nearest ones, and reads the
lists whose distance is within a ratio of the closest, and more of them if those
hold too few vectors. Distances to the listed vectors are exact.

The number of lists grows with the table, so that a list, and with it the work
for one query, stays the same size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed

#: Vectors that one task compares at a time; a longer list is read in pieces.
PIECE_ROWS = 4096
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Centres:
    """Centres of the posting lists and the graph between them."""

    points: np.ndarray
    graph: np.ndarray

    def near(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, whether it is the row's nearest) for the lists within `ratio` of each row's nearest centre.

        A row has `most` lists at most.
        """
        seen, best = self._walk(vectors, max(24, most))
        at, column = np.nonzero((best <= ratio * best[:, :1]) & (np.arange(seen.shape[1]) < most))
        return at, seen[at, column], column == 0

    def around(self, vectors: np.ndarray, ratio: float, most: int, held: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) as `near`, and further lists until they hold `wanted` vectors.

        `held` is the number of vectors whose nearest centre is that of the list.
        Rows whose surroundings hold too few go through the centres in order of
        distance, all of them if need be.
        """
        seen, best = self._walk(vectors, max(24, most))
        short = np.cumsum(held[seen], axis=1) - held[seen] < wanted
        at, column = np.nonzero(short | ((best <= ratio * best[:, :1]) & (np.arange(seen.shape[1]) < most)))
        rows, lists = [at], [seen[at, column]]
        for row in np.flatnonzero(held[seen].sum(1) < wanted):
            order = np.argsort(((self.points - vectors[row]) ** 2).sum(1), kind="stable")
            order = order[np.cumsum(held[order]) - held[order] < wanted]
            order = order[~np.isin(order, seen[row])]
            rows.append(np.full(len(order), row))
            lists.append(order)
        return np.concatenate(rows), np.concatenate(lists)

    def _walk(self, vectors: np.ndarray, beam: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` closest centres that the graph leads to from each row, nearest first, and their distances.

        Starts from a few centres spread over all of them and moves on along
        the graph, keeping the closest seen so far.
        """
        rows = np.arange(len(vectors))[:, None]
        beam = min(beam, len(self.points))
        seen = np.tile(np.linspace(0, len(self.points) - 1, beam).astype(int), (len(vectors), 1))
        best = self._distances(vectors, seen)
        for _ in range(steps):
            lead = np.argsort(best, axis=1, kind="stable")[:, :4]
            found = np.sort(np.hstack([seen, self.graph[seen[rows, lead]].reshape(len(vectors), -1)]), axis=1)
            distance = self._distances(vectors, found)
            distance[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            keep = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            moved = (np.sort(found[rows, keep]) != np.sort(seen)).any()
            seen, best = found[rows, keep], distance[rows, keep]
            if not moved:
                break
        order = np.argsort(best, axis=1, kind="stable")
        return seen[rows, order], best[rows, order]

    def _distances(self, vectors: np.ndarray, lists: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[lists] - vectors[:, None, :]) ** 2).sum(-1))


def _squares(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all points."""
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ points.T + (points**2).sum(1)


def fit_centres(sample: np.ndarray, size: int, links: int = 12) -> Centres:
    """Cut the sample in halves of equal number until they have `size` vectors or fewer.

    Each cut is across the line between two far ends of the part, and each of
    the equal parts in the end gives a centre.
    """
    parts, done = [sample], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part.mean(0))
            continue
        end = part[((part - part.mean(0)) ** 2).sum(1).argmax()]
        other = part[((part - end) ** 2).sum(1).argmax()]
        for _ in range(4):
            order = np.argsort(part @ (end - other), kind="stable")
            half = len(part) // 2
            other, end = part[order[:half]].mean(0), part[order[half:]].mean(0)
        parts += [part[order[:half]], part[order[half:]]]
    points = np.array(done)
    graph = np.empty((len(points), min(links, len(points))), int)
    for at in range(0, len(points), 512):
        distance = _squares(points[at : at + 512], points)
        graph[at : at + 512] = np.argsort(distance, axis=1, kind="stable")[:, : graph.shape[1]]
    return Centres(points, graph)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _listed(vectors: DataFrame, lists: Callable[[np.ndarray], tuple[np.ndarray, ...]], more: str = "") -> DataFrame:
    """Each vector once for every list that `lists` names for it, with its further columns, `more`."""
    names = ["vec_id", "vector", "list", *(column.split()[0] for column in more.split(", ") if column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                at, found, *others = lists(_matrix(part.column(1)))
                taken = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.int32()), *map(pa.array, others)], names)

    schema = "vec_id long, vector array<double>, list int"
    return vectors.select("vec_id", "vector").mapInArrow(run, f"{schema}, {more}" if more else schema)


def _closest(queries: pa.Table, listed: pa.Table, k: int) -> pa.Table:
    """The k closest listed vectors of each query in one piece of a list."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if queries.num_rows and listed.num_rows:
        listed = listed.sort_by("vec_id")
        ids, own = listed["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        points, asked = _matrix(listed["vector"]), _matrix(queries["vector"])
        for row, query in enumerate(asked):
            distance = np.sqrt(((points - query) ** 2).sum(1))
            distance[ids == own[row]] = np.inf
            best = np.argsort(distance, kind="stable")[:k]
            best = best[np.isfinite(distance[best])]
            out.append((np.full(len(best), own[row]), ids[best], distance[best]))
    columns = [np.concatenate(x) for x in zip(*out)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with an id and a finite vector that isn't all zero."""
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", vector.alias("vector")).where(
        ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    list_rows: int = 256,
    rows_per_centre: int = 64,
    most_sampled: int = 500_000,
    replicas: int = 8,
    replica_ratio: float = 1.2,
    search_ratio: float = 2.0,
    most_lists: int = 48,
) -> DataFrame:
    """The `k` nearest `vectors` of each of the `queries`, by Euclidean distance.

    Both have vec_id and embedding; queries are rows of the same table, and a
    row is not its own neighbour. Returns query_id, rank (from 1), vec_id and
    score, the distance in double precision; ties go to the smaller vec_id.

    There is a list for about every `list_rows` vectors. Its centre is fitted
    on `rows_per_centre` of them, and every vector is indexed. At most about
    `most_sampled` vectors are drawn to fit the centres, since one process
    holds them; in a table so large that this binds, lists grow longer.
    Every query gets `k` neighbours, or all others if there are fewer.

    Vectors that are null or zero, or have null or non-finite
    components, take no part; repeated ids count once. All vectors must have
    one length. No queries or no other vectors give no rows.

    A long list is read in pieces of about PIECE_ROWS by as many tasks.
    """
    spark = vectors.sparkSession
    usable = checkpointed(usable_vectors(vectors).dropDuplicates(["vec_id"]))
    total = usable.count()
    found = "query_id long, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, rows_per_centre / list_rows, most_sampled / total) if total > 20_000 else 1.0
    place = F.pmod(F.xxhash64("vec_id", F.lit("centres")), F.lit(1 << 30))
    chosen = usable.where(place <= int(share * (1 << 30))).select("vec_id", "vector").toArrow()
    sample = _matrix((chosen if chosen.num_rows else usable.limit(1).toArrow()).sort_by("vec_id")["vector"])
    centres = fit_centres(sample, max(rows_per_centre, int(list_rows * share)))

    listed = checkpointed(_listed(usable, lambda rows: centres.near(rows, replica_ratio, replicas), "home boolean"))
    pieces = listed.groupBy("list").agg(
        F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"), F.count_if("home").alias("held")
    )
    pieces = checkpointed(pieces)
    held = np.zeros(len(centres.points), np.int64)
    for row in pieces.collect():  # one row for each centre at most
        held[row["list"]] = row["held"]
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int").alias("piece")
    postings = listed.join(pieces, "list").select("list", piece, "vec_id", "vector")
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    # A query's own row is in one of the lists, so one more is needed.
    asked = _listed(asked, lambda rows: centres.around(rows, search_ratio, most_lists, held, k + 1)).join(pieces, "list")
    asked = asked.select("list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "vec_id", "vector")

    keys = ["list", "piece"]
    near = asked.groupBy(*keys).cogroup(postings.groupBy(*keys)).applyInArrow(lambda q, v: _closest(q, v, k), found)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
