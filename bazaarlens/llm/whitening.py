"""Whitening of embeddings: the leading directions of a table of vectors, each scaled to variance 1.

The directions are eigenvectors of the covariance matrix V, found by
Chebyshev-filtered subspace iteration. V itself is never built. All that is
needed is V times a thin block of vectors, which each task computes from its
own rows and Spark adds up. A polynomial of V, evaluated by its three-term
recurrence, damps the spectrum below the wanted part; QR keeps the block well
conditioned, and Rayleigh-Ritz then gives the eigenvectors inside it. Filters
follow each other until the residuals certify them.

Entries are put on a grid first. Means and deviations are then sums of whole
numbers, exact in any order, and rows are centred exactly before anything is
multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.config import checkpointed

COMPONENTS = 32
#: Steps of the grid in a unit.
GRID = 64
#: Extra columns of the block; the more, the faster the wanted part stands out.
SPARE = 16
#: Passes over the table in one filter.
DEGREE = 10
#: Residual that certifies an eigenvector, relative to the largest eigenvalue.
RESIDUAL = 1e-13
#: A direction with less than this share of all variance has none.
LEAST_SHARE = 1e-12
#: Entries that one task multiplies at least, if the table has so many.
TASK_ENTRIES = 1 << 19
#: Tasks that add up what the others found: one number for each cell of the block and task.
ADDING_TASKS = 8
#: Entries whose place on the grid leaves this range can't be summed exactly.
LARGEST = 2.0**53


@dataclass(frozen=True)
class Centre:
    """How many vectors there are, and their sum in each dimension."""

    count: int
    sums: list[int]

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """count * (row - mean), exact whole numbers while they fit, else an error."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count for s in self.sums], np.int64)
        rows = rows - whole
        if len(rows) and int(np.abs(rows).max()) >= (1 << 62) // self.count:
            raise OverflowError("entries too far from their mean for their number of rows")
        return rows * self.count - rest

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.deviations(rows) / self.count


@dataclass(frozen=True)
class Whitening:
    """Directions (one per column) with their variances, and how well they whiten the fitted vectors."""

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def on_grid(vectors: DataFrame, grid: int = GRID) -> DataFrame:
    """The usable `vectors` (vec_id, embedding) as whole numbers, in a checkpointed table (vec_id, entries).

    Vectors that are null or empty, or hold a null, non-finite or
    unsummably large entry, are left out. So are vectors of another length
    than most (of the longer ones, if two lengths are equally frequent).
    """
    fits = lambda x: F.coalesce(F.abs(x.cast("double") * grid) < LARGEST, F.lit(False))
    usable = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & F.forall("embedding", fits))
    entries = F.transform("embedding", lambda x: F.floor(x.cast("double") * grid).cast("long"))
    found = checkpointed(usable.select("vec_id", entries.alias("entries")))
    lengths = found.groupBy(F.size("entries").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length, rows = usual or (0, 0)
    return found.where(F.size("entries") == length).coalesce(1 + rows * length // TASK_ENTRIES)


def _rows(column: pa.Array) -> np.ndarray:
    """The entries of a batch of lists of one length, one row for each."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of `part` over all batches of the table, flat; `kind` is its SQL type.

    Each task adds up its own batches, and Spark adds up the tasks cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_rows(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = table.select("entries").mapInArrow(run, f"cell long, value {kind}")
    exact = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [value for _, value in sorted(cells.groupBy("cell").agg(F.sum(exact)).coalesce(ADDING_TASKS).collect())]


def _centre(table: DataFrame) -> Centre:
    def part(rows: np.ndarray) -> np.ndarray:
        return np.append(rows.sum(0), len(rows))

    found = [int(x) for x in _summed(table, part, "long")]
    return Centre(found[-1], found[:-1]) if found else Centre(0, [])


def _times_covariance(table: DataFrame, centre: Centre, block: np.ndarray) -> np.ndarray:
    """V @ block, in one pass over the table."""

    def part(rows: np.ndarray) -> np.ndarray:
        rows = centre.centred(rows)
        return rows.T @ (rows @ block)

    return np.reshape(_summed(table, part, "double"), block.shape) / centre.count


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float, degree: int) -> np.ndarray:
    """`block` times a Chebyshev polynomial of V that stays small from `low` to `high`.

    Both blocks of the recurrence are divided by the same triangular factor
    after each step. That leaves the spanned space as it is and keeps the
    directions of small eigenvalues from drowning in those of large ones.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    before, now = block, (times(block) - middle * block) / half
    for _ in range(degree - 1):
        now, factor = np.linalg.qr(now)
        before = np.linalg.solve(factor.T, before.T).T
        before, now = now, 2 * (times(now) - middle * now) / half - before
    return np.linalg.qr(now)[0]


def _ritz(block: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rayleigh-Ritz in the span of the orthonormal `block`, whose product with V is `image`.

    Returns the values, largest first, their vectors and the length of each residual.
    """
    product = block.T @ image
    values, turn = np.linalg.eigh((product + product.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    vectors = block @ turn
    return values, vectors, np.linalg.norm(image @ turn - vectors * values, axis=0)


def leading_directions(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix without negative ones, and their vectors.

    `times` multiplies the matrix by a block. The filter damps all below the
    smallest value of the block, down to `low`, a first guess at the
    spectrum's lower end. A guess too high slows the search, so it is lowered
    whenever the residuals don't shrink. The search ends when they are small
    enough, or as small as rounding lets them be.
    """
    block = np.linalg.qr(np.random.default_rng(11).normal(size=(size, min(size, wanted + SPARE))))[0]
    values, vectors, residuals = _ritz(block, times(block))
    low, last = max(0.0, float(values[-1]) * 0.9), np.inf
    while block.shape[1] < size and values[0] > 0:
        worst = float(residuals[:wanted].max() / values[0])
        if worst <= RESIDUAL or (worst > last / 2 and worst <= 1e3 * RESIDUAL):
            break
        if worst > last / 10:
            low /= 2
        last = worst
        high = max(float(values[-1]), 1e-9 * float(values[0]))
        block = _filtered(times, vectors, min(low, high / 2) if low >= high else low, high, DEGREE)
        values, vectors, residuals = _ritz(block, times(block))
    return values[:wanted], vectors[:, :wanted]


def fit_whitening(table: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all rows of `table` (see `on_grid`); None if there is no row or no variance."""
    centre = _centre(table)
    if not centre.count:
        return None
    total = _summed(table, lambda rows: np.array([np.square(centre.centred(rows)).sum()]), "double")[0] / centre.count
    if total == 0:
        return None
    times = lambda block: _times_covariance(table, centre, block)
    variances, axes = leading_directions(times, len(centre.sums), min(components, len(centre.sums)))
    some = variances > LEAST_SHARE * total
    variances, axes = variances[some], axes[:, some]
    scaled = axes / np.sqrt(variances)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(variances))).max())
    return Whitening(centre, axes, variances, total, error)


def _square_sums(deviations: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row."""
    if not deviations.size or float(np.abs(deviations).max()) ** 2 * deviations.shape[1] < 2.0**62:
        return pa.array(np.square(deviations).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in deviations.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Whitened coordinates of every usable vector of `vectors` (vec_id, embedding).

    Returns vec_id, n (vectors fitted), deviation (the exact squared distance
    from the mean on the grid, times n squared), whitened (up to `components`
    coordinates, that of the largest variance first), explained (each one's share of all
    variance) and identity_error (the largest difference between the
    covariance of the coordinates and the identity matrix).

    See `on_grid` for the vectors left out. Repeated rows count, and are
    returned, each. Directions without variance have no coordinate: equal
    vectors have none at all. An empty table gives no rows. Other
    columns are ignored.
    """
    table = on_grid(vectors, grid)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    model = fit_whitening(table, components)
    if model is None:
        nothing = F.array().cast("array<double>")
        return table.select(
            "vec_id", F.lit(table.count()).cast("long").alias("n"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
            nothing.alias("whitened"), nothing.alias("explained"), F.lit(0.0).alias("identity_error"),
        )
    scaled = model.axes / np.sqrt(model.variances)
    explained = (model.variances / model.total_variance).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            deviations = model.centre.deviations(_rows(batch.column(1)))
            found = (deviations / model.centre.count) @ scaled
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(batch), model.centre.count)),
                    _square_sums(deviations),
                    pa.ListArray.from_arrays(ends, pa.array(found.ravel())),
                    pa.array([explained] * len(batch), pa.list_(pa.float64())),
                    pa.array(np.full(len(batch), model.identity_error)),
                ],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return table.mapInArrow(run, schema)
