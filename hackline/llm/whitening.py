"""Whitening of embeddings, with the spectrum of their covariance cut into slices.

Spark gathers the sums and the covariance of all vectors, which are small
whatever the number of rows. The signs of the pivots of LDLᵀ tell how many
eigenvalues lie above a shift, so bisection isolates each leading eigenvalue in
an interval of its own. From there Rayleigh quotient iteration finds the eigenvector,
tripling its right digits in each step, and the counts on both sides of the
result certify which eigenvalue it is.

Entries are rounded down to multiples of 1/64 first. So sums over any number of
vectors are exact, and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: An entry c becomes the whole number floor(SCALE * c) + OFFSET, and beyond this bound the bound.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 1 << 45
COMPONENTS = 32
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` has learnt from ``n`` vectors. Column k of ``axes`` is the unit vector of component k + 1."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Whole-number rows less the mean, in double precision."""
        whole, rest = np.divmod(self.sums, self.n)
        return (rows - whole) - rest / self.n

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes / np.sqrt(self.variances)


# -- eigenvectors of a covariance matrix ----------------------------------------

def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        u = a[k + 1:, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        if size := np.linalg.norm(u):
            u /= size
            a[k + 1:, k:] -= 2 * np.outer(u, u @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def _above(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of LDLᵀ of the shifted matrix."""
    tiny = EPS * max(np.abs(diagonal).max(), np.sqrt(squares.max(initial=0)), np.finfo(float).tiny)
    pivot = np.ones_like(shifts)
    count = np.zeros(len(shifts), int)
    for a, b in zip(diagonal, [0.0, *squares]):
        pivot = a - shifts - b / pivot
        pivot = np.where(np.abs(pivot) < tiny * EPS, -tiny * EPS, pivot)
        count += pivot > 0
    return count


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out, so there may be fewer
    than ``most``. Equal eigenvalues get vectors at right angles to each other.
    """
    size = len(matrix)
    if not size or not np.trace(matrix) > 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, squares = _tridiagonal(matrix)
    top = np.abs(matrix).sum(1).max()  # no eigenvalue is greater
    noise = 8 * size * EPS * top
    count = min(most, int(_above(diagonal, squares, np.array([4 * noise]))[0]))
    number = np.arange(count)  # eigenvalue k has k others above it
    low, high = np.full(count, 4 * noise), np.full(count, top * (1 + 8 * EPS))
    values, axes = np.zeros(count), np.zeros((size, count))

    def halve() -> None:
        middle = (low + high) / 2
        over = _above(diagonal, squares, middle) > number
        low[over], high[~over] = middle[over], middle[~over]

    def alone() -> np.ndarray:
        return (_above(diagonal, squares, low) == number + 1) & (_above(diagonal, squares, high) == number)

    # Equal eigenvalues never part; their intervals shrink to rounding error instead.
    while not (alone() | (high - low < noise)).all():
        halve()
    for k in range(count):
        while True:
            value, change = (low[k] + high[k]) / 2, np.inf
            axis = np.random.default_rng(k).standard_normal(size)
            for _ in range(12):
                # The first solve stays at the middle of the interval, the later ones follow the quotient.
                try:
                    axis = np.linalg.solve(matrix - value * np.eye(size), axis)
                except np.linalg.LinAlgError:
                    axis = np.linalg.solve(matrix - (value + noise) * np.eye(size), axis)
                for _ in range(2):
                    axis -= axes[:, :k] @ (axes[:, :k].T @ axis)
                    axis /= np.linalg.norm(axis)
                value = axis @ matrix @ axis
                before, change = change, np.linalg.norm(matrix @ axis - value * axis)
                if change < noise and change >= before / 2:
                    break
            # The counts on both sides certify the number of the eigenvalue found.
            over = _above(diagonal, squares, np.array([value - 2 * noise, value + 2 * noise]))
            if change < noise and over[0] > k >= over[1]:
                break
            if high[k] - low[k] < noise / 8:
                raise ArithmeticError(f"component {k + 1} cannot be told from its neighbours")
            halve()  # it ran to a neighbour: start closer
        values[k], axes[:, k] = value, axis
    return values, axes


# -- passes over the vectors ----------------------------------------------------

def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    def bad(c):
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    return vectors.where((F.size(F.coalesce(F.col(f"`{column}`"), F.array())) > 0) & ~F.exists(f"`{column}`", bad))


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1) + OFFSET


def _sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of vectors of the most frequent length, and the sum of each of their entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(size):
                rows = _whole(batch.column(0).filter(pa.array(size == length)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(length, length), pa.int32()), pa.array(np.arange(length), pa.int32()),
                     pa.array(np.full(length, len(rows)), pa.int64()), pa.array(rows.sum(0))],
                    ["length", "entry", "n", "total"])

    found = (vectors.select(f"`{column}`").mapInArrow(run, "length int, entry int, n bigint, total bigint")
             .groupBy("length", "entry").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
             .groupBy("length", "n").agg(F.array_sort(F.collect_list(F.struct("entry", "total"))).alias("sums"))
             .orderBy(F.desc("n"), F.desc("length")).first())
    if not found:
        return 0, np.zeros(0, np.int64)
    return found["n"], np.array([int(s["total"]) for s in found["sums"]])


def _products(vectors: DataFrame, column: str, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the products of every two entries of ``centred(vector)``."""
    across, down = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(_whole(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(across)), pa.int32()), pa.array(total[across, down])],
                                         ["place", "total"])

    found = (vectors.select(f"`{column}`").mapInArrow(run, "place int, total double")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    place, matrix = found["place"].to_numpy(), np.zeros((width, width))
    matrix[across[place], down[place]] = matrix[down[place], across[place]] = found["total"].to_numpy()
    return matrix


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the leading components of all vectors, and measure how white they make them.

    Rows count with their repeats. Vectors that are null or empty, hold null or
    non-finite entries or have another length than most are left out. Without
    vectors, or if all are equal, there are no components.
    """
    usable = _usable(vectors, column)
    n, sums = _sums(usable, column)
    plain = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not n:
        return plain
    usable = usable.where(F.size(f"`{column}`") == len(sums))
    covariance = _products(usable, column, len(sums), plain.centred) / n
    variances, axes = leading_eigenvectors(covariance, components)
    model = Whitening(n, sums, axes, variances, float(np.trace(covariance)))
    if not len(variances):
        return model
    white = _products(usable, column, len(variances), model.project) / n
    return Whitening(n, sums, axes, variances, model.total_variance, float(np.abs(white - np.eye(len(white))).max()))


def whiten(vectors: DataFrame, model: Whitening, keep: Sequence[str] = ("vec_id",), column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its place along that component, with mean 0 and variance 1.

    Adds ``component`` (from 1), ``n`` (vectors the model was fitted to),
    ``deviation`` (the squared distance from their mean, times n², in the whole
    numbers of this module; null if it needs more than 63 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity). Vectors
    that ``fit`` leaves out have no rows. An added column takes the place of a kept one of its name.
    """
    added = StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    kept = [c for c in keep if c.lower() not in added.fieldNames()]
    source = (_usable(vectors, column).where(F.size(f"`{column}`") == len(model.sums))
              .select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias("_vector")))
    count = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole(batch.column(len(kept)))
            far = rows * model.n - model.sums
            fits = (far.astype(float) ** 2).sum(1) < 2.0 ** 63
            deviation = np.where(fits, (far ** 2).sum(1), 0)
            again = np.repeat(np.arange(len(rows)), count)
            number = np.tile(np.arange(count), len(rows))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(again)) for c in batch.columns[:-1]), pa.array(number + 1, pa.int32()),
                 pa.array(np.full(len(again), model.n), pa.int64()), pa.array(deviation[again], mask=~fits[again]),
                 pa.array(model.project(rows).ravel()), pa.array((model.variances / (model.total_variance or 1))[number]),
                 pa.array(np.full(len(again), model.identity_error))],
                [*kept, *added.fieldNames()])

    return source.mapInArrow(run, StructType([*source.schema[:len(kept)], *added]))
