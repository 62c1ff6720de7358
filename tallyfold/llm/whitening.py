"""Whitening of vectors: uncorrelated components of equal variance, strongest first.

Spark adds up the sums of all vectors and then their centred scatter. That one
square matrix is factored by a pivoted Cholesky decomposition, and one-sided
Jacobi rotations make the columns of the triangular factor orthogonal. The
norms of the rotated columns give the eigenvalues of the covariance, and the
columns at unit length are its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sweeps of rotations after which the columns are taken as they are; ten are usual.
SWEEPS = 60


@dataclass
class Whitening:
    """Sums and covariance of ``n`` vectors; column k of ``components`` belongs to ``variances[k]``."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that each component has."""
        return self.variances / np.trace(self.covariance)

    def first(self, count: int) -> Whitening:
        """The same with the strongest ``count`` components alone."""
        return Whitening(self.n, self.sums, self.covariance, self.variances[:count], self.components[:, :count])


def is_whole(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, its columns chosen by the largest remaining diagonal entry.

    Triangular but for the order of its rows. It has one column per independent
    dimension, so constant and repeated dimensions add none.
    """
    rest, columns = np.diag(matrix).copy(), []
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    open_rows = np.ones(len(matrix), bool)
    while open_rows.any():
        pivot = np.flatnonzero(open_rows)[np.argmax(rest[open_rows])]
        if rest[pivot] <= least:
            break
        open_rows[pivot] = False
        column = np.where(open_rows, matrix[:, pivot] - factor @ factor[pivot], 0) / np.sqrt(rest[pivot])
        column[pivot] = np.sqrt(rest[pivot])
        columns.append(column)
        factor = np.stack(columns, 1)
        rest -= column**2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the product with the transpose stays the same.

    Each round rotates disjoint pairs together, and a sweep of rounds meets every pair once.
    """
    rank = factor.shape[1]
    u = np.pad(factor, ((0, 0), (0, rank % 2)))
    order = np.arange(u.shape[1])
    half = len(order) // 2
    for _ in range(SWEEPS if half else 0):
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            a, b = u[:, left], u[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skew = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                zeta = (bb - aa) / (2 * np.where(skew, ab, 1))
                tangent = np.where(skew, np.copysign(1, zeta) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
                cosine = 1 / np.hypot(1, tangent)
                u[:, left], u[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    return u[:, np.argsort(-(u * u).sum(0), kind="stable")[:rank]]


def _added_up(vectors: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(rows)`` over all blocks of rows: each task adds up its own, Spark adds up the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select(F.col(vector).cast("array<double>")).mapInArrow(run, "cell long, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return found["value"].to_numpy()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred_covariance(vectors: DataFrame, vector: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``; the mean is taken off before anything is multiplied."""
    mean = sums / n

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ centred

    return _added_up(vectors, vector, scatter).reshape(len(sums), len(sums)) / n


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is whole and has the most common length (of equally common ones the greatest)."""
    rows = vectors.where(is_whole(vector) & (F.size(vector) > 0))
    size = F.size(vector).alias("size")
    usual = rows.groupBy(size).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def fit_whitening(vectors: DataFrame, vector: str) -> Whitening:
    """Fit on all rows of ``vectors``, which have whole vectors of one length (see ``usable``).

    Repeated rows count as often as they occur. Without rows, or where all
    vectors are equal, there are no components. The driver holds one square
    matrix of the number of dimensions, whatever the number of rows.
    """
    moments = _added_up(vectors, vector, lambda rows: np.append(rows.sum(0), len(rows)))
    if not len(moments):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    n, sums = int(moments[-1]), moments[:-1]
    covariance = centred_covariance(vectors, vector, n, sums)
    rotated = orthogonal_columns(cholesky(covariance))
    variances = (rotated**2).sum(0)
    return Whitening(n, sums, covariance, variances, rotated / np.sqrt(variances))


def whiten(vectors: DataFrame, vector: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """All columns of ``vectors`` and ``name``, the whitened vector; a column of that name is replaced.

    Rows whose vector is missing, not whole or of another length get null.
    """
    mean, scaled = model.sums / max(model.n, 1), model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(rows: pa.Array) -> pa.Array:
        there = rows.drop_null()
        found = (_matrix(there) - mean) @ scaled if len(there) else np.zeros((0, scaled.shape[1]))
        sizes = np.where(rows.is_valid().to_numpy(zero_copy_only=False), scaled.shape[1], 0)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=rows.is_null())

    fits = is_whole(vector) & (F.size(vector) == len(model.sums)) & F.lit(len(model.sums) > 0)
    return vectors.withColumn(name, project(F.when(fits, F.col(vector).cast("array<double>"))))


def whitened_components(vectors: DataFrame, key: str, vector: str, count: int = 32) -> DataFrame:
    """One row per usable vector of whole numbers and component, up to ``count`` components.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum
    of all, exact, or null where it is too great for a long. ``explained`` is the
    component's share of the variance. ``identity_error`` tells how far the
    covariance of the results, measured on all rows, is from the identity.
    """
    rows = usable(vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")), "vector")
    rows = rows.withColumn("vector", F.col("vector").cast("array<bigint>"))
    model = fit_whitening(rows, "vector").first(count)
    found = whiten(rows, "vector", model)
    error = 0.0
    if len(model.variances):
        measured = centred_covariance(found, "whitened", model.n, _added_up(found, "whitened", lambda r: r.sum(0)))
        error = float(np.abs(measured - np.eye(len(measured))).max())
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: x * F.lit(model.n) - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (
        found.select("id", deviation.alias("deviation"), "whitened")
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(key),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
