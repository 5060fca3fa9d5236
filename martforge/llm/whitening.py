"""Whitening of embeddings: uncorrelated components of equal variance.

Tasks add up centred products of the vectors, so only a matrix with one row for
each dimension reaches Spark's driver, whatever the number of vectors.  Its leading
eigenvalues and eigenvectors are found there, and every task then projects its own
vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.sources.storage import freeze

#: Eigenvalues closer than this share of the largest form a cluster, whose vectors are kept at right angles.
CLUSTER = 1e-3
#: Components with a smaller share of the largest variance than this have none but rounding errors.
LEAST_SHARE = 1e-12
BISECTIONS = 120
INVERSE_STEPS = 4


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of a symmetric matrix after Householder reflections."""
    rest, basis = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        rest[k + 1:, :] -= 2 * np.outer(mirror, mirror @ rest[k + 1:, :])
        rest[:, k + 1:] -= 2 * np.outer(rest[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each bound: the negative pivots of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(bounds), int), np.ones(len(bounds))
    for i, value in enumerate(diagonal):
        pivot = value - bounds - (beside[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    radius = np.abs(np.concatenate([beside, [0]])) + np.abs(np.concatenate([[0], beside]))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    wanted = len(diagonal) - np.arange(count)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors, one in each row."""
    diagonal, beside, basis = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    scale = np.abs(values).max() or 1.0
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, start = np.zeros((count, len(matrix))), np.random.default_rng(0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            first = k
        vector = start.standard_normal(len(matrix))
        # next to the eigenvalue, as the matrix has no inverse at it
        shifted = band - (value + 4 * np.finfo(float).eps * scale * (1 + k - first)) * np.eye(len(matrix))
        for _ in range(INVERSE_STEPS):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector -= vectors[first:k].T @ (vectors[first:k] @ vector)
                vector /= np.linalg.norm(vector)
        vectors[k] = vector
    return values, vectors @ basis.T


@dataclass
class Whitening:
    """How vectors are centred and projected."""

    #: Different vectors that were learned from, and their sums by dimension.
    count: int
    sums: np.ndarray
    #: Variance along each component, and its share of the whole variance.
    variances: np.ndarray
    explained: np.ndarray
    #: Unit vectors, one in each row.
    components: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors that stand in rows."""
        return centred(vectors, self.count, self.sums) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def whiten(self, vector: Column) -> Column:
        """Whitened coordinates of a vector column, largest variance first; null stays null."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for column in batches:
                known = column.notna()
                found = iter(self.project(np.stack(column[known].to_numpy())) if known.any() else ())
                yield pd.Series([next(found) if k else None for k in known], dtype=object)

        fits = F.when((F.size(vector) == len(self.sums)) & ~_has_gaps(vector), vector)
        return F.pandas_udf(run, "array<double>")(fits.cast("array<double>"))


def centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``vectors`` minus their mean; whole numbers are taken off first, as that loses no digits."""
    near = np.round(sums / max(count, 1))
    return (vectors - near) - (sums - count * near) / max(count, 1)


def _has_gaps(vector: Column) -> Column:
    return F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``rows`` whose vector is not null and holds finite numbers only."""
    return rows.where(F.col(column).isNotNull() & ~_has_gaps(F.col(column)))


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``part`` gives for the vectors of each batch.

    Every task sends one matrix, and each of its rows is added up in a group of its own.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["row", "parts"])

    def of_row(parts: pa.Table) -> pa.Table:
        added = np.stack(parts.column("parts").to_numpy()).sum(axis=0)
        return pa.table({"row": parts.column("row")[:1], "parts": [added]})

    schema = "row long, parts array<double>"
    rows = vectors.mapInArrow(of_task, schema).groupBy("row").applyInArrow(of_row, schema).collect()
    return np.array([row["parts"] for row in sorted(rows, key=lambda row: row["row"])])


def fit_whitening(rows: DataFrame, column: str = "embedding", most: int = 16) -> tuple[Whitening, float]:
    """Learn ``most`` components at most, and measure how far the result is from perfect.

    Each different vector counts once, however many rows repeat it.  The second value is
    the largest absolute entry of the whitened vectors' covariance minus the identity.

    Rows whose vector is null or holds null or infinite entries teach nothing, nor do
    vectors of another length than most rows have.  Directions without variance are no
    components, so an empty table, or one with a single vector, has none.
    """
    usable = usable_vectors(rows.select(F.col(column).cast("array<double>").alias("vector")), "vector")
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None or usual["size"] < 1:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0))), 0.0
    size = usual["size"]
    vectors = freeze(usable.where(F.size("vector") == size).distinct(), "vectors")

    count = vectors.count()
    sums = _summed(vectors, size, lambda part: part.sum(axis=0, keepdims=True))[0]

    def products(part: np.ndarray) -> np.ndarray:
        part = centred(part, count, sums)
        return part.T @ part

    covariance = _summed(vectors, size, products) / count
    values, components = leading_eigenvectors((covariance + covariance.T) / 2, min(most, size))
    varied = values > LEAST_SHARE * np.trace(covariance)
    found = Whitening(count, sums, values[varied], values[varied] / max(np.trace(covariance), 1e-300), components[varied])
    if not varied.any():
        return found, 0.0

    def whitened_products(part: np.ndarray) -> np.ndarray:
        part = found.project(part)
        return part.T @ part

    error = _summed(vectors, size, whitened_products) / count - np.eye(varied.sum())
    return found, float(np.abs(error).max())
