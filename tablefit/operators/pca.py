"""Covariance and principal components of a fixed-width array column.

Each task sums centred products with NumPy over Arrow batches, and the d x d
blocks are added in stages (see ``partials``).  Only the d x d result reaches
the driver, where a symmetric eigendecomposition of model size runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col
from tablefit.operators.partials import merged, slices


def covariance_matrix(df: DataFrame, array_col: str, width: int, means: Sequence[float], n: int) -> np.ndarray:
    """Sample covariance (divide by n - 1) of all position pairs.

    ``means`` are the per-position means of the same rows.
    """
    if n < 2:
        raise ValueError("a sample covariance needs at least two rows")
    mu = np.asarray(means, dtype=float)

    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((width, width))
        for batch in slices(batches):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width) - mu
            total += x.T @ x
        return total

    return merged(df.select(array_col), part) / (n - 1)


def covariance_table(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """The matrix as a table ``i, j, cov`` of its d(d + 1)/2 pairs i <= j."""
    i, j = np.triu_indices(len(matrix))
    return spark.createDataFrame(pa.table({"i": i.astype(np.int32), "j": j.astype(np.int32), "cov": matrix[i, j]}))


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its first entry larger than 1e-9 in size is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        big = np.nonzero(np.abs(out[:, c]) > 1e-9)[0]
        if big.size and out[big[0], c] < 0:
            out[:, c] = -out[:, c]
    return out


@dataclass(frozen=True)
class Components:
    eigenvalues: np.ndarray  # all, descending
    vectors: np.ndarray  # columns, same order

    def leading(self, k: int) -> "Components":
        return Components(self.eigenvalues[:k], self.vectors[:, :k])


def decompose(matrix: np.ndarray, by_magnitude: bool = False) -> Components:
    """Eigenpairs in descending order (of size, when ``by_magnitude``)."""
    if not np.all(np.isfinite(matrix)):
        raise ValueError("the covariance holds non-finite values")
    vals, vecs = np.linalg.eigh(matrix)
    order = np.argsort(-np.abs(vals) if by_magnitude else -vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    if vals.size == 0 or np.max(np.abs(vals)) == 0.0:
        raise ValueError("all variance is zero: there are no principal components")
    return Components(vals, sign_fixed(vecs))


def retained_profile(eigenvalues: np.ndarray, loss: float = 0.01, rel_zero: float = 1e-9):
    """Cumulative share of variance and the fewest components losing at most ``loss``.

    Eigenvalues below ``rel_zero`` times the largest count as 0.
    """
    vals = np.asarray(eigenvalues, dtype=float).copy()
    top = vals.max() if vals.size else 0.0
    if top <= 0.0:
        raise ValueError("all eigenvalues are zero")
    vals[vals < rel_zero * top] = 0.0
    retained = np.cumsum(vals) / vals.sum()
    chosen = int(np.argmax(1.0 - retained <= loss + 1e-15))
    return vals, retained, chosen


def project(features: ColumnLike, components: np.ndarray) -> Column:
    """Array of dot products of a row with each component (columns of ``components``)."""
    comps = F.array(*[F.array(*[F.lit(float(v)) for v in components[:, c]]) for c in range(components.shape[1])])
    x = col(features)
    return F.transform(comps, lambda u: F.aggregate(F.zip_with(u, x, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))


def components_df(spark: SparkSession, comps: Components) -> DataFrame:
    rows = [(i + 1, float(comps.eigenvalues[i]), [float(v) for v in comps.vectors[:, i]]) for i in range(comps.eigenvalues.size)]
    return spark.createDataFrame(rows, "component INT, eigenvalue DOUBLE, loadings ARRAY<DOUBLE>")
