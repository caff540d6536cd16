"""Exact least squares from one aggregation of means and covariances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col
from tablefit.operators.scaling import deviation


@dataclass(frozen=True)
class LeastSquares:
    intercept: float
    weights: tuple[float, ...]
    n_rows: int

    def predict_value(self, values: Sequence[float]) -> float:
        return self.intercept + sum(w * v for w, v in zip(self.weights, values))


def covariance_aggregates(xs: Sequence[ColumnLike], y: ColumnLike, prefix: str = "") -> list[Column]:
    """n, means, and population covariances of the features and the label."""
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias(f"{prefix}n")]
    aggs += [F.avg(col(x)).alias(f"{prefix}mx{i}") for i, x in enumerate(xs)]
    aggs.append(F.avg(col(y)).alias(f"{prefix}my"))
    for i in range(d):
        for j in range(i, d):
            both = F.covar_pop(col(xs[i]), col(xs[j])) if i < j else deviation(col(xs[i]), F.var_pop)
            aggs.append(both.alias(f"{prefix}c{i}_{j}"))
        aggs.append(F.covar_pop(col(xs[i]), col(y)).alias(f"{prefix}cy{i}"))
    aggs.append(deviation(col(y), F.var_pop).alias(f"{prefix}vy"))
    return aggs


@dataclass(frozen=True)
class CovarianceSummary:
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float


def summary_from_row(row, d: int, prefix: str = "") -> CovarianceSummary:
    n = int(row[f"{prefix}n"] or 0)
    if n == 0:
        return CovarianceSummary(0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d), 0.0)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = float(row[f"{prefix}c{i}_{j}"])
    return CovarianceSummary(
        n,
        np.array([float(row[f"{prefix}mx{i}"]) for i in range(d)]),
        float(row[f"{prefix}my"]),
        cov,
        np.array([float(row[f"{prefix}cy{i}"]) for i in range(d)]),
        float(row[f"{prefix}vy"]),
    )


def solve(summary: CovarianceSummary) -> LeastSquares:
    """Normal equations on centred data: ``Cov_xx w = cov_xy``, ``b = ȳ - w.x̄``."""
    if summary.n == 0:
        raise ValueError("no rows to fit: the input is empty after cleaning")
    if np.linalg.matrix_rank(summary.cov_xx) < summary.cov_xx.shape[0] or np.any(np.diag(summary.cov_xx) == 0.0):
        raise ValueError("the features are constant or collinear; least squares has no unique solution")
    w = np.linalg.solve(summary.cov_xx, summary.cov_xy)
    b = summary.mean_y - float(w @ summary.mean_x)
    return LeastSquares(float(b), tuple(float(v) for v in w), summary.n)


def mean_squared_error(summary: CovarianceSummary, fit: LeastSquares) -> float:
    """``mean((y - b - w.x)^2)`` over the rows a summary describes."""
    w = np.asarray(fit.weights)
    bias = summary.mean_y - float(w @ summary.mean_x) - fit.intercept
    var = summary.var_y - 2 * float(w @ summary.cov_xy) + float(w @ summary.cov_xx @ w)
    return max(var, 0.0) + bias * bias
