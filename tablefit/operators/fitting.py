"""Table-level fits: scale, train and evaluate in as few passes as possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col
from tablefit.operators.gradient import (
    DescentSettings,
    Params,
    descend_moments,
    descend_passes,
    half_mse_from_moments,
    moment_aggregates,
    moments_from_row,
    training_table,
)
from tablefit.operators.models import LinearModel, LogisticModel
from tablefit.operators.scaling import Scaler, fit_scaler
from tablefit.operators.steplog import StepLog


@dataclass(frozen=True)
class LinearFit:
    model: LinearModel
    n_rows: int
    half_mse: float


def fit_linear_scaled(
    df: DataFrame,
    xs: Sequence[ColumnLike],
    y: ColumnLike,
    settings: DescentSettings,
    w0: Sequence[float] | None = None,
) -> LinearFit:
    """Scaled least squares by fixed-step full-batch gradient descent.

    Features are scaled by population deviations, the label by its sample
    deviation.  One aggregation gathers the statistics and second moments;
    the steps and the training half-MSE follow from those numbers.
    """
    row = df.agg(*moment_aggregates(xs, y)).first()
    moments, means, sds, y_mean, y_sd = moments_from_row(list(row), len(xs))
    w0 = [0.0] * len(xs) if w0 is None else list(w0)
    params = descend_moments(moments, settings, w0)
    model = LinearModel(params, Scaler(tuple(means), tuple(sds)), Scaler((y_mean,), (y_sd,)))
    return LinearFit(model, moments.n, half_mse_from_moments(moments, params))


def fit_linear_minibatch(
    df: DataFrame,
    xs: Sequence[ColumnLike],
    y: ColumnLike,
    settings: DescentSettings,
    key_cols: Sequence[str],
    w0: Sequence[float] | None = None,
) -> LinearFit:
    """Scaled least squares where each step sees a fresh seeded sample of rows."""
    stats = fit_scaler(df, xs, y)
    rows = df.select(
        *[z.alias(f"z{j}") for j, z in enumerate(stats.features.scale(xs))],
        stats.label.scale([y])[0].alias("zy"),
        *key_cols,
    )
    train, key_cols = training_table(rows, settings, key_cols)
    try:
        cols = [f"z{j}" for j in range(len(xs))]
        params = descend_passes(train, cols, "zy", settings, w0, key_cols=key_cols)[0]
        model = LinearModel(params, stats.features, stats.label)
        half = train.agg(F.avg(F.pow(F.col("zy") - _margin(cols, params), 2)) / 2).first()[0]
    finally:
        train.unpersist()
    return LinearFit(model, stats.n, float(half))


@dataclass(frozen=True)
class LogisticFit:
    model: LogisticModel
    n_rows: int
    error_rate: float


def fit_logistic_scaled(
    df: DataFrame,
    xs: Sequence[ColumnLike],
    y: ColumnLike,
    settings: DescentSettings,
    key_cols: Sequence[str] | None = None,
    state: StepLog | None = None,
) -> LogisticFit:
    """Scaled logistic regression by fixed-step gradient descent.

    The input is computed once into a persisted table of raw features and
    label; the scaler is fitted on it, and every step (and the final error
    pass) scales inside its own projection, so no pass recomputes the
    input's scan or shuffles.
    """
    raw = [f"x{j}" for j in range(len(xs))]
    rows = df.select(
        *[col(x).alias(name) for x, name in zip(xs, raw)],
        col(y).cast("double").alias("y"),
        *(key_cols or []),
    )
    train, key_cols = training_table(rows, settings, key_cols)
    try:
        stats = fit_scaler(train, raw)
        zs = stats.features.scale(raw)
        params = descend_passes(train, zs, "y", settings, key_cols=key_cols, state=state)[0]
        if settings.l1 > 0:
            params = params.cleaned()
        decision = (LinearModel(params).margin(zs) >= F.lit(0.0)).cast("double")
        wrong = train.agg(F.avg((decision != F.col("y")).cast("double"))).first()[0]
    finally:
        train.unpersist()
    return LogisticFit(LogisticModel(params, stats.features), stats.n, float(wrong))


def _margin(cols: Sequence[str], p: Params) -> Column:
    return LinearModel(p).margin(cols)


def error_rate(df: DataFrame, decision: Column, label: ColumnLike) -> DataFrame:
    """n_rows, n_wrong and their ratio (null when there are no rows)."""
    wrong = (decision.cast("double") != col(label).cast("double")).cast("long")
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(wrong), F.lit(0)).alias("n_wrong")).select(
        "n_rows",
        "n_wrong",
        F.when(F.col("n_rows") > 0, F.col("n_wrong") / F.col("n_rows")).alias("error_rate"),
    )
