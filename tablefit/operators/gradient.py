"""Fixed-step gradient descent for linear and logistic models.

The recurrence, for t = 1 .. iterations and no early stop::

    eta   = step / sqrt(t)
    g     = mean over the batch of (h(b + w.x) - y) * (1, x)
    (b,w) = (b,w) - eta * g
    (b,w) = sign(b,w) * max(0, |b,w| - l1 * eta)        only with an L1 penalty

h is the identity (least squares) or the logistic function.  Three engines
compute ``g``:

* squared loss over a full batch needs only the second moments of the scaled
  data, gathered in one aggregation; the steps then run on those few numbers
  (or, per group, as column expressions on a table of per-group moments);
* narrow data (a few features) runs one aggregation per step with every term
  spelled out, so each pass is a single code-generated stage;
* wide data and many models at once (hundreds of features, many classes) are
  packed into binary blocks of rows; each task sums ``R^T [1 X]`` over them with
  NumPy, and these model-sized sums are added in stages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col, dot, sigmoid
from tablefit.operators.buckets import BUCKET, draw_rows, in_buckets
from tablefit.operators.partials import merged, slices
from tablefit.operators.scaling import Scaler, deviation
from tablefit.operators.steplog import StepLog
from tablefit.session import iteration_conf

# Blocks of rows that a task holds in Python at a time.
BLOCKS_AT_ONCE = 2


@dataclass(frozen=True)
class DescentSettings:
    iterations: int
    step: float
    loss: str = "squared"  # "squared" or "logistic"
    l1: float = 0.0
    fraction: float = 1.0
    seed: int = 42
    intercept: float = 1.0  # starting intercept

    def __post_init__(self):
        if self.loss not in ("squared", "logistic"):
            raise ValueError(f"unknown loss {self.loss!r}")
        if self.iterations < 0 or self.step <= 0:
            raise ValueError("iterations must be >= 0 and step > 0")
        if not 0.0 < self.fraction <= 1.0:
            raise ValueError("fraction must lie in (0, 1]")


@dataclass(frozen=True)
class Params:
    intercept: float
    weights: tuple[float, ...]

    def as_list(self) -> list[float]:
        return [self.intercept, *self.weights]

    @staticmethod
    def from_list(values: Sequence[float]) -> "Params":
        return Params(float(values[0]), tuple(float(v) for v in values[1:]))

    def cleaned(self) -> "Params":
        """Adding 0.0 turns a -0.0 left by the L1 step into 0.0."""
        return Params(self.intercept + 0.0, tuple(w + 0.0 for w in self.weights))


def _eta(settings: DescentSettings, t: int) -> float:
    return settings.step / math.sqrt(t)


def _apply_step(theta: np.ndarray, grad: np.ndarray, eta: float, l1: float) -> np.ndarray:
    theta = theta - eta * grad
    if l1 > 0.0:
        theta = np.sign(theta) * np.maximum(0.0, np.abs(theta) - l1 * eta)
    return theta


# ---------------------------------------------------------------------------
# Squared loss from second moments
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Moments:
    """Means and second moments of the scaled features z and label zy."""

    n: int
    mean: np.ndarray  # E[z]           (d,)
    cross: np.ndarray  # E[z z^T]      (d, d)
    zy_z: np.ndarray  # E[zy z]        (d,)
    mean_y: float  # E[zy]
    sq_y: float  # E[zy^2]


def descend_moments(m: Moments, settings: DescentSettings, w0: Sequence[float]) -> Params:
    """Full-batch least-squares steps computed from the batch's moments.

    For squared loss the mean gradient is exactly
    ``(b + w.E[z] - E[zy], b E[z] + E[zz^T] w - E[zy z])``.
    """
    b, w = descend_moment_arrays(
        m.mean, m.cross, m.zy_z, np.asarray(m.mean_y, float), settings, np.asarray(w0, dtype=float)
    )
    return Params(float(b), tuple(float(v) for v in w))


def descend_moment_arrays(mean, cross, zy_z, mean_y, settings: DescentSettings, w0):
    """The moment recurrence over a leading batch axis (many groups at once).

    Shapes: ``mean`` (..., d), ``cross`` (..., d, d), ``zy_z`` (..., d),
    ``mean_y`` (...); returns intercepts (...) and weights (..., d).
    """
    if settings.loss != "squared" or settings.fraction != 1.0:
        raise ValueError("moments only describe a full batch under squared loss")
    w = np.broadcast_to(np.asarray(w0, dtype=float), np.shape(zy_z)).copy()
    b = np.full(np.shape(mean_y), settings.intercept, dtype=float)
    for t in range(1, settings.iterations + 1):
        g0 = b + np.einsum("...i,...i->...", w, mean) - mean_y
        g = b[..., None] * mean + np.einsum("...ij,...j->...i", cross, w) - zy_z
        eta = _eta(settings, t)
        b = b - eta * g0
        w = w - eta * g
        if settings.l1 > 0.0:
            b = np.sign(b) * np.maximum(0.0, np.abs(b) - settings.l1 * eta)
            w = np.sign(w) * np.maximum(0.0, np.abs(w) - settings.l1 * eta)
    return b, w


def half_mse_from_moments(m: Moments, p: Params) -> float:
    """``mean((b + w.z - zy)^2) / 2`` expanded over the moments."""
    return float(
        half_mse_arrays(m.mean, m.cross, m.zy_z, np.asarray(m.mean_y), np.asarray(m.sq_y), p.intercept, np.asarray(p.weights))
    )


def half_mse_arrays(mean, cross, zy_z, mean_y, sq_y, b, w):
    value = (
        b * b
        + np.einsum("...i,...ij,...j->...", w, cross, w)
        + sq_y
        + 2 * b * np.einsum("...i,...i->...", w, mean)
        - 2 * b * mean_y
        - 2 * np.einsum("...i,...i->...", w, zy_z)
    )
    return np.maximum(value, 0.0) / 2.0


def moment_aggregates(xs: Sequence[ColumnLike], y: ColumnLike) -> list[Column]:
    """Aggregates from which the scaled moments follow without a second pass.

    Features are scaled by their population deviation and the label by its
    sample deviation; covariances use Spark's numerically stable co-moment
    merge, so large raw values lose no precision.
    """
    d = len(xs)
    aggs = [F.count(F.lit(1))]
    for x in xs:
        aggs += [F.avg(col(x)), deviation(col(x), F.stddev_pop)]
    aggs += [F.avg(col(y)), deviation(col(y), F.stddev_samp)]
    for i in range(d):
        for j in range(i + 1, d):
            aggs.append(F.covar_pop(col(xs[i]), col(xs[j])))
    for x in xs:
        aggs.append(F.covar_pop(col(x), col(y)))
    aggs.append(F.var_pop(col(y)))
    return aggs


def moments_from_row(values: Sequence, d: int) -> tuple[Moments, list[float], list[float], float, float]:
    """Scaled moments plus the raw statistics (means, deviations) they came from."""
    n = int(values[0])
    if n == 0:
        raise ValueError("no rows to fit: the input is empty after cleaning")
    means = [float(values[1 + 2 * j]) for j in range(d)]
    sds = [float(values[2 + 2 * j] or 0.0) for j in range(d)]
    y_mean = float(values[1 + 2 * d])
    y_sd = float(values[2 + 2 * d] or 0.0)
    pos = 3 + 2 * d
    cov = np.zeros((d, d))
    for i in range(d):
        cov[i, i] = sds[i] ** 2
        for j in range(i + 1, d):
            cov[i, j] = cov[j, i] = float(values[pos])
            pos += 1
    cov_xy = np.array([float(values[pos + j]) for j in range(d)])
    var_y = float(values[pos + d])
    inv = np.array([0.0 if s == 0.0 else 1.0 / s for s in sds])
    cross = cov * np.outer(inv, inv)
    for i in range(d):
        cross[i, i] = 1.0 if sds[i] != 0.0 else 0.0
    inv_y = 0.0 if y_sd == 0.0 else 1.0 / y_sd
    moments = Moments(
        n=n,
        mean=np.zeros(d),
        cross=cross,
        zy_z=cov_xy * inv * inv_y,
        mean_y=0.0,
        sq_y=var_y * inv_y * inv_y,
    )
    return moments, means, sds, y_mean, y_sd


# ---------------------------------------------------------------------------
# One pass per step
# ---------------------------------------------------------------------------


def _targets(label: Column, classes: Sequence[int] | None) -> list[Column]:
    if classes is None:
        return [label]
    return [(label == F.lit(c)).cast("double") for c in classes]


def training_table(df: DataFrame, settings: DescentSettings, key_cols: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    """``df`` kept for repeated passes, and the columns that a step draws its rows by.

    Full batches are read from memory; steps on a part of the rows read theirs
    from a table in random buckets.
    """
    if settings.fraction >= 1.0:
        return persisted(df), list(key_cols or [])
    return in_buckets(df, settings.seed, key_cols), [BUCKET, *key_cols]


def _batch(train: DataFrame, settings: DescentSettings, t: int, key_cols: Sequence[str] | None) -> DataFrame:
    if settings.fraction >= 1.0:
        return train
    if not key_cols:
        raise ValueError("a mini-batch needs key columns to draw rows reproducibly")
    return draw_rows(train, settings.fraction, settings.seed + t, key_cols)


def descend_passes(
    train: DataFrame,
    xs: Sequence[ColumnLike],
    label: str,
    settings: DescentSettings,
    w0: Sequence[float] | None = None,
    classes: Sequence[int] | None = None,
    key_cols: Sequence[str] | None = None,
    state: StepLog | None = None,
) -> list[Params]:
    """Narrow data: one code-generated aggregation per step for all models.

    With ``classes`` the models are one-vs-rest, target ``label == c``; all
    classes share each pass over the data.
    """
    d = len(xs)
    k = 1 if classes is None else len(classes)
    theta = np.tile(np.concatenate([[settings.intercept], np.zeros(d) if w0 is None else np.asarray(w0, float)]), (k, 1))
    start = 1
    if state is not None and (saved := state.latest()) is not None:
        start, theta = saved[0] + 1, np.asarray(saved[1]["theta"], dtype=float)
    train = train.select(*[col(x).alias(f"x{j}") for j, x in enumerate(xs)], col(label).alias("y"), *(key_cols or []))
    cols = [f"x{j}" for j in range(d)]
    targets = _targets(F.col("y"), classes)
    with iteration_conf(train.sparkSession):
        theta = _narrow_loop(train, cols, targets, theta, start, settings, key_cols, state)
    return [Params.from_list(theta[c]) for c in range(theta.shape[0])]


def _narrow_loop(train, cols, targets, theta, start, settings, key_cols, state):
    k, d = theta.shape[0], len(cols)
    for t in range(start, settings.iterations + 1):
        # Margins and residuals are projected once per row, then summed; the
        # aggregate only references the projected residual columns.
        resid = []
        for c in range(k):
            m = dot(cols, theta[c, 1:], theta[c, 0])
            h = m if settings.loss == "squared" else sigmoid(m)
            resid.append((h - targets[c]).alias(f"r{c}"))
        scored = _batch(train, settings, t, key_cols).select(*cols, *resid)
        aggs = [F.count(F.lit(1))]
        for c in range(k):
            aggs.append(F.sum(f"r{c}"))
            aggs += [F.sum(F.col(f"r{c}") * F.col(x)) for x in cols]
        row = scored.agg(*aggs).first()
        n = int(row[0])
        if n > 0:
            grad = np.array([float(v) for v in row[1:]]).reshape(k, d + 1) / n
            theta = np.vstack([_apply_step(theta[c], grad[c], _eta(settings, t), settings.l1) for c in range(k)])
        if state is not None:
            state.save(t, {"theta": theta.tolist()})
    return theta


@dataclass(frozen=True)
class LeftOut:
    """For each model, the part of the rows that it must not learn from, and the scaler of its own rows.

    ``column`` holds every row's part.
    """

    column: str
    parts: Sequence[int]
    scalers: Sequence[Scaler]


def descend_wide(
    train: DataFrame,
    features: str,
    label: str,
    width: int,
    settings: DescentSettings,
    classes: Sequence[int] | None = None,
    key_cols: Sequence[str] | None = None,
    state: StepLog | None = None,
    scaler: Scaler | None = None,
    penalties: Sequence[float] | None = None,
    used: np.ndarray | None = None,
    axes: np.ndarray | None = None,
    left_out: LeftOut | None = None,
) -> list[Params]:
    """Wide data or many models: per-task NumPy products over blocks of rows.

    The features are scaled with ``scaler`` and projected on ``axes`` (a row for
    each), if given, and kept as binary blocks, so a step reads them without
    converting every number.  For a block ``X`` each task forms the residuals of
    every model at once and adds ``R^T [1 X]`` into a k x (d + 1) sum; the sums
    of all tasks are added in stages.

    The models are one for each of ``classes`` (target ``label == c``), or one
    for each of ``penalties``, which replace the settings' L1 penalty.  A model
    sees only the features that its row of ``used`` names, if given, and only
    the rows that ``left_out`` leaves it.
    """
    k, d = len(classes or penalties or [0]), width if axes is None else len(axes)
    theta = np.tile(np.concatenate([[settings.intercept], np.zeros(d)]), (k, 1))
    start = 1
    if state is not None and (saved := state.latest()) is not None:
        start, theta = saved[0] + 1, np.asarray(saved[1]["theta"], dtype=float)
    part = F.lit(-1) if left_out is None else F.col(left_out.column)
    base = train.select(F.col(features).alias("features"), F.col(label).cast("double").alias("y"), part.cast("int").alias("part"), *(key_cols or []))
    targets = None if classes is None else np.asarray(classes, dtype=float)
    l1 = np.asarray([settings.l1] * k if penalties is None else penalties, dtype=float)[:, None]
    mask = np.ones((k, d + 1)) if used is None else np.hstack([np.ones((k, 1)), used])
    # What turns the blocks' features into those of a model scaled by its own rows.
    mean, inverse, parts = np.zeros((k, d)), np.ones((k, d)), None
    if left_out is not None:
        mean, inverse = (np.array(v) for v in zip(*[rescaling(scaler, own) for own in left_out.scalers]))
        parts = np.asarray(left_out.parts)
    whole = settings.fraction >= 1.0
    blocks = in_blocks(spread(base), width, scaler, axes).persist(StorageLevel.MEMORY_AND_DISK) if whole else None
    try:
        if whole:
            # Packing takes batches of full size, so it comes before the settings for blocks.
            blocks.count()
        with iteration_conf(train.sparkSession, BLOCKS_AT_ONCE if whole else None):
            for t in range(start, settings.iterations + 1):
                batch = blocks if whole else in_blocks(_batch(base, settings, t, key_cols), width, scaler, axes)
                weights = theta[:, 1:] * inverse
                shift = theta[:, 0] - (weights * mean).sum(axis=1)
                sums = merged(batch, _partial_gradient(shift, weights, settings.loss, targets, parts))
                if sums is not None:
                    n, total = np.maximum(sums[:, :1], 1), sums[:, 1:]
                    grad = np.hstack([total[:, :1], (total[:, 1:] - total[:, :1] * mean) * inverse]) / n
                    new = theta - _eta(settings, t) * grad * mask
                    new = np.where(l1 > 0, np.sign(new) * np.maximum(0.0, np.abs(new) - l1 * _eta(settings, t)), new)
                    theta = np.where(sums[:, :1] > 0, new, theta)
                if state is not None:
                    state.save(t, {"theta": theta.tolist()})
    finally:
        if whole:
            blocks.unpersist()
    return [Params.from_list(row) for row in theta]


def rescaling(shared: Scaler, own: Scaler) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the inverse deviation that ``own`` gives features which ``shared`` has scaled."""
    std, own_std = np.asarray(shared.std), np.asarray(own.std)
    mean = np.where(std == 0.0, 0.0, (np.asarray(own.mean) - np.asarray(shared.mean)) / np.where(std == 0.0, 1.0, std))
    return mean, np.where(own_std == 0.0, 0.0, std / np.where(own_std == 0.0, 1.0, own_std))


def in_blocks(df: DataFrame, width: int, scaler: Scaler | None = None, axes: np.ndarray | None = None) -> DataFrame:
    """The columns features, y and part of up to ``SLICE_ROWS`` rows in one: x BINARY, y and part as arrays.

    The features are scaled and projected first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            x = x if scaler is None else scaler.scale_matrix(x)
            x = x if axes is None else x @ axes.T
            ends = pa.array([0, len(x)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, batch.column(c)) for c in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()), *lists], names=["x", "y", "part"])

    return df.select("features", "y", "part").mapInArrow(pack, "x BINARY, y ARRAY<DOUBLE>, part ARRAY<INT>")


def _partial_gradient(b: np.ndarray, w: np.ndarray, loss: str, classes: np.ndarray | None, parts: np.ndarray | None):
    """A task's row count and summed gradient of each model, in one row for each."""

    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(b), w.shape[1] + 2))
        for batch in batches:
            for i in range(batch.num_rows):
                y = batch.column(1)[i].values.to_numpy(zero_copy_only=False)
                x = np.frombuffer(batch.column(0)[i].as_buffer()).reshape(len(y), -1)
                m = x @ w.T + b
                if loss == "logistic":
                    e = np.exp(-np.abs(m))
                    m = np.where(m >= 0, 1.0, e) / (1.0 + e)
                r = m - (y[:, None] if classes is None else y[:, None] == classes)
                if parts is None:
                    total[:, 0] += len(y)
                else:
                    seen = batch.column(2)[i].values.to_numpy(zero_copy_only=False)[:, None] != parts
                    r = np.where(seen, r, 0.0)
                    total[:, 0] += seen.sum(axis=0)
                total[:, 1] += r.sum(axis=0)
                total[:, 2:] += r.T @ x
        return total

    return part


def persisted(df: DataFrame) -> DataFrame:
    """Keep a training table in memory (spilling to disk) for repeated passes.

    A table with fewer files than the cluster has cores (a small table stored
    as one file) is first spread over all cores, since every later
    pass runs one task per partition; a large table keeps its partitions.
    The lineage is a scan plus a projection, so a lost executor's blocks are
    recomputed from the source; no lineage grows across steps.
    """
    return spread(df).persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt to every core when its tables have fewer files than the cluster has cores.

    Files are counted, since counting partitions would run the plan's shuffles.
    Rows in memory, which no file is read for, stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(df.inputFiles()) < cores else df


__all__ = [
    "DescentSettings",
    "Moments",
    "Params",
    "descend_moments",
    "descend_passes",
    "descend_wide",
    "half_mse_from_moments",
    "moment_aggregates",
    "moments_from_row",
    "persisted",
]
