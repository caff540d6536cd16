"""Frozen linear, logistic and one-vs-rest models, applied as projections.

Scoring never shuffles: a model's weights and scaling statistics are literals
in a projection that Catalyst plans together with the rest of the query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.vectors import ColumnLike, argmax, col, dot, sigmoid
from tablefit.operators.gradient import Params
from tablefit.operators.partials import SLICE_ROWS
from tablefit.operators.scaling import Scaler


def _scaled(xs: Sequence[ColumnLike], scaler: Scaler | None) -> list[Column]:
    return scaler.scale(xs) if scaler is not None else [col(x).cast("double") for x in xs]


@dataclass(frozen=True)
class LinearModel:
    """``b + w.z`` with z the scaled features; predictions back in label units."""

    params: Params
    scaler: Scaler | None = None
    label_scaler: Scaler | None = None

    def margin(self, xs: Sequence[ColumnLike]) -> Column:
        return dot(_scaled(xs, self.scaler), self.params.weights, self.params.intercept)

    def predict(self, xs: Sequence[ColumnLike]) -> Column:
        m = self.margin(xs)
        if self.label_scaler is None:
            return m
        return m * F.lit(self.label_scaler.std[0]) + F.lit(self.label_scaler.mean[0])

    def margin_value(self, values: Sequence[float]) -> float:
        z = self.scaler.scale_values(values) if self.scaler is not None else list(values)
        return self.params.intercept + sum(w * v for w, v in zip(self.params.weights, z))

    def predict_value(self, values: Sequence[float]) -> float:
        m = self.margin_value(values)
        return m if self.label_scaler is None else self.label_scaler.unscale_value(m)

    def to_df(self, spark: SparkSession) -> DataFrame:
        """One row per term: the intercept as term -1, then each weight."""
        rows = [(-1, self.params.intercept)] + list(enumerate(self.params.weights))
        schema = T.StructType([T.StructField("term", T.IntegerType()), T.StructField("weight", T.DoubleType())])
        return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    """Binary classifier: probability ``1 / (1 + e^-m)``, decision ``m >= 0``."""

    def probability(self, xs: Sequence[ColumnLike]) -> Column:
        return sigmoid(self.margin(xs))

    def decision(self, xs: Sequence[ColumnLike]) -> Column:
        # Margins are compared, not rounded probabilities: a margin of 0 admits.
        m = self.margin(xs)
        return F.when(m.isNotNull(), (m >= F.lit(0.0)).cast("int"))

    def probability_value(self, values: Sequence[float]) -> float:
        m = self.margin_value(values)
        return 1.0 / (1.0 + math.exp(-m)) if m >= 0 else math.exp(m) / (1.0 + math.exp(m))

    def decision_value(self, values: Sequence[float]) -> int:
        return int(self.margin_value(values) >= 0.0)


@dataclass(frozen=True)
class OneVsRestModel:
    """One logistic model per class over a fixed-width array of features."""

    classes: tuple[int, ...]
    models: tuple[Params, ...]
    scaler: Scaler | None = None

    def margins(self, features: ColumnLike) -> Column:
        """Array of every class's margin, in class order.

        Null when the features are null, of another width or hold a null or
        NaN.  Scaling and all k dot products run as one NumPy matrix product
        per Arrow batch: the k x d weights would otherwise be k x d
        interpreted lambda calls per row.
        """
        weights = np.array([p.weights for p in self.models], dtype=float)
        intercepts = np.array([p.intercept for p in self.models], dtype=float)
        return scaled_products(features, weights, intercepts, self.scaler)

    def predict_class(self, margins: ColumnLike) -> Column:
        """Class with the largest margin; the lowest class id wins ties."""
        m = col(margins)
        ordered = sorted(range(len(self.classes)), key=lambda i: self.classes[i])
        by_class = [F.element_at(m, i + 1) for i in ordered]
        lookup = F.array(*[F.lit(self.classes[i]) for i in ordered])
        return F.element_at(lookup, argmax(by_class) + 1)

    def to_df(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("class_id", T.IntegerType()),
                T.StructField("intercept", T.DoubleType()),
                T.StructField("weights", T.ArrayType(T.DoubleType())),
            ]
        )
        rows = [(int(c), float(p.intercept), [float(v) for v in p.weights]) for c, p in zip(self.classes, self.models)]
        return spark.createDataFrame(rows, schema)


def scaled_products(
    features: ColumnLike, weights: np.ndarray, intercepts: np.ndarray | None = None, scaler: Scaler | None = None
) -> Column:
    """Array ``b + W z`` per row, with ``z`` the scaled features (0 for a zero deviation).

    One NumPy product for every thousand rows.  Null when the features are null, of
    another width than ``W`` or hold a null or NaN.
    """
    k, width = weights.shape
    shift = np.zeros(k) if intercepts is None else intercepts

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def products(rows: pa.Array) -> pa.Array:
        out, known = np.zeros((len(rows), k)), np.zeros(len(rows), bool)
        for start in range(0, len(rows), SLICE_ROWS):
            some = rows.slice(start, SLICE_ROWS)
            fits = pc.fill_null(pc.equal(pc.list_value_length(some), width), False)
            x = some.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            at = start + np.flatnonzero(fits.to_numpy(zero_copy_only=False))
            out[at] = (x if scaler is None else scaler.scale_matrix(x)) @ weights.T + shift
            known[at] = ~np.isnan(x).any(axis=1)
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * k)
        return pa.ListArray.from_arrays(offsets, pa.array(out.ravel()), mask=pa.array(~known))

    return products(col(features))
