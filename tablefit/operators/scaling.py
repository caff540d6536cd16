"""Column statistics and standard scaling.

Features are scaled with the population deviation (divide by n); a regression
label with the sample deviation (divide by n - 1).  A zero deviation scales to
0 rather than failing, everywhere: in fitting and in scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.functions.vectors import ColumnLike, col
from tablefit.operators.partials import merged, merged_moments, moments, slices


@dataclass(frozen=True)
class Scaler:
    """Frozen per-column means and deviations, applied as literals."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    @property
    def width(self) -> int:
        return len(self.mean)

    def scale(self, xs: Sequence[ColumnLike]) -> list[Column]:
        """``(x - mean) / std``; 0 where the deviation is 0; null stays null."""
        self._check(xs)
        out = []
        for x, m, s in zip(xs, self.mean, self.std):
            c = col(x)
            if s == 0.0:
                out.append(F.when(c.isNotNull(), F.lit(0.0)))
            else:
                out.append((c - F.lit(m)) / F.lit(s))
        return out

    def shift(self, xs: Sequence[ColumnLike]) -> list[Column]:
        """``x - mean / std``: the legacy preparation, a shift and not a z-score."""
        self._check(xs)
        out = []
        for x, m, s in zip(xs, self.mean, self.std):
            c = col(x).cast("double")
            out.append(c if s == 0.0 else c - F.lit(m / s))
        return out

    def scale_values(self, values: Sequence[float]) -> list[float]:
        return [0.0 if s == 0.0 else (v - m) / s for v, m, s in zip(values, self.mean, self.std)]

    def scale_matrix(self, x: np.ndarray) -> np.ndarray:
        """Every row of a matrix scaled; a zero deviation gives 0."""
        std = np.asarray(self.std)
        return np.where(std == 0.0, 0.0, (x - np.asarray(self.mean)) / np.where(std == 0.0, 1.0, std))

    def unscale_value(self, z: float) -> float:
        """Back from scaled to original units (for a one-column label scaler)."""
        return z * self.std[0] + self.mean[0]

    def to_df(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        names = list(names) if names is not None else [str(i) for i in range(self.width)]
        schema = T.StructType(
            [
                T.StructField("column", T.StringType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("sd", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(list(zip(names, self.mean, self.std)), schema)

    def _check(self, xs: Sequence[ColumnLike]) -> None:
        if len(xs) != self.width:
            raise ValueError(f"scaler fitted on {self.width} columns, given {len(xs)}")


@dataclass(frozen=True)
class FittedStats:
    n: int
    features: Scaler
    label: Scaler | None = None


def deviation(x: Column, measure: Callable[[Column], Column]) -> Column:
    """``measure(x)``, and exactly 0 for a constant column, whose partial sums may leave a rounding error.

    A column of NaN has no deviation, so it is not constant.
    """
    least = F.min(x)
    return F.when((least == F.max(x)) & ~F.isnan(least.cast("double")), F.lit(0.0)).otherwise(measure(x))


def fit_scaler(
    df: DataFrame,
    features: Sequence[ColumnLike],
    label: ColumnLike | None = None,
) -> FittedStats:
    """One aggregation: row count, feature means and population deviations,
    and, when a label is given, its mean and sample deviation."""
    aggs = [F.count(F.lit(1))]
    for x in features:
        aggs += [F.avg(col(x)), deviation(col(x), F.stddev_pop)]
    if label is not None:
        aggs += [F.avg(col(label)), deviation(col(label), F.stddev_samp)]
    row = df.agg(*aggs).first()
    return stats_from_row(list(row), len(features), label is not None)


def stats_from_row(values: list, d: int, with_label: bool) -> FittedStats:
    n = int(values[0])
    if n == 0:
        raise ValueError("no rows to fit: the input is empty after cleaning")
    means = tuple(float(values[1 + 2 * j]) for j in range(d))
    stds = tuple(_clean_sd(values[2 + 2 * j]) for j in range(d))
    label = None
    if with_label:
        label = Scaler((float(values[1 + 2 * d]),), (_clean_sd(values[2 + 2 * d]),))
    return FittedStats(n, Scaler(means, stds), label)


def _clean_sd(v) -> float:
    # stddev_samp of a single row is null (0/0); it can scale nothing, so use 0.
    return 0.0 if v is None else float(v)


def array_moments(df: DataFrame, array_col: str) -> np.ndarray | None:
    """Count, mean and summed squared deviations of every position of an array column, as three rows.

    Arrays may differ in length and hold nulls; a position is summarised over
    the rows with a value there.  None for a table without values.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in slices(batches):
            rows = batch.column(0).drop_null()
            lengths = pc.list_value_length(rows).to_numpy(zero_copy_only=False)
            if not lengths.any():
                continue
            flat = rows.flatten()
            x, known = np.zeros((len(rows), lengths.max())), np.arange(lengths.max()) < lengths[:, None]
            x[known] = pc.fill_null(flat.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
            known[known] = flat.is_valid().to_numpy(zero_copy_only=False)
            new = moments(x, known)
            if total is not None:
                width = max(total.shape[1], new.shape[1])
                new = merged_moments(np.stack([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (total, new)]))
            total = new
        return total

    return merged(df.select(array_col), part, merged_moments)


def array_column_stats(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Per-position count, mean and population deviation of an array column, 0-based.

    A NaN or infinite value makes its position's mean and deviation NaN.
    """
    found = array_moments(df, array_col)
    n, mean, squares = np.zeros((3, 0)) if found is None else found
    rows = [(i, int(k), float(m), float(np.sqrt(s / k))) for i, (k, m, s) in enumerate(zip(n, mean, squares)) if k]
    return df.sparkSession.createDataFrame(rows, "idx INT, n BIGINT, mean DOUBLE, sd DOUBLE")


def fit_array_scaler(df: DataFrame, array_col: str, width: int) -> tuple[int, Scaler]:
    """Row count and scaler of an array column whose rows all hold ``width`` values."""
    found = array_moments(df, array_col)
    if found is None:
        raise ValueError("no rows to fit: the input is empty after cleaning")
    if found.shape[1] != width:
        raise ValueError(f"arrays of {found.shape[1]} values, expected {width}")
    return scaler_of(found)


def scaler_of(found: np.ndarray) -> tuple[int, Scaler]:
    """Row count and scaler from the moments of all positions."""
    n, mean, squares = found
    return int(n[0]), Scaler(tuple(map(float, mean)), tuple(map(float, np.sqrt(squares / n))))


def moments_by_part(df: DataFrame, array_col: str, part_col: str, n_parts: int, width: int) -> np.ndarray:
    """The moments of every part's rows (numbered from 0), which all hold ``width`` values: n_parts x 3 x width."""

    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_parts, 3, width))
        for batch in slices(batches):
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
            own = batch.column(1).to_numpy(zero_copy_only=False)
            for i in np.unique(own):
                total[i] = merged_moments(np.stack([total[i], moments(x[own == i])]))
        return np.hstack(total)

    found = merged(df.select(array_col, part_col), part, merged_moments)
    return np.zeros((n_parts, 3, width)) if found is None else np.stack(np.split(found, n_parts, axis=1))


def scale_array(array_col: ColumnLike, scaler: Scaler) -> Column:
    """Scale every position of an array column with literal statistics.

    The statistics travel as two literal arrays and ``zip_with`` applies them,
    so a wide vector does not become hundreds of separate expressions.  A
    null entry stays null and a zero deviation gives 0.
    """
    means = F.array(*[F.lit(m) for m in scaler.mean])
    sds = F.array(*[F.lit(s) for s in scaler.std])
    shifted = F.zip_with(col(array_col), means, lambda x, m: x - m)
    return F.zip_with(shifted, sds, lambda x, s: F.when(s == 0.0, F.lit(0.0)).otherwise(x / s))
