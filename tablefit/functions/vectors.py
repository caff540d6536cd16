"""Column expressions over small vectors.

Narrow vectors are spelled out term by term so that every expression stays
inside whole-stage code generation; array lambdas are only used where the
width is not known when the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(xs: Sequence[ColumnLike], ws: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + sum(w_j * x_j)`` with the weights as literals."""
    if len(xs) != len(ws):
        raise ValueError(f"{len(xs)} columns but {len(ws)} weights")
    expr = F.lit(float(intercept))
    for x, w in zip(xs, ws):
        expr = expr + col(x) * F.lit(float(w))
    return expr


def sigmoid(m: ColumnLike) -> Column:
    """Logistic function evaluated without overflow for large ``|m|``."""
    m = col(m)
    e = F.exp(-F.abs(m))
    return F.when(m >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))


def squared_distance(xs: Sequence[ColumnLike], centre: Sequence[float]) -> Column:
    expr = F.lit(0.0)
    for x, c in zip(xs, centre):
        d = col(x) - F.lit(float(c))
        expr = expr + d * d
    return expr


def argmin(exprs: Sequence[Column]) -> Column:
    """0-based index of the smallest value; the lowest index wins ties."""
    return _arg_best(exprs, lambda a, b: a < b)


def argmax(exprs: Sequence[Column]) -> Column:
    """0-based index of the largest value; the lowest index wins ties."""
    return _arg_best(exprs, lambda a, b: a > b)


def _arg_best(exprs: Sequence[Column], better) -> Column:
    arr = F.array(*exprs)
    best = F.array_min(arr) if better(0, 1) else F.array_max(arr)
    # array_position is 1-based and returns the first match: the lowest index.
    return (F.array_position(arr, best) - 1).cast("int")


def seeded_uniform(seed: int, *keys: ColumnLike) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed and the row's key.

    The first 32 bits of ``md5('<seed>:<key>')`` divided by 2^32, so a row's
    draw does not depend on partitioning, order or the other rows.
    """
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.coalesce(col(k).cast("string"), F.lit("")))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def all_finite(xs: Sequence[ColumnLike]) -> Column:
    """True when every column is non-null and finite."""
    cond = F.lit(True)
    for x in xs:
        c = col(x)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond
