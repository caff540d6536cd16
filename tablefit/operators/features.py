"""Feature construction: polynomial terms, seeded splits, one-vs-rest expansion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col, seeded_uniform


def polynomial_terms(a: ColumnLike, b: ColumnLike, degree: int) -> list[Column]:
    """All terms ``a^(i-j) * b^j`` for i = 1..degree, j = 0..i, in reverse order.

    The order is fixed because fitted weights are positional: the first term
    is ``b^degree`` and the last is ``a``.  There is no constant term, and
    powers are plain products, so ``0^0`` is 1.
    """
    return _polynomial(col(a).cast("double"), col(b).cast("double"), degree)


def polynomial_values(a: float, b: float, degree: int) -> list[float]:
    """The same terms for one point, computed the same way."""
    return _polynomial(float(a), float(b), degree)


def _polynomial(a, b, degree: int) -> list:
    if degree < 1:
        raise ValueError("degree must be at least 1")

    def power(x, k):
        out = None
        for _ in range(k):
            out = x if out is None else out * x
        return out

    terms = []
    for i in range(1, degree + 1):
        for j in range(i + 1):
            pa, pb = power(a, i - j), power(b, j)
            terms.append(pb if pa is None else pa if pb is None else pa * pb)
    return terms[::-1]


def n_polynomial_terms(degree: int) -> int:
    return degree * (degree + 3) // 2


def random_split(df: DataFrame, fraction: float, seed: int, key: Sequence[ColumnLike]) -> tuple[DataFrame, DataFrame]:
    """Two complementary parts: a row goes left when its seeded draw is <= fraction.

    The draw hashes only the seed and the row's key, so the split does not
    depend on partitioning or on other rows; the parts are disjoint and
    together hold every row.
    """
    u = seeded_uniform(seed, *key)
    return df.where(u <= F.lit(fraction)), df.where(u > F.lit(fraction))


def split_side(fraction: float, seed: int, key: Sequence[ColumnLike], left: str = "train", right: str = "test") -> Column:
    return F.when(seeded_uniform(seed, *key) <= F.lit(fraction), F.lit(left)).otherwise(F.lit(right))


def one_vs_rest_expand(df: DataFrame, label: str, classes: Sequence[int], keep: Sequence[str]) -> DataFrame:
    """One row per input row and class with a 0/1 target ``label == class``.

    The class list is small and known, so each row is exploded in place
    without a join or shuffle.
    """
    classes_arr = F.array(*[F.lit(int(c)) for c in classes])
    return df.select(*keep, F.col(label), F.explode(classes_arr).alias("class_id")).select(
        *keep, "class_id", (F.col(label) == F.col("class_id")).cast("double").alias("target")
    )
