"""K-means: Lloyd steps from given centroids, globally or per group.

Assignment is a projection (squared distances to every centroid, lowest
index on ties), and the update is a grouped average with partial
aggregation, so a cluster or group holding a large share of the rows is
still summed in parallel.  Global centroids live on the driver (k x d
numbers).  One task takes all steps of a group that it can hold; larger
groups are kept in blocks that all tasks pass over in each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablefit.functions.vectors import ColumnLike, all_finite, argmin, col, seeded_uniform, squared_distance
from tablefit.operators.partials import merged
from tablefit.session import iteration_conf, maybe_broadcast, scratch_folder


NOT_SETTLED = "k-means did not reach a fixed point in {} steps"


def require_finite(xs: Sequence[ColumnLike]) -> Column:
    """A column that fails the job on a null or non-finite coordinate."""
    return F.when(~all_finite(xs), F.raise_error(F.lit("non-finite coordinate in k-means input"))).otherwise(F.lit(True))


def nearest(xs: Sequence[ColumnLike], centroids: np.ndarray) -> tuple[Column, Column]:
    """(index of the nearest centroid, squared distance to it)."""
    dists = [squared_distance(xs, c) for c in centroids]
    return argmin(dists), F.array_min(F.array(*dists))


@dataclass(frozen=True)
class KMeansResult:
    centroids: np.ndarray
    steps: int
    sizes: np.ndarray
    cost: float


def lloyd(df: DataFrame, xs: Sequence[str], start: np.ndarray, max_iter: int = 20, tol: float = 1e-3, settle: bool = False) -> KMeansResult:
    """Lloyd steps from ``start``; a centroid without points stays where it is.

    Stops after the first step that moves no centroid further than ``tol``
    (Euclidean), or after ``max_iter`` steps, which is an error when the
    centroids must ``settle``.  Sizes and cost are measured at
    the final centroids.
    """
    centroids = np.asarray(start, dtype=float).copy()
    k, d = centroids.shape
    steps = 0
    for _ in range(max_iter):
        idx, _ = nearest(xs, centroids)
        rows = df.groupBy(idx.alias("cluster")).agg(*[F.avg(x).alias(f"m{j}") for j, x in enumerate(xs)]).collect()
        new = centroids.copy()
        for r in rows:
            new[r["cluster"]] = [r[f"m{j}"] for j in range(d)]
        moved = np.sqrt(((new - centroids) ** 2).sum(axis=1)).max()
        centroids = new
        steps += 1
        if moved <= tol:
            break
    else:
        if settle:
            raise RuntimeError(NOT_SETTLED.format(max_iter))
    sizes, cost = assignment_summary(df, xs, centroids)
    return KMeansResult(centroids, steps, sizes, cost)


def assignment_summary(df: DataFrame, xs: Sequence[str], centroids: np.ndarray) -> tuple[np.ndarray, float]:
    idx, dist = nearest(xs, centroids)
    rows = df.groupBy(idx.alias("cluster")).agg(F.count(F.lit(1)).alias("n"), F.sum(dist).alias("cost")).collect()
    sizes = np.zeros(len(centroids), dtype=np.int64)
    cost = 0.0
    for r in rows:
        sizes[r["cluster"]] = r["n"]
        cost += r["cost"]
    return sizes, cost


def seeded_start(df: DataFrame, xs: Sequence[str], k: int, key: Sequence[str], seed: int = 1) -> np.ndarray:
    """k-means++ start centroids, drawn reproducibly in k passes.

    Each pass draws one point with probability proportional to its squared
    distance from the centroids chosen so far, by weighted reservoir keys
    ``u ** (1 / weight)`` with ``u`` a seeded hash of the row key; the
    winner is found with ``max_by``, a partial aggregation.
    """
    chosen: list[list[float]] = []
    point = F.struct(*[F.col(x).alias(f"p{j}") for j, x in enumerate(xs)])
    for i in range(k):
        u = seeded_uniform(seed + i, *key) + F.lit(1e-300)
        if chosen:
            _, dist = nearest(xs, np.asarray(chosen))
            score = F.when(dist > 0, F.log(u) / dist)
        else:
            score = u
        best = df.agg(F.max_by(point, score).alias("p")).first()["p"]
        if best is None:
            break
        chosen.append([float(best[f"p{j}"]) for j in range(len(xs))])
    if len(chosen) < k:
        raise ValueError(f"fewer than {k} distinct points to start from")
    return np.asarray(chosen)


# ---------------------------------------------------------------------------
# One k-means per group
# ---------------------------------------------------------------------------


def first_distinct_start(points: DataFrame, by: Sequence[str], xs: Sequence[str], k: int, salt_buckets: int = 64) -> DataFrame:
    """Per group, the k distinct points of the lowest ``_first`` (see ``weighted_points``), numbered in that order.

    They are taken in two rounds: within salted buckets of a group, then among
    the at most k x buckets survivors, so no task holds a whole large group.
    """
    salted = points.withColumn("_salt", F.pmod(F.hash(*xs), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*by, "_salt").orderBy("_first")
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*by).orderBy("_first")
    top = local.withColumn("cluster", (F.row_number().over(w2) - 1).cast("int")).where(F.col("cluster") < k)
    return top.select(*by, "cluster", *xs)


def weighted_points(points: DataFrame, by: Sequence[str], xs: Sequence[str], order: str) -> DataFrame:
    """Distinct points per group with their multiplicity as a weight ``_w`` and their lowest ``order`` as ``_first``.

    Equal points always share a cluster, so k-means over the distinct points
    with weights gives the same centroids from fewer rows.
    """
    return points.groupBy(*by, *xs).agg(F.count(F.lit(1)).cast("double").alias("_w"), F.min(order).alias("_first"))


def palettes_by_group(centroids: DataFrame, by: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """One row per group with its centroids as an array of arrays, in the order of ``cluster`` (k is small)."""
    entries = F.array_sort(F.collect_list(F.struct("cluster", F.array(*xs).alias("c"))))
    return centroids.groupBy(*by).agg(F.transform(entries, lambda e: e["c"]).alias("_palette"))


def centroid_rows(palettes: DataFrame, by: Sequence[str], xs: Sequence[str], *others: str) -> DataFrame:
    """The inverse of ``palettes_by_group``: one row for each centroid, numbered from 0."""
    rows = palettes.select(*by, F.posexplode("_palette").alias("cluster", "_c"), *others)
    return rows.select(*by, "cluster", *[F.col("_c")[j].alias(x) for j, x in enumerate(xs)], *others)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """From each row of ``x`` to all centroids (k x d)."""
    total = np.zeros(())
    for j in range(x.shape[1]):
        away = x[:, j, None] - centroids[..., j]
        total = total + away * away
    return total


# Points whose distances are measured together, so that these stay in a core's cache.
CACHED_POINTS = 4096


def nearest_pair(x: np.ndarray, centroids: np.ndarray, unknown: float, tie: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x`` the lowest centroid within ``tie`` of the nearest, and the squared distances to the nearest two.

    All rows have the same centroids (k x d) or each its own (n x k x d).
    Distances that are not a number count as ``unknown``.
    """
    k = centroids.shape[-2]
    own, least, second = np.zeros(len(x), np.intp), np.full(len(x), np.inf), np.full(len(x), np.inf)
    for start in range(0, len(x), CACHED_POINTS):
        part = slice(start, start + CACHED_POINTS)
        points, low, next_low = np.ascontiguousarray(x[part].T), least[part], second[part]
        at = np.ascontiguousarray(np.moveaxis(centroids[part], 0, -1)) if centroids.ndim == 3 else centroids
        squared = np.zeros((k, points.shape[1]))
        for c in range(k):
            for j, values in enumerate(points):
                away = values - at[c, j]
                away *= away
                squared[c] += away
        squared[np.isnan(squared)] = unknown
        for row in squared:
            np.minimum(next_low, np.maximum(low, row), out=next_low)
            np.minimum(low, row, out=low)
        limit = low + tie
        for c in reversed(range(k)):
            np.copyto(own[part], c, where=squared[c] <= limit)
    return own, least, second


def packed(numbers: Column) -> Column:
    """Each row's list of numbers as bytes, which Spark hands to Python much faster than a list."""

    @F.arrow_udf("BINARY")
    def as_bytes(rows: pa.Array) -> pa.Array:
        return pa.array([np.asarray(row, float).tobytes() for row in rows.to_pylist()], pa.binary())

    return as_bytes(numbers)


def nearest_two(xs: Sequence[str]) -> Column:
    """Each row's nearest centroid in ``_packed`` and the squared distances to it and to the second nearest."""
    d = len(xs)

    @F.arrow_udf("cluster INT, _d DOUBLE, _second DOUBLE")
    def nearest_two_of(palettes: pa.Array, *coordinates: pa.Array) -> pa.Array:
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in coordinates])
        coded = palettes.dictionary_encode()
        own_palettes = [np.frombuffer(p).reshape(-1, d) for p in coded.dictionary.to_pylist()]
        # Missing centroids of smaller palettes are infinitely far.
        centroids = np.full((len(own_palettes), max(map(len, own_palettes), default=1), d), np.inf)
        for to, palette in zip(centroids, own_palettes):
            to[: len(palette)] = palette
        own, least, second = nearest_pair(x, centroids[coded.indices.to_numpy()], unknown=np.inf)
        return pa.StructArray.from_arrays(
            [pa.array(own, pa.int32()), pa.array(least), pa.array(second)], names=["cluster", "_d", "_second"]
        )

    return nearest_two_of("_packed", *[F.col(x).cast("double") for x in xs])


def assign_to_palette(points: DataFrame, palettes: DataFrame, xs: Sequence[str], n_groups: int, by: Sequence[str]) -> DataFrame:
    """Adds each point's nearest centroid of its group: ``cluster`` (lowest index on ties).

    Also the squared distances to it, ``_d``, and to the second nearest,
    ``_second`` (infinite without one).  A group with several palettes gives
    each point once for every palette.
    """
    palettes = palettes.withColumn("_packed", packed(F.flatten("_palette")))
    joined = points.join(maybe_broadcast(palettes, n_groups), list(by))
    return joined.withColumn("_near", nearest_two(xs)).select("*", "_near.*").drop("_near", "_packed")


def large_groups(points: DataFrame, by: Sequence[str], limit: int) -> DataFrame | None:
    """The groups of more than ``limit`` points, which no single task should take; None without any."""
    large = points.groupBy(*by).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > limit).select(*by)
    large = written_table(large, scratch_folder(points.sparkSession, "large-groups"))
    n_large = large.count()
    return maybe_broadcast(large, n_large) if n_large else None


def farthest_first(points: DataFrame, by: Sequence[str], xs: Sequence[str], k: int, open_points: int | None = None) -> DataFrame:
    """Per group, its lowest point and then, again and again, the one farthest from all chosen ones: (by, _palette).

    The first j of them are the start for j centroids, so one run serves every
    size up to ``k``.  Squared distances that hardly differ tie, and the
    lowest point goes first.  A group with fewer distinct points gets these.

    One task chooses for a group of at most ``open_points`` points; larger
    groups take a pass over their points for each choice.
    """
    points = points.select(*by, *xs)
    large = large_groups(points, by, OPEN_POINTS if open_points is None else open_points)
    small = points if large is None else points.join(large, list(by), "left_anti")
    folder = scratch_folder(points.sparkSession, "farthest-first")
    keys = ", ".join(f"{c} {points.schema[c].dataType.simpleString()}" for c in by)

    def choose(group: pa.Table) -> pa.Table:
        group = group.sort_by([(x, "ascending") for x in xs])
        x = np.column_stack([group.column(c).to_numpy() for c in xs]).astype(float)
        return pa.table({c: group.column(c).slice(0, 1) for c in by} | {"_palette": pa.array([farthest_points(x, k).tolist()])})

    chosen = written_table(small.groupBy(*by).applyInArrow(choose, f"{keys}, _palette ARRAY<ARRAY<DOUBLE>>"), f"{folder}/small")
    if large is None:
        return chosen
    return chosen.unionByName(_farthest_by_passes(points.join(large, list(by), "left_semi"), by, xs, k, folder))


def farthest_points(x: np.ndarray, k: int) -> np.ndarray:
    """The choice of ``farthest_first`` among the sorted rows of ``x``."""
    chosen, distance = [0], np.full(len(x), np.inf)
    while len(chosen) < k:
        distance = np.minimum(distance, squared_distances(x, x[chosen[-1:]])[:, 0])
        if not distance.max() > 0:
            break
        chosen.append(int(((distance >= distance.max() - 1e-12) & (distance > 0)).argmax()))
    return x[chosen]


def _farthest_by_passes(points: DataFrame, by: Sequence[str], xs: Sequence[str], k: int, folder: str) -> DataFrame:
    """``farthest_first`` for groups of any size; squared distances that agree to 11 decimals tie."""
    chosen = written_table(points.groupBy(*by).agg(F.array(F.array(*[F.min(F.struct(*xs))[x] for x in xs])).alias("_palette")), f"{folder}/1")
    n_groups = chosen.count()
    for size in range(2, k + 1):
        near = assign_to_palette(points, chosen, xs, n_groups, by)
        far = near.groupBy(*by).agg(
            F.any_value("_palette").alias("_palette"), F.max(F.struct(F.round("_d", 11).alias("d"), *[(-F.col(x)).alias(x) for x in xs])).alias("far")
        )
        longer = F.concat("_palette", F.array(F.array(*[-F.col(f"far.{x}") for x in xs])))
        chosen = written_table(far.select(*by, F.when(F.col("far.d") > 0, longer).otherwise(F.col("_palette")).alias("_palette")), f"{folder}/{size}")
    return chosen


def written_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    This cuts the lineage of an iteration in one job, and a lost executor
    never forces earlier steps to be recomputed.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Points of a group that one task takes; all tasks share each step of a larger group.
OPEN_POINTS = 100_000
# Blocks of a larger group's points that a task holds in Python at a time.
BLOCKS_AT_ONCE = 16
# Distances that differ by less may fall either way.
CLOSE = 1e-6


@dataclass(frozen=True)
class StepRules:
    """When the steps of a group end.

    By default they end after the first step that moves no centroid further than
    ``tol``, or after ``max_iter`` steps, and a centroid without points stays.
    With ``fixed_point`` they end before that step, so that every centroid lies
    within ``tol`` of the mean of its points; a centroid without points moves to
    the point farthest from its own, and ``max_iter`` steps without an end are
    an error.  Squared distances within ``tie`` count as equal.
    """

    max_iter: int = 20
    tol: float = 1e-3
    fixed_point: bool = False
    tie: float = 0.0


def grouped_kmeans(
    points: DataFrame, start: DataFrame, by: Sequence[str], xs: Sequence[str], rules: StepRules, open_points: int = OPEN_POINTS,
    *, fits: Sequence[str] = (),
) -> DataFrame:
    """Independent Lloyd steps in every group: (by, fits, cluster, xs, steps).

    ``points`` has the columns ``by``, ``xs`` and a weight ``_w``; ``start`` has
    ``by``, ``cluster`` (from 0) and ``xs``.  Where a group is fitted from
    several starts, the columns ``fits`` of ``start`` tell them apart.

    One task takes all steps of a group of at most ``open_points`` points.  Each
    step of the larger ones is a pass over their points by all tasks, which add
    up the sums of every centroid, so no task ever holds such a group whole.
    """
    by, keys = list(by), [*by, *fits]
    folder = scratch_folder(points.sparkSession, "grouped-kmeans")
    points = points.select(*by, *xs, "_w")
    large = large_groups(points, by, open_points)
    types = ", ".join(f"{c} {start.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{types}, _palette ARRAY<ARRAY<DOUBLE>>, steps INT"
    state = written_table(palettes_by_group(start, keys, xs), f"{folder}/start")
    small, heads = (t if large is None else t.join(large, by, "left_anti") for t in (points, state))
    fitted = small.groupBy(*by).cogroup(heads.groupBy(*by)).applyInArrow(group_steps(keys, xs, rules), schema)
    fitted = written_table(fitted, f"{folder}/small")
    if large is not None:
        rows = steps_by_passes(points.join(large, by, "left_semi"), state.join(large, by, "left_semi"), by, keys, xs, rules)
        fitted = fitted.unionByName(points.sparkSession.createDataFrame(rows, schema))
    return centroid_rows(fitted, keys, xs, "steps")


def group_steps(keys: Sequence[str], xs: Sequence[str], rules: StepRules):
    """All steps of one group's fits."""

    def run(points: pa.Table, heads: pa.Table) -> pa.Table:
        # A fixed order of points makes every sum, and so every tie, the same in each run.
        points = points.sort_by([(x, "ascending") for x in xs])
        x = np.column_stack([points.column(c).to_numpy() for c in xs]).astype(float)
        w = points.column("_w").to_numpy()
        ends = [lloyd_steps(x, w, np.array(palette, float), rules) for palette in heads.column("_palette").to_pylist()]
        return pa.table({c: heads.column(c) for c in keys} | {
            "_palette": pa.array([palette.tolist() for palette, _ in ends], pa.list_(pa.list_(pa.float64()))),
            "steps": pa.array([steps for _, steps in ends], pa.int32()),
        })

    return run


def steps_by_passes(points: DataFrame, heads: DataFrame, by: list[str], keys: list[str], xs: Sequence[str], rules: StepRules) -> list[tuple]:
    """All steps of large groups, each a pass that all their fits share: rows of (keys, _palette, steps).

    Only the centroids reach the driver.
    """
    spark = points.sparkSession
    heads = heads.select(*keys, "_palette").collect()
    palettes, steps = [np.array(h["_palette"], float) for h in heads], [0] * len(heads)
    active = list(range(len(heads)))
    blocks = points_in_blocks(points, by, xs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Packing takes batches of full size, so it comes before the settings for blocks.
        blocks.count()
        with iteration_conf(spark, BLOCKS_AT_ONCE):
            while active:
                sums = merged(blocks, _partial_sums([(tuple(heads[i][c] for c in by), palettes[i]) for i in active], len(by), len(xs), rules.tie))
                ends, going = np.cumsum([len(palettes[i]) for i in active]), []
                for i, own in zip(active, np.split(sums, ends[:-1], axis=1)):

                    def far(i=i) -> list[float]:
                        one = spark.createDataFrame([(*(heads[i][c] for c in by), palettes[i].tolist())], heads_schema(points, by))
                        distance = F.max(F.struct("_d", *[(-F.col(x)).alias(x) for x in xs])).alias("far")
                        return [-v for v in assign_to_palette(points, one, xs, 1, by).agg(distance).first()["far"][1:]]

                    palettes[i], taken, done = next_centroids(palettes[i], own[0], own[1:].T, steps[i], rules, far)
                    steps[i] += taken
                    if not done:
                        going.append(i)
                active = going
    finally:
        blocks.unpersist()
    return [(*(h[c] for c in keys), palette.tolist(), n) for h, palette, n in zip(heads, palettes, steps)]


def heads_schema(points: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"{c} {points.schema[c].dataType.simpleString()}" for c in by) + ", _palette ARRAY<ARRAY<DOUBLE>>"


def points_in_blocks(points: DataFrame, by: Sequence[str], xs: Sequence[str]) -> DataFrame:
    """Many points of a group in one row: the columns ``by`` and, as bytes, a matrix with a row for each of ``xs`` and the weights."""
    columns = [*xs, "_w"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = np.zeros(batch.num_rows, bool)
            changes[:1] = True
            for c in by:
                code = pc.fill_null(batch.column(c).dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
                changes[1:] |= code[1:] != code[:-1]
            starts = np.flatnonzero(changes)
            numbers = np.vstack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
            blocks = [numbers[:, s:e].tobytes() for s, e in zip(starts, [*starts[1:], batch.num_rows])]
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(first) for c in by), pa.array(blocks, pa.binary())], names=[*by, "numbers"])

    types = ", ".join(f"{c} {points.schema[c].dataType.simpleString()}" for c in by)
    # A fixed number of ranges, so that every core has a share of a small table too.
    ranges = points.select(*by, *columns).repartitionByRange(points.sparkSession.sparkContext.defaultParallelism, *by, *xs)
    return ranges.sortWithinPartitions(*by, *xs).mapInArrow(pack, f"{types}, numbers BINARY")


def _partial_sums(fits: list[tuple[tuple, np.ndarray]], n_keys: int, d: int, tie: float):
    """A task's weight and weighted sums of each fit's centroids, which stand side by side."""
    places: dict[tuple, list[tuple[int, np.ndarray]]] = {}
    width = 0
    for key, palette in fits:
        places.setdefault(key, []).append((width, palette))
        width += len(palette)

    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((d + 1, width))
        for batch in batches:
            for i in range(batch.num_rows):
                numbers = np.frombuffer(batch.column(n_keys)[i].as_buffer()).reshape(d + 1, -1)
                x, w = numbers[:d], numbers[d]
                for at, palette in places.get(tuple(batch.column(c)[i].as_py() for c in range(n_keys)), []):
                    own, k = nearest_pair(x.T, palette, unknown=-np.inf, tie=tie)[0], len(palette)
                    total[:, at : at + k] += [np.bincount(own, w, k), *(np.bincount(own, w * v, k) for v in x)]
        return total

    return part


def next_centroids(
    centroids: np.ndarray, n: np.ndarray, total: np.ndarray, steps: int, rules: StepRules, far: Callable[[], Sequence[float]]
) -> tuple[np.ndarray, int, bool]:
    """The centroids after a step from the weight and sum of each one's points, the steps taken (0 or 1), and whether it was the last.

    ``far`` finds the point farthest from its centroid, the lowest one on ties.
    """
    new = np.where(n[:, None] > 0, total / np.where(n > 0, n, 1.0)[:, None], centroids)
    moved = np.sqrt(((new - centroids) ** 2).sum(axis=1)).max()
    if not rules.fixed_point:
        return new, 1, bool(moved <= rules.tol or steps + 1 >= rules.max_iter)
    empty = np.flatnonzero(n == 0)
    if not len(empty) and moved <= rules.tol:
        return centroids, 0, True
    if steps >= rules.max_iter:
        raise RuntimeError(NOT_SETTLED.format(rules.max_iter))
    if len(empty):
        new[empty[0]] = far()
    return new, 1, False


def own_and_gap(x: np.ndarray, centroids: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Each point's centroid, and how much farther the second nearest is."""
    own, least, second = nearest_pair(x, centroids, unknown=-np.inf, tie=tie)
    with np.errstate(invalid="ignore"):
        return own, np.sqrt(second) - np.sqrt(least)


def lloyd_steps(x: np.ndarray, w: np.ndarray, centroids: np.ndarray, rules: StepRules) -> tuple[np.ndarray, int]:
    """Steps until the rules end them: centroids and number of steps.

    A point keeps its centroid until the centroids have moved by more than its
    gap, the difference of its distances to the nearest two.
    """
    k, steps = len(centroids), 0
    own, gap = own_and_gap(x, centroids, rules.tie)
    weighted = [w * values for values in x.T]
    while True:
        n, total = np.bincount(own, w, k), np.column_stack([np.bincount(own, wx, k) for wx in weighted])
        new, taken, done = next_centroids(centroids, n, total, steps, rules, lambda: x[((x - centroids[own]) ** 2).sum(axis=1).argmax()])
        move, centroids, steps = np.sqrt(((new - centroids) ** 2).sum(axis=1)), new, steps + taken
        if done:
            return centroids, steps
        gap -= move[own] + move.max()
        stale = np.flatnonzero(gap <= CLOSE)
        if len(stale):
            own[stale], gap[stale] = own_and_gap(x[stale], centroids, rules.tie)
