"""2-D measurements: k-means on the blobs and principal components of the ellipse.

The original programs cluster unscaled points into three groups and reduce
two correlated measurements to one principal-component score.  These jobs
run both over ``plane_points``: seeded and fixed-start k-means, cost and
quantization against given centroids, the z-scored projection and an
as-written variant that keeps the original job's shift-only scaling.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.gradient import persisted
from tablefit.operators.kmeans import lloyd, nearest, require_finite, seeded_start
from tablefit.operators.pca import decompose
from tablefit.operators.scaling import Scaler, deviation
from tablefit.session import output_folder
from tablefit.sources.tables import read_table
from tablefit.sources.text import write_delimited

XS = ["x1", "x2"]
# Start centroids of the fixed-start clustering, in index order.
FIXED_START = np.array([[1.0, 5.0], [6.0, 1.0], [8.0, 8.0]])
# Given centroids for cost and quantization, in index order.
GIVEN_CENTROIDS = np.array([[2.0, 7.0], [5.0, 2.5], [9.0, 6.5]])
K_BLOBS = 3


def dataset_points(plane_points: DataFrame, dataset: str) -> DataFrame:
    """One row per point of a dataset with both coordinates known.

    Rows that share a point_id are copies, so one is kept per id.
    """
    return (
        plane_points.where((F.col("dataset") == dataset) & F.col("x1").isNotNull() & F.col("x2").isNotNull())
        .dropDuplicates(["point_id"])
    )


def _cluster_rows(spark: SparkSession, centroids: np.ndarray, sizes, cost: float, order=None, steps: int | None = None) -> DataFrame:
    order = list(range(len(centroids))) if order is None else order
    rows = []
    for new_id, old in enumerate(order):
        row = [new_id, float(centroids[old][0]), float(centroids[old][1]), int(sizes[old]), float(cost)]
        if steps is not None:
            row.append(steps)
        rows.append(tuple(row))
    schema = "cluster INT, c_x1 DOUBLE, c_x2 DOUBLE, n_points BIGINT, cost DOUBLE"
    return spark.createDataFrame(rows, schema + (", steps INT" if steps is not None else ""))


def cluster_points(points: DataFrame, k: int = K_BLOBS, seed: int = 1):
    """Seeded k-means refined by Lloyd steps to a fixed point, numbered by x1."""
    points = points.select("point_id", *XS).transform(persisted)
    try:
        start = seeded_start(points, XS, k, ["point_id"], seed)
        result = lloyd(points, XS, start, max_iter=1000, tol=1e-9, settle=True)
    finally:
        points.unpersist()
    order = sorted(range(k), key=lambda i: (result.centroids[i][0], result.centroids[i][1]))
    return result, order


def blob_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of the unscaled blobs with sizes and total cost."""
    result, order = cluster_points(dataset_points(read_table(spark, data_dir, "plane_points"), "blobs"))
    return _cluster_rows(spark, result.centroids, result.sizes, result.cost, order)


def kmeans_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd steps from three fixed centroids: a fully determined clustering."""
    points = dataset_points(read_table(spark, data_dir, "plane_points"), "blobs").select(*XS).transform(persisted)
    try:
        result = lloyd(points, XS, FIXED_START, max_iter=20, tol=1e-3)
    finally:
        points.unpersist()
    return _cluster_rows(spark, result.centroids, result.sizes, result.cost, steps=result.steps)


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared distance from each blobs point to its nearest given centroid."""
    points = dataset_points(read_table(spark, data_dir, "plane_points"), "blobs")
    _, dist = nearest(XS, GIVEN_CENTROIDS)
    return points.agg(F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum(dist), F.lit(0.0)).alias("cost"))


def quantize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blobs point replaced by its nearest given centroid, with that centroid's index."""
    points = dataset_points(read_table(spark, data_dir, "plane_points"), "blobs")
    idx, _ = nearest(XS, GIVEN_CENTROIDS)
    cx = [F.element_at(F.array(*[F.lit(float(c[j])) for c in GIVEN_CENTROIDS]), idx + 1) for j in range(2)]
    checked = points.where(require_finite(XS))
    return checked.select("point_id", idx.alias("cluster"), cx[0].alias("c_x1"), cx[1].alias("c_x2"))


# --------------------------------------------------------------------------- PCA


def _pca_aggregates(df: DataFrame):
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        *(
            deviation(F.col(f"x{i}"), measure).alias(f"{name}{i}")
            for name, measure in (("s", F.stddev_pop), ("v", F.var_pop), ("vs", F.var_samp))
            for i in (1, 2)
        ),
        F.covar_samp("x1", "x2").alias("c12"),
    ).first()


def fit_plane_pca(points: DataFrame, as_written: bool = False):
    """Scaler and leading component of two columns.

    By default the columns are z-scored and the covariance divides by n - 1
    throughout.  ``as_written`` keeps the original preparation: a shift by
    mean / sd, and a matrix whose diagonal is the population variance while
    the off-diagonal divides by n - 1; its component is the eigenvector of
    the eigenvalue largest in size.
    """
    r = _pca_aggregates(points)
    if not r["n"]:
        raise ValueError("no rows to fit: the input is empty after cleaning")
    scaler = Scaler((float(r["m1"]), float(r["m2"])), (float(r["s1"]), float(r["s2"])))
    c12 = float(r["c12"] or 0.0)
    if as_written:
        # A shift leaves variances and covariances unchanged.
        m = np.array([[float(r["v1"]), c12], [c12, float(r["v2"])]])
        comps = decompose(m, by_magnitude=True)
    else:
        s1, s2 = scaler.std
        vs = [float(r["vs1"] or 0.0), float(r["vs2"] or 0.0)]
        inv = [0.0 if s == 0 else 1.0 / s for s in (s1, s2)]
        m = np.array([[vs[0] * inv[0] ** 2, c12 * inv[0] * inv[1]], [c12 * inv[0] * inv[1], vs[1] * inv[1] ** 2]])
        comps = decompose(m)
    return scaler, comps


def ellipse_scores(points: DataFrame, as_written: bool = False) -> DataFrame:
    scaler, comps = fit_plane_pca(points, as_written)
    u = comps.vectors[:, 0]
    s = scaler.shift(XS) if as_written else scaler.scale(XS)
    return points.select("point_id", (s[0] * F.lit(float(u[0])) + s[1] * F.lit(float(u[1]))).alias("score"))


def ellipse_pca_projection(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One principal-component score per ellipse point after z-scoring."""
    scores = ellipse_scores(dataset_points(read_table(spark, data_dir, "plane_points"), "ellipse"))
    write_delimited(scores, ["point_id", "score"], ",", output_folder(spark, "point-scores", output_path))
    return scores


def pca_projection_as_written(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The original PCA job's numbers: shift-only scaling and its mixed covariance."""
    scores = ellipse_scores(dataset_points(read_table(spark, data_dir, "plane_points"), "ellipse"), as_written=True)
    write_delimited(scores, ["point_id", "score"], ",", output_folder(spark, "point-scores", output_path))
    return scores


def legacy_shift_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original preparation as written: x - mean / sd, a shift and not a z-score."""
    points = dataset_points(read_table(spark, data_dir, "plane_points"), "ellipse")
    r = _pca_aggregates(points)
    scaler = Scaler((float(r["m1"] or 0.0), float(r["m2"] or 0.0)), (float(r["s1"] or 0.0), float(r["s2"] or 0.0)))
    s1, s2 = scaler.shift(XS)
    return points.select("point_id", s1.alias("s1"), s2.alias("s2"))




# DuckDB statements for cost and quantization against the given centroids
# (2, 7), (5, 2.5), (9, 6.5) over the distinct blobs points.
BLOB_POINTS_SQL = """
SELECT point_id, any_value(x1) AS x1, any_value(x2) AS x2 FROM plane_points
WHERE dataset = 'blobs' AND x1 IS NOT NULL AND x2 IS NOT NULL GROUP BY point_id
"""

KMEANS_COST_SQL = f"""
WITH p AS ({BLOB_POINTS_SQL})
SELECT count(*)::BIGINT AS n_points,
       coalesce(sum(least(pow(x1 - 2.0, 2) + pow(x2 - 7.0, 2), pow(x1 - 5.0, 2) + pow(x2 - 2.5, 2),
                          pow(x1 - 9.0, 2) + pow(x2 - 6.5, 2))), 0.0) AS cost
FROM p
"""

QUANTIZE_POINTS_SQL = f"""
WITH p AS ({BLOB_POINTS_SQL}), d AS (
  SELECT point_id, pow(x1 - 2.0, 2) + pow(x2 - 7.0, 2) AS d0, pow(x1 - 5.0, 2) + pow(x2 - 2.5, 2) AS d1,
         pow(x1 - 9.0, 2) + pow(x2 - 6.5, 2) AS d2 FROM p
), c AS (
  SELECT point_id, CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster FROM d
)
SELECT point_id, cluster, [2.0, 5.0, 9.0][cluster + 1] AS c_x1, [7.0, 2.5, 6.5][cluster + 1] AS c_x2 FROM c
"""

LEGACY_SHIFT_SCALING_SQL = """
WITH p AS (
  SELECT point_id, any_value(x1) AS x1, any_value(x2) AS x2 FROM plane_points
  WHERE dataset = 'ellipse' AND x1 IS NOT NULL AND x2 IS NOT NULL GROUP BY point_id
), s AS (SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2 FROM p)
SELECT point_id, CASE WHEN s1 = 0 THEN x1 ELSE x1 - m1 / s1 END AS s1,
       CASE WHEN s2 = 0 THEN x2 ELSE x2 - m2 / s2 END AS s2
FROM p, s
"""
