"""Fits of many models read their rows together, and a few at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import gradient, kmeans
from tablefit.operators.models import scaled_products
from tablefit.operators.partials import SLICE_ROWS
from tablefit.operators.scaling import Scaler
from tablefit.plans import digits


def test_rows_are_packed_into_blocks(spark):
    rows = spark.range(0, 3000, 1, 1).select(F.array(F.col("id").cast("double"), F.lit(2.0)).alias("features"), F.col("id").cast("double").alias("y"), F.lit(0).alias("part"))
    blocks = gradient.in_blocks(rows, 2, Scaler((1.0, 2.0), (2.0, 0.0))).collect()
    assert len(blocks) == 3
    x = np.vstack([np.frombuffer(b.x).reshape(-1, 2) for b in blocks])
    assert np.array_equal(x, np.column_stack([(np.arange(3000) - 1) / 2, np.zeros(3000)]))
    assert [v for b in blocks for v in b.y] == list(range(3000))


def test_scoring_holds_few_scaled_rows_at_a_time(spark):
    class Watched(Scaler):
        def scale_matrix(self, x):
            if len(x) > SLICE_ROWS:
                raise ValueError(f"{len(x)} rows at once")
            return x

    rows = spark.range(0, 5000, 1, 1).select(F.array(F.col("id").cast("double")).alias("x"))
    scores = rows.select(scaled_products("x", np.array([[2.0]]), scaler=Watched((0.0,), (1.0,))).alias("s"))
    assert scores.agg(F.sum(F.col("s")[0])).first()[0] == 4999 * 5000


@pytest.mark.parametrize("job", [digits.digit_label_audit, digits.digit_pca_classifier])
def test_all_models_of_a_job_share_each_pass(spark, small_dir, monkeypatch, job):
    fits = []
    settings = gradient.DescentSettings(iterations=1, step=1.0, loss="logistic")
    monkeypatch.setattr(digits, "DIGIT_SETTINGS", settings)
    monkeypatch.setattr(digits, "descend_wide", lambda *a, **b: fits.append(1) or gradient.descend_wide(*a, **b))
    assert job(spark, small_dir).count() and len(fits) == 1


def test_nearest_centroids_of_more_points_than_are_measured_together():
    x = np.round(np.random.default_rng(1).random((2 * kmeans.CACHED_POINTS + 5, 3)), 1)
    centroids = x[:7]
    squared = ((x[:, None] - centroids) ** 2).sum(axis=2)
    own, least, second = kmeans.nearest_pair(x, centroids, unknown=np.inf)
    assert np.allclose(np.column_stack([least, second]), np.sort(squared, axis=1)[:, :2])
    assert np.allclose(squared[np.arange(len(x)), own], least)


def test_each_step_of_large_groups_is_one_pass(spark, monkeypatch):
    passes, merged = [], kmeans.merged
    monkeypatch.setattr(kmeans, "merged", lambda *a: passes.append(1) or merged(*a))
    points = spark.range(120).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("x"), F.lit(1.0).alias("_w"))
    start = spark.createDataFrame([(g, c, float(c)) for g in range(2) for c in range(3)], "g LONG, cluster INT, x DOUBLE")
    found = kmeans.grouped_kmeans(points, start, ["g"], ["x"], kmeans.StepRules(max_iter=6), open_points=10)
    assert found.agg(F.max("steps")).first()[0] == len(passes) == 6


def test_palettes_of_several_sizes_share_a_batch(spark):
    points = spark.createDataFrame([(g, float(x)) for x in range(6) for g in (1, 2)], "g INT, x DOUBLE").coalesce(1)
    palettes = spark.createDataFrame([(1, [[0.0], [5.0]]), (2, [[4.0]])], "g INT, _palette ARRAY<ARRAY<DOUBLE>>")
    near = kmeans.assign_to_palette(points, palettes, ["x"], 2, ["g"])
    assert near.columns == ["g", "x", "_palette", "cluster", "_d", "_second"]
    for r in near.collect():
        away = sorted(((r["x"] - c[0]) ** 2, i) for i, c in enumerate(r["_palette"]))
        assert (r["_d"], r["cluster"]) == away[0] and r["_second"] == (away[1][0] if len(away) > 1 else float("inf"))
