"""Operators on small rows built here, including edge cases.

Expected values are worked out by hand from each operator's definition.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.features import n_polynomial_terms, polynomial_terms, polynomial_values, random_split
from tablefit.operators.gradient import DescentSettings, Params, descend_moments, descend_passes, moment_aggregates, moments_from_row
from tablefit.operators.kmeans import lloyd, nearest, require_finite
from tablefit.operators.models import LinearModel, LogisticModel, OneVsRestModel
from tablefit.operators.pca import covariance_matrix, decompose, project, retained_profile
from tablefit.operators.scaling import Scaler, array_column_stats, fit_scaler, scale_array
from tablefit.plans.points import fit_plane_pca
from tablefit.sources.lines import labeled_rows, parse_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")


def test_trailing_comma_is_dropped_and_last_field_is_the_label(spark):
    lines = _lines(spark, [("landing/houses/a.csv", 1, "1,2,3"), ("landing/houses/a.csv", 2, "1,2,3,")])
    rows = labeled_rows(parse_lines(lines)).orderBy("line_no").collect()
    assert [(r.label, r.features) for r in rows] == [(3.0, [1.0, 2.0]), (3.0, [1.0, 2.0])]


def test_bad_number_and_blank_lines_are_classified(spark):
    lines = _lines(
        spark,
        [
            ("landing/houses/a.csv", 1, "1,x,3"),
            ("landing/houses/a.csv", 2, "   "),
            ("landing/houses/a.csv", 3, "1,2\r"),
            ("landing/nowhere/a.csv", 4, "1,2,3"),
        ],
    )
    status = {r.line_no: r.status for r in parse_lines(lines).collect()}
    assert status == {1: "bad_number", 2: "blank", 3: "wrong_width", 4: "unknown_folder"}


def test_doubled_space_adds_a_zero_coordinate(spark):
    # " 1  2 " splits into "", "1", "", "2": four coordinates, too wide for a 2-D point.
    lines = _lines(spark, [("landing/blobs/a.txt", 1, " 1  2 "), ("landing/blobs/a.txt", 2, "1 2 ")])
    rows = {r.line_no: (r.status, r["values"]) for r in parse_lines(lines).collect()}
    assert rows[1] == ("wrong_width", None)
    assert rows[2] == ("good", [1.0, 2.0])


def test_scaler_uses_population_deviation_for_features_and_sample_for_label(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "x DOUBLE, y DOUBLE")
    stats = fit_scaler(df, ["x"], "y")
    (z,) = stats.features.scale(["x"])
    (zy,) = stats.label.scale(["y"])
    got = sorted((r[0], r[1]) for r in df.select(z, zy).collect())
    expected = [(-1.224745, -1.0), (0.0, 0.0), (1.224745, 1.0)]
    for (a, b), (c, d) in zip(got, expected):
        assert a == pytest.approx(c, abs=1e-6) and b == pytest.approx(d, abs=1e-12)


def test_constant_columns_scale_to_zero_in_fitting_and_scoring(spark):
    df = spark.createDataFrame([(0.0, 5.0)] * 3, "a DOUBLE, b DOUBLE")
    stats = fit_scaler(df, ["a", "b"])
    assert stats.features.std == (0.0, 0.0)
    rows = df.select(*stats.features.scale(["a", "b"])).collect()
    assert all(tuple(r) == (0.0, 0.0) for r in rows)
    assert stats.features.scale_values([7.0, -1.0]) == [0.0, 0.0]
    arr = spark.createDataFrame([([0.0, 5.0],)], "f ARRAY<DOUBLE>")
    assert arr.select(scale_array("f", stats.features)).first()[0] == [0.0, 0.0]


@pytest.mark.parametrize("partitions", [1, 3])
def test_deviation_of_large_values_is_exact_under_any_partitioning(spark, partitions):
    df = spark.createDataFrame([(1e9 + 1, [1e9 + 1]), (1e9 + 2, [1e9 + 2]), (1e9 + 3, [1e9 + 3])], "x DOUBLE, f ARRAY<DOUBLE>")
    df = df.repartition(partitions)
    assert fit_scaler(df, ["x"]).features.std[0] == pytest.approx(0.816497, abs=1e-6)
    assert array_column_stats(df, "f").first()["sd"] == pytest.approx(0.816497, abs=1e-6)


def test_polynomial_terms_are_in_reverse_order(spark):
    assert polynomial_values(2, 3, 2) == [9.0, 6.0, 4.0, 3.0, 2.0]
    assert len(polynomial_values(2, 3, 4)) == 14 == n_polynomial_terms(4)
    df = spark.createDataFrame([(2.0, 3.0)], "a DOUBLE, b DOUBLE")
    assert list(df.select(*polynomial_terms("a", "b", 2)).first()) == [9.0, 6.0, 4.0, 3.0, 2.0]
    with pytest.raises(ValueError):
        polynomial_values(2, 3, 0)


def test_seeded_split_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 500).withColumnRenamed("id", "k")
    parts = {}
    for n in (1, 7):
        left, right = random_split(base.repartition(n), 0.6, 42, ["k"])
        parts[n] = ({r.k for r in left.collect()}, {r.k for r in right.collect()})
    assert parts[1] == parts[7]
    left, right = parts[1]
    assert not (left & right) and left | right == set(range(500))
    assert 200 < len(left) < 400


def test_one_gradient_step_from_the_unit_intercept(spark):
    df = spark.createDataFrame([(-1.0, -1.0), (1.0, 1.0)], "x DOUBLE, y DOUBLE")
    settings = DescentSettings(iterations=1, step=0.5)
    (p,) = descend_passes(df, ["x"], "y", settings, w0=[0.0])
    assert (p.intercept, p.weights[0]) == pytest.approx((0.5, 0.5))
    # Moments of the scaled data give the same step: here scaling only rescales y.
    m, *_ = moments_from_row(list(df.agg(*moment_aggregates(["x"], "y")).first()), 1)
    q = descend_moments(m, settings, [0.0])
    zy = math.sqrt(2.0)  # the label's sample deviation
    expected_w = 0.5 * (1.0 / zy)  # eta * mean(z * zy) with z = +-1 and zy = +-1/sqrt(2)
    assert (q.intercept, q.weights[0]) == pytest.approx((0.5, expected_w))


def test_l1_step_shrinks_towards_zero(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (1.0, 1.0)], "x DOUBLE, y DOUBLE")
    (plain,) = descend_passes(df, ["x"], "y", DescentSettings(iterations=1, step=1.0, loss="logistic"), w0=[0.0])
    (l1,) = descend_passes(df, ["x"], "y", DescentSettings(iterations=1, step=1.0, loss="logistic", l1=0.05), w0=[0.0])
    assert abs(l1.intercept) == pytest.approx(max(0.0, abs(plain.intercept) - 0.05))
    assert abs(l1.weights[0]) == pytest.approx(max(0.0, abs(plain.weights[0]) - 0.05))


def test_linear_prediction_unscales_the_label(spark):
    model = LinearModel(Params(0.0, (1.0,)), Scaler((2.0,), (2.0,)), Scaler((10.0,), (5.0,)))
    assert model.predict_value([4.0]) == 15.0
    assert LinearModel(Params(0.0, (1.0,))).predict_value([4.0]) == 4.0
    df = spark.createDataFrame([(4.0,)], "x DOUBLE")
    assert df.select(model.predict(["x"])).first()[0] == 15.0


def test_half_mse(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 0.0)], "y DOUBLE, p DOUBLE")
    assert df.agg(F.avg((F.col("y") - F.col("p")) ** 2) / 2).first()[0] == 2.5


def test_margin_zero_is_probability_half_and_decision_one(spark):
    model = LogisticModel(Params(0.0, (1.0,)))
    df = spark.createDataFrame([(0.0,)], "x DOUBLE")
    row = df.select(model.probability(["x"]), model.decision(["x"])).first()
    assert (row[0], row[1]) == (0.5, 1)
    assert model.probability_value([0.0]) == 0.5 and model.decision_value([0.0]) == 1


def test_class_ties_go_to_the_lowest_class_id(spark):
    model = OneVsRestModel(classes=(7, 0, 4), models=(Params(0.0, ()),) * 3)
    df = spark.createDataFrame([([50.0, 40.0, 50.0],)], "m ARRAY<DOUBLE>")
    assert df.select(model.predict_class("m")).first()[0] == 4


def test_lloyd_keeps_an_empty_cluster_in_place(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (12.0,)], "x DOUBLE")
    result = lloyd(df, ["x"], np.array([[0.0], [10.0], [100.0]]))
    assert result.centroids[:, 0].tolist() == [1.0, 11.0, 100.0]
    assert result.cost == 4.0
    assert result.sizes.tolist() == [2, 2, 0]


def test_nearest_centroid_takes_the_lowest_index_and_nan_fails(spark):
    df = spark.createDataFrame([(1.0,)], "x DOUBLE")
    idx, dist = nearest(["x"], np.array([[0.0], [2.0]]))
    assert tuple(df.select(idx, dist).first()) == (0, 1.0)
    bad = spark.createDataFrame([(float("nan"),)], "x DOUBLE")
    with pytest.raises(Exception, match="non-finite"):
        bad.select(require_finite(["x"])).collect()


def test_shift_scaling_is_not_a_z_score(spark):
    df = spark.createDataFrame([(0.0,), (4.0,)], "x DOUBLE")
    scaler = fit_scaler(df, ["x"]).features
    (z,) = scaler.scale(["x"])
    (s,) = scaler.shift(["x"])
    assert sorted(r[0] for r in df.select(z).collect()) == [-1.0, 1.0]
    assert sorted(r[0] for r in df.select(s).collect()) == [-1.0, 3.0]


def test_covariance_of_a_line(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([2.0, 2.0],), ([3.0, 3.0],)], "f ARRAY<DOUBLE>")
    m = covariance_matrix(df, "f", 2, [2.0, 2.0], 3)
    assert m.tolist() == [[1.0, 1.0], [1.0, 1.0]]
    pts = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)], "x1 DOUBLE, x2 DOUBLE")
    _, comps = fit_plane_pca(pts, as_written=True)
    # The written matrix divides its diagonal by n: 2/3, off-diagonal 1.
    assert sorted(comps.eigenvalues.tolist()) == pytest.approx([2.0 / 3.0 - 1.0, 2.0 / 3.0 + 1.0])


def test_retained_variance_picks_the_fewest_components():
    assert retained_profile(np.array([995.0, 4.0, 1.0]))[2] + 1 == 1
    assert retained_profile(np.array([90.0, 8.0, 2.0]))[2] + 1 == 3
    with pytest.raises(ValueError):
        retained_profile(np.array([0.0, 0.0]))
    with pytest.raises(ValueError):
        decompose(np.zeros((2, 2)))


def test_projection_keeps_one_row_per_input_row(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "k INT, f ARRAY<DOUBLE>")
    u = np.array([[0.6], [0.8]])
    rows = sorted((r.k, r.s) for r in df.select("k", project("f", u).alias("s")).collect())
    assert [k for k, _ in rows] == [1, 2, 3]
    assert [s[0] for _, s in rows] == pytest.approx([0.6, 0.8, 1.4])


def test_fits_reject_empty_input(spark):
    empty = spark.createDataFrame([], "x DOUBLE, y DOUBLE")
    with pytest.raises(ValueError, match="no rows"):
        fit_scaler(empty, ["x"], "y")
    with pytest.raises(ValueError, match="no rows"):
        moments_from_row(list(empty.agg(*moment_aggregates(["x"], "y")).first()), 1)
