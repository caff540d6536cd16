"""Statistics of all rows do not depend on how these are partitioned."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import buckets
from tablefit.operators.fitting import fit_linear_scaled
from tablefit.operators.gradient import DescentSettings
from tablefit.operators.partials import PIECE_NUMBERS, merged
from tablefit.operators.scaling import array_column_stats, fit_array_scaler, fit_scaler
from tablefit.plans import admissions, housing, points

PARTITIONS = [1, 3]


@pytest.mark.parametrize("n", PARTITIONS)
def test_array_statistics_with_odd_values(spark, n):
    nan, inf = float("nan"), float("inf")
    rows = [
        [7.7, nan, 1e9 + 1, 1.0, None, nan], [7.7, 1.0, 1e9 + 2, inf, None, nan], [7.7, 2.0, 1e9 + 3, 2.0, 5.0, nan], None, [], [7.7], [7.7],
    ]
    df = spark.createDataFrame([(r,) for r in rows], "f ARRAY<DOUBLE>").repartition(n)
    found = {r.idx: (r.n, r.mean, r.sd) for r in array_column_stats(df, "f").collect()}
    assert found[0] == (5, 7.7, 0.0)
    assert found[2] == (3, 1e9 + 2, pytest.approx(0.816497, abs=1e-6))
    assert found[4] == (1, 5.0, 0.0)
    for i, count in ((1, 3), (3, 3), (5, 3)):
        assert found[i][0] == count and np.isnan(found[i][1:]).all()
    _, scaler = fit_array_scaler(spark.createDataFrame([([7.7, nan],)] * 3, "f ARRAY<DOUBLE>").repartition(n), "f", 2)
    assert scaler.std[0] == 0.0 and np.isnan(scaler.std[1])


@pytest.mark.parametrize("n", PARTITIONS)
def test_constant_columns_scale_to_zero_in_every_fit(spark, n):
    df = spark.createDataFrame([(7.7, float(i), 3.0 * i) for i in range(11)], "a DOUBLE, x DOUBLE, y DOUBLE").repartition(n)
    fit = fit_linear_scaled(df, ["a", "x"], "y", DescentSettings(iterations=30, step=0.6))
    assert fit.model.scaler.std[0] == 0.0
    assert df.limit(1).selectExpr("8.0 AS a", "5.0 AS x").select(fit.model.predict(["a", "x"])).first()[0] == pytest.approx(15.0, abs=0.5)
    nans = spark.createDataFrame([(float("nan"),)] * 4, "a DOUBLE").repartition(n)
    assert np.isnan(fit_scaler(nans, ["a"]).features.std[0])
    plane = df.selectExpr("a AS x1", "x AS x2")
    scaler, comps = points.fit_plane_pca(plane)
    assert scaler.std[0] == 0.0 and comps.vectors[:, 0] == pytest.approx([0.0, 1.0])


def test_blocks_larger_than_a_piece_are_put_together(spark):
    width = 2 * PIECE_NUMBERS + 5

    def part(batches):
        n = sum(b.num_rows for b in batches)
        return np.vstack([np.arange(width) * n, np.full(width, n)]) if n else None

    total = merged(spark.range(100).repartition(7), part)
    assert (total == np.vstack([np.arange(width) * 100, np.full(width, 100)])).all()
    assert merged(spark.range(0), part) is None


def test_shuffled_rows_do_not_follow_the_number_of_splits(spark):
    tasks = []

    def part(batches):
        for _ in batches:
            pass
        return np.ones((1, 1))

    for splits in (50, 200):
        tasks.append(merged(spark.range(1000).repartition(splits), part)[0, 0])
    assert tasks[0] == tasks[1]


def test_steps_on_half_the_rows_read_half_the_files(spark):
    rows = spark.range(20_000).selectExpr("id", "CAST(id AS DOUBLE) AS x")
    stored = buckets.in_buckets(rows, 3, ["id"])
    assert sorted(stored.select("id", "x").collect()) == sorted(rows.collect())
    files = len(stored.inputFiles())
    drawn = [buckets.draw_rows(stored, 0.5, seed, ["id"]) for seed in (1, 2)]
    for batch in drawn:
        # The scan leaves out folders of other buckets.
        plan = batch._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ IN", plan)
        assert batch.select(F.input_file_name()).distinct().count() == pytest.approx(files / 2, rel=0.2)
        assert batch.count() == pytest.approx(10_000, rel=0.05)
    assert {r.id for r in drawn[0].collect()} != {r.id for r in drawn[1].collect()}
    assert buckets.draw_rows(stored, 0.01, 5, ["id"]).count() == pytest.approx(200, rel=0.4)


def test_fits_on_half_batches_come_near_the_full_fit(spark, small_dir):
    price = housing.fit_linear_minibatch_prices(spark, small_dir).first()
    full = housing.house_price_regression(spark, small_dir).first()
    assert price.n_rows == full.n_rows and price.half_mse == pytest.approx(full.half_mse, rel=0.2)
    assert tuple(price) == pytest.approx(tuple(housing.fit_linear_minibatch_prices(spark, small_dir).first()))
    admission = admissions.fit_logistic_minibatch(spark, small_dir).first()
    assert admission.error_rate == pytest.approx(admissions.admission_classifier(spark, small_dir).first().error_rate, abs=0.05)
