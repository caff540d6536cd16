"""Microchip quality assurance: L1-penalised logistic regression on polynomial terms.

Two test results are expanded into the 14 terms of degree up to 4 before
scaling, then twenty logistic gradient steps with an L1 shrink follow.  The
jobs here run that fit over ``chip_tests``, the unpenalised alternative, a
per-lot error report and a time-based holdout check.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.times import utc_date, utc_instant
from tablefit.operators.features import n_polynomial_terms, polynomial_terms, polynomial_values
from tablefit.operators.fitting import LogisticFit, error_rate, fit_logistic_scaled
from tablefit.operators.gradient import DescentSettings, descend_wide, persisted
from tablefit.operators.models import scaled_products
from tablefit.operators.scaling import fit_array_scaler, fit_scaler
from tablefit.sources.tables import read_table

DEGREE = 4
N_TERMS = n_polynomial_terms(DEGREE)
TERM_COLS = [f"t{i}" for i in range(N_TERMS)]
# Settings of the chip program: 20 steps of 1.0 from zero weights, L1 penalty 0.05.
CHIP_SETTINGS = DescentSettings(iterations=20, step=1.0, loss="logistic", l1=0.05)
CHIP_SETTINGS_UNPENALISED = DescentSettings(iterations=20, step=1.0, loss="logistic")
# The two chips the program decides, as (test1, test2).
SAMPLE_CHIPS = ((-0.21947, -0.016813), (0.60426, 0.59722))
# Tests before this instant train the holdout model; later ones test it.
HOLDOUT_CUTOFF = "2026-10-01 00:00:00"


# Columns that order the copies of a test: the copy received first counts.
COPY_ORDER = ("received_at", "tested_at", "lot_id", "test1", "test2", "accepted")


def one_per_test(chips: DataFrame) -> DataFrame:
    """One row per test_id: the copy received first, the same copy whatever the partitioning.

    A test sent again may repeat its values or, when an id was reused, carry
    other ones; ties in arrival time fall to the remaining columns in order.
    The minimum is a partial aggregation, so a test id repeated many times is
    still reduced in parallel.
    """
    first = F.min(F.struct(*[F.col(c) for c in COPY_ORDER])).alias("_first")
    return chips.groupBy("test_id").agg(first).select("test_id", *[F.col(f"_first.{c}").alias(c) for c in COPY_ORDER])


def with_terms(df: DataFrame, a: str = "test1", b: str = "test2") -> DataFrame:
    return df.select("*", *[t.alias(name) for t, name in zip(polynomial_terms(a, b, DEGREE), TERM_COLS)])


def fit_chips(rows: DataFrame, settings: DescentSettings = CHIP_SETTINGS, label: str = "accepted") -> LogisticFit:
    return fit_logistic_scaled(with_terms(rows), TERM_COLS, label, settings)


def sample_decisions(fit: LogisticFit) -> list[int]:
    return [fit.model.decision_value(polynomial_values(a, b, DEGREE)) for a, b in SAMPLE_CHIPS]


def classifier_row(fit: LogisticFit) -> tuple:
    p = fit.model.params
    a1, a2 = sample_decisions(fit)
    return (p.intercept, list(p.weights), fit.error_rate, a1, a2, fit.n_rows)


CLASSIFIER_SCHEMA = "intercept DOUBLE, weights ARRAY<DOUBLE>, error_rate DOUBLE, accept_1 INT, accept_2 INT, n_rows BIGINT"


def chip_poly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-4 terms, scaling and 20 L1-penalised logistic steps; error and two decisions."""
    fit = fit_chips(one_per_test(read_table(spark, data_dir, "chip_tests")))
    return spark.createDataFrame([classifier_row(fit)], CLASSIFIER_SCHEMA)


def chip_poly_unregularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same classifier without the L1 shrink after each step."""
    fit = fit_chips(one_per_test(read_table(spark, data_dir, "chip_tests")), CHIP_SETTINGS_UNPENALISED)
    return spark.createDataFrame([classifier_row(fit)], CLASSIFIER_SCHEMA)


def polynomial_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 polynomial terms of each test, in the order fitted weights use."""
    chips = one_per_test(read_table(spark, data_dir, "chip_tests"))
    return chips.select("test_id", "accepted", F.array(*polynomial_terms("test1", "test2", DEGREE)).alias("terms"))


def chip_error_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit once on all tests, then the misclassification rate of every lot.

    The per-lot count is a grouped aggregation with partial sums, so a lot
    holding a large share of the tests is still counted in parallel.
    """
    rows = one_per_test(read_table(spark, data_dir, "chip_tests"))
    fit = fit_chips(rows)
    decided = with_terms(rows).select(
        "lot_id", "accepted", fit.model.decision(TERM_COLS).alias("decision")
    )
    return (
        decided.groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("n_tests"),
            F.sum((F.col("decision") != F.col("accepted")).cast("long")).alias("n_wrong"),
        )
        .select("lot_id", "n_tests", "n_wrong", (F.col("n_wrong") / F.col("n_tests")).alias("error_rate"))
    )


def chip_poly_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on tests before October, measure the error on later tests."""
    rows = one_per_test(read_table(spark, data_dir, "chip_tests"))
    cutoff = utc_instant(HOLDOUT_CUTOFF)
    fit = fit_chips(rows.where(F.col("tested_at") < cutoff))
    test = with_terms(rows.where(F.col("tested_at") >= cutoff))
    held = error_rate(test, fit.model.decision(TERM_COLS), "accepted")
    return held.select(F.lit(fit.n_rows).cast("bigint").alias("n_train"), F.col("n_rows").alias("n_test"), "error_rate")


# Candidate settings of the classifier: polynomial degrees and L1 penalties.
CANDIDATE_DEGREES = (1, 2, 3, 4, 5, 6)
CANDIDATE_PENALTIES = (0.0, 0.01, 0.05, 0.1)


def chip_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every degree and L1 penalty, trained on tests before October and judged on later ones.

    All candidates share each pass over the training rows: they are models over
    the terms of the highest degree, of which each uses those up to its own.
    The lowest error on later tests is chosen; on ties the lowest degree, then
    the highest penalty.
    """
    top = max(CANDIDATE_DEGREES)
    width = n_polynomial_terms(top)
    # Terms come in falling degree, i + 1 of degree i.
    degrees = np.repeat(np.arange(top, 0, -1), np.arange(top + 1, 1, -1))
    models = [(d, p) for d in CANDIDATE_DEGREES for p in CANDIDATE_PENALTIES]
    tests = one_per_test(read_table(spark, data_dir, "chip_tests")).select(
        F.array(*polynomial_terms("test1", "test2", top)).alias("terms"),
        "accepted",
        (F.col("tested_at") < utc_instant(HOLDOUT_CUTOFF)).alias("trains"),
    )
    tests = persisted(tests)
    try:
        train = tests.where("trains")
        _, scaler = fit_array_scaler(train, "terms", width)
        fits = descend_wide(
            train, "terms", "accepted", width, CHIP_SETTINGS, scaler=scaler,
            penalties=[p for _, p in models], used=np.array([degrees <= d for d, _ in models]),
        )
        weights, intercepts = np.array([f.weights for f in fits]), np.array([f.intercept for f in fits])
        judged = tests.select("accepted", "trains", scaled_products("terms", weights, intercepts, scaler).alias("margins"))
        wrong = [F.avg(((F.get("margins", F.lit(i)) >= 0).cast("int") != F.col("accepted")).cast("double")) for i in range(len(models))]
        errors = {r["trains"]: r["errors"] for r in judged.groupBy("trains").agg(F.array(*wrong).alias("errors")).collect()}
    finally:
        tests.unpersist()
    train_errors, test_errors = (errors.get(side, [None] * len(models)) for side in (True, False))
    judged_models = [i for i in range(len(models)) if test_errors[i] is not None]
    best = min(judged_models, key=lambda i: (test_errors[i], models[i][0], -models[i][1]), default=None)
    rows = [(*models[i], train_errors[i], test_errors[i], i == best) for i in range(len(models))]
    return spark.createDataFrame(rows, "degree INT, penalty DOUBLE, train_error DOUBLE, test_error DOUBLE, chosen BOOLEAN")


# A lot drifts when a weekly mean lies this many standard errors from the overall mean.
DRIFT_LIMIT = 3.0


def chip_lot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and week, how far its mean test results lie from those the classifier was scaled with.

    Shifts are in deviations of a single test; a lot drifts when one of them
    is beyond what so many tests would show by chance.
    """
    rows = one_per_test(read_table(spark, data_dir, "chip_tests"))
    scaler = fit_scaler(rows, ["test1", "test2"]).features
    weekly = rows.groupBy("lot_id", F.trunc(utc_date("tested_at"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_tests"), F.avg("test1").alias("mean_test1"), F.avg("test2").alias("mean_test2")
    )
    shifts = scaler.scale(["mean_test1", "mean_test2"])
    far = F.greatest(*[F.abs(s) for s in shifts]) * F.sqrt("n_tests") > DRIFT_LIMIT
    return weekly.select("*", shifts[0].alias("shift_test1"), shifts[1].alias("shift_test2"), far.alias("drifted"))


CHIP_LOT_DRIFT_SQL = """
WITH t AS (
  SELECT * FROM chip_tests
  QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY received_at, tested_at, lot_id, test1, test2, accepted) = 1
), s AS (SELECT avg(test1) AS m1, stddev_pop(test1) AS s1, avg(test2) AS m2, stddev_pop(test2) AS s2 FROM t
), w AS (
  SELECT lot_id, date_trunc('week', tested_at)::DATE AS week_start, count(*)::BIGINT AS n_tests,
         avg(test1) AS mean_test1, avg(test2) AS mean_test2
  FROM t GROUP BY ALL
), d AS (SELECT w.*, (mean_test1 - m1) / s1 AS shift_test1, (mean_test2 - m2) / s2 AS shift_test2 FROM w, s)
SELECT *, greatest(abs(shift_test1), abs(shift_test2)) * sqrt(n_tests) > 3 AS drifted FROM d
"""

# DuckDB statement for the 14 degree-4 terms of each test, from b^4 down to a.
POLYNOMIAL_EXPAND_SQL = """
WITH t AS (
  SELECT test_id, accepted, test1 AS a, test2 AS b
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY test_id ORDER BY received_at, tested_at, lot_id, test1, test2, accepted) AS rn
    FROM chip_tests
  ) WHERE rn = 1
)
SELECT test_id, accepted,
       [b * b * b * b, a * (b * b * b), (a * a) * (b * b), (a * a * a) * b, a * a * a * a,
        b * b * b, a * (b * b), (a * a) * b, a * a * a,
        b * b, a * b, a * a,
        b, a] AS terms
FROM t
"""
