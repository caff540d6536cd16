"""Each query with a SQL statement of what it returns agrees with DuckDB."""

import pytest

from helpers import assert_rows_close, duckdb_rows
from tablefit.plans import admissions, chips, digits, housing, points

CASES = [
    (admissions.admission_probabilities, admissions.ADMISSION_PROBABILITIES_SQL),
    (admissions.admission_decisions, admissions.ADMISSION_DECISIONS_SQL),
    (admissions.admission_error_rate, admissions.ADMISSION_ERROR_RATE_SQL),
    (admissions.standardize_applicants, admissions.STANDARDIZE_APPLICANTS_SQL),
    (admissions.seeded_random_split, admissions.SEEDED_RANDOM_SPLIT_SQL),
    (housing.listing_half_mse, housing.LISTING_HALF_MSE_SQL),
    (housing.town_profit_least_squares, housing.TOWN_PROFIT_LEAST_SQUARES_SQL),
    (points.kmeans_cost, points.KMEANS_COST_SQL),
    (points.quantize_points, points.QUANTIZE_POINTS_SQL),
    (points.legacy_shift_scaling, points.LEGACY_SHIFT_SCALING_SQL),
    (chips.polynomial_expand, chips.POLYNOMIAL_EXPAND_SQL),
    (chips.chip_lot_drift, chips.CHIP_LOT_DRIFT_SQL),
    (digits.pixel_column_stats, digits.PIXEL_COLUMN_STATS_SQL),
    (digits.check_digit_input, digits.CHECK_DIGIT_INPUT_SQL),
    (digits.one_vs_rest_expand, digits.ONE_VS_REST_EXPAND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    actual = [tuple(r) for r in job(spark, data_dir).collect()]
    assert_rows_close(actual, duckdb_rows(data_dir, sql), rel=1e-9, abs_tol=1e-9)


def test_predict_listing_prices_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    actual = [(r.listing_id, r.predicted_price) for r in housing.predict_listing_prices(spark, data_dir).collect()]
    expected = [(r[0], r[2]) for r in duckdb_rows(data_dir, housing.PREDICT_LISTING_PRICES_SQL)]
    assert_rows_close(actual, expected)
