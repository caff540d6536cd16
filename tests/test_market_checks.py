"""Resampled price models, town segments and admission cutoffs against plain NumPy."""

import numpy as np
import pandas as pd
import pytest

from tablefit.plans import admissions, housing

FOLDERS = ["sf0.001", "odd"]


def finite_rows(data_root, folder, name, columns):
    rows = pd.read_parquet(f"{data_root}/{folder}/{name}.parquet").drop_duplicates()
    return rows[np.isfinite(rows[columns].astype("float64").to_numpy(float, na_value=np.nan)).all(axis=1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_uncertainty_equals_a_plain_bootstrap(spark, data_root, folder):
    sales = finite_rows(data_root, folder, "listings", ["sqft", "bedrooms", "price"])
    towns = [t[["sqft", "bedrooms", "price"]].to_numpy(float) for _, t in sales.groupby("town_id")]
    rng = np.random.default_rng(77)

    def line(rows):
        x = np.column_stack([np.ones(len(rows)), rows[:, :2]])
        w, _, rank, _ = np.linalg.lstsq(x, rows[:, 2], rcond=None)
        return [*w, w @ [1, 1650, 3]] if rank == 3 else None

    drawn = (line(np.concatenate([towns[i] for i in rng.integers(len(towns), size=len(towns))])) for _ in range(2000))
    drawn = np.array([d for d in drawn if d])
    got = {r.quantity: r for r in housing.house_price_uncertainty(spark, f"{data_root}/{folder}").collect()}
    for k, name in enumerate(["intercept", "w_sqft", "w_bedrooms", "price_at_1650_3"]):
        row, sd = got[name], drawn[:, k].std()
        assert row.estimate == pytest.approx(line(np.concatenate(towns))[k], rel=1e-6)
        assert row.std_error == pytest.approx(sd, rel=0.15)
        assert np.quantile(drawn[:, k], [0.025, 0.975]) == pytest.approx([row.low, row.high], abs=sd / 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_towns_lie_nearest_to_their_own_segment(spark, data_root, folder):
    sales = finite_rows(data_root, folder, "listings", ["sqft", "price"])
    means = sales.groupby("town_id").agg(n_sales=("price", "size"), mean_price=("price", "mean"), mean_sqft=("sqft", "mean"))
    towns = finite_rows(data_root, folder, "towns", ["population"]).set_index("town_id").join(means, how="inner")
    got = housing.town_market_segments(spark, f"{data_root}/{folder}").toPandas().set_index("town_id")
    assert sorted(got.index) == sorted(towns.index) and set(got.segment) == {0, 1, 2}
    got = got.loc[towns.index]
    features = ["population", "mean_price", "mean_sqft"]
    assert np.allclose(got[features], towns[features]) and (got.n_sales == towns.n_sales).all()
    x = towns[features].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    own = got.segment.to_numpy()
    far = np.stack([np.linalg.norm(z - z[own == s].mean(axis=0), axis=1) for s in range(3)], axis=1)
    assert (far[np.arange(len(own)), own] <= far.min(axis=1) + 0.002).all()
    assert got.groupby("segment").mean_price.mean().is_monotonic_increasing


@pytest.mark.parametrize("folder", FOLDERS)
def test_cutoffs_count_wrong_decisions_on_later_applicants(spark, data_root, folder):
    rows = finite_rows(data_root, folder, "applicants", ["exam1", "exam2", "admitted"])
    rows = rows[rows.admitted.isin([0, 1])]
    early = (pd.to_datetime(rows.applied_at, utc=True) < pd.Timestamp("2026-10-01", tz="UTC")).to_numpy()
    x, y = rows[["exam1", "exam2"]].to_numpy(float), rows.admitted.to_numpy(float)
    z = np.column_stack([np.ones(len(x)), (x - x[early].mean(axis=0)) / x[early].std(axis=0)])
    theta = np.array([1.0, 0.0, 0.0])
    for step in range(1, 11):
        h = 1 / (1 + np.exp(-z[early] @ theta))
        theta = theta - 0.5 / np.sqrt(step) * (z[early].T @ (h - y[early])) / early.sum()
    p, y = 1 / (1 + np.exp(-z[~early] @ theta)), y[~early]
    higher = np.sign(p[y == 1][:, None] - p[y == 0][None, :])
    got = admissions.admission_cutoff_tradeoff(spark, f"{data_root}/{folder}").orderBy("cutoff").collect()
    assert len(got) == 99
    for i, row in enumerate(got, 1):
        admit = p >= i / 100
        assert row.cutoff == i / 100
        assert tuple(row)[1:4] == (admit.sum(), (admit & (y == 0)).sum(), (~admit & (y == 1)).sum())
        assert row.auc == pytest.approx((higher.mean() + 1) / 2, abs=1e-9)
