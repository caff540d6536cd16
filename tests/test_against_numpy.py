"""Fitted jobs agree with plain NumPy versions of the same recurrences.

Each check below reads the table with pandas and follows the job's rules
row by row on one machine; it shares no code with the library.
"""

import numpy as np
import pandas as pd
import pytest

from tablefit.operators import kmeans
from tablefit.plans import admissions, chips, digits, housing, photos, points
from tablefit.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _table(data_root, folder, name):
    return pd.read_parquet(f"{data_root}/{folder}/{name}.parquet")


def _scale(x):
    mean = x.mean(axis=0)
    sd = x.std(axis=0, ddof=0)
    safe = np.where(sd == 0, 1.0, sd)
    return np.where(sd == 0, 0.0, (x - mean) / safe), mean, sd


def _descend(z, y, steps, step, w0, logistic=False, l1=0.0):
    theta = np.concatenate([[1.0], np.asarray(w0, float)])
    zz = np.column_stack([np.ones(len(z)), z])
    for t in range(1, steps + 1):
        m = zz @ theta
        h = 1.0 / (1.0 + np.exp(-m)) if logistic else m
        eta = step / np.sqrt(t)
        theta = theta - eta * (zz.T @ (h - y)) / len(y)
        if l1:
            theta = np.sign(theta) * np.maximum(0.0, np.abs(theta) - l1 * eta)
    return theta


def _finite(df, cols):
    ok = np.ones(len(df), dtype=bool)
    for c in cols:
        v = pd.to_numeric(df[c], errors="coerce").to_numpy(dtype=float, na_value=np.nan)
        ok &= np.isfinite(v)
    return df[ok]


@pytest.mark.parametrize("folder", FOLDERS)
def test_town_profit_regression(spark, data_root, folder):
    towns = _finite(_table(data_root, folder, "towns"), ["population", "truck_profit"])
    x = towns[["population"]].to_numpy(float)
    y = towns["truck_profit"].to_numpy(float)
    z, mean, sd = _scale(x)
    ym, ys = y.mean(), y.std(ddof=1)
    zy = (y - ym) / ys
    b, w = _descend(z, zy, 30, 0.6, [0.8])
    half_mse = np.sum((b + z[:, 0] * w - zy) ** 2) / (2 * len(y))
    at = lambda pop: ((b + w * (pop - mean[0]) / sd[0]) * ys + ym) * 10000
    row = housing.town_profit_regression(spark, f"{data_root}/{folder}").first()
    assert row.n_rows == len(y)
    got = [row.intercept, row.weight, row.half_mse, row.profit_at_35000, row.profit_at_70000]
    assert got == pytest.approx([b, w, half_mse, at(3.5), at(7.0)], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_house_price_regression(spark, data_root, folder):
    cols = ["sqft", "bedrooms", "price"]
    sales = _finite(_table(data_root, folder, "listings").drop_duplicates(), cols)
    x = sales[["sqft", "bedrooms"]].to_numpy(float)
    y = sales["price"].to_numpy(float)
    z, mean, sd = _scale(x)
    ym, ys = y.mean(), y.std(ddof=1)
    zy = (y - ym) / ys
    theta = _descend(z, zy, 10, 0.8, [0.0, 0.0])
    half_mse = np.sum((np.column_stack([np.ones(len(z)), z]) @ theta - zy) ** 2) / (2 * len(y))
    q = (np.array([1650.0, 3.0]) - mean) / np.where(sd == 0, 1.0, sd)
    price = (theta[0] + theta[1:] @ q) * ys + ym
    row = housing.house_price_regression(spark, f"{data_root}/{folder}").first()
    assert row.n_rows == len(y)
    got = [row.intercept, row.w_sqft, row.w_bedrooms, row.half_mse, row.price_at_1650_3]
    assert got == pytest.approx([*theta, half_mse, price], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_admission_classifier(spark, data_root, folder):
    apps = _table(data_root, folder, "applicants").drop_duplicates()
    apps = apps[apps["exam1"].notna() & apps["exam2"].notna() & apps["admitted"].isin([0, 1])]
    x = apps[["exam1", "exam2"]].to_numpy(float)
    y = apps["admitted"].to_numpy(float)
    z, mean, sd = _scale(x)
    theta = _descend(z, y, 10, 0.5, [0.0, 0.0], logistic=True)
    m = np.column_stack([np.ones(len(z)), z]) @ theta
    error = np.mean((m >= 0).astype(float) != y)
    p = lambda a, b: 1.0 / (1.0 + np.exp(-(theta[0] + theta[1:] @ ((np.array([a, b]) - mean) / sd))))
    row = admissions.admission_classifier(spark, f"{data_root}/{folder}").first()
    assert row.n_rows == len(y)
    got = [row.intercept, row.w_exam1, row.w_exam2, row.error_rate, row.p_85_45, row.p_25_45]
    assert got == pytest.approx([*theta, error, p(85, 45), p(25, 45)], rel=1e-9, abs=1e-12)
    assert (row.admit_85_45, row.admit_25_45) == (int(p(85, 45) >= 0.5), int(p(25, 45) >= 0.5))


def _terms(a, b):
    out = []
    for i in range(1, 5):
        for j in range(i + 1):
            out.append(a ** (i - j) * b**j)
    return out[::-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_chip_poly_classifier(spark, data_root, folder):
    tests = _table(data_root, folder, "chip_tests")
    # The copy received first stands for the test.
    order = ["received_at", "tested_at", "test1", "test2", "accepted", "lot_id"]
    tests = tests.sort_values(["test_id", *order]).drop_duplicates("test_id")
    x = np.array([_terms(a, b) for a, b in zip(tests["test1"], tests["test2"])])
    y = tests["accepted"].to_numpy(float)
    z, mean, sd = _scale(x)
    theta = _descend(z, y, 20, 1.0, np.zeros(14), logistic=True, l1=0.05)
    m = np.column_stack([np.ones(len(z)), z]) @ theta
    error = np.mean((m >= 0).astype(float) != y)
    decide = lambda a, b: int(theta[0] + theta[1:] @ np.where(sd == 0, 0.0, (np.array(_terms(a, b)) - mean) / np.where(sd == 0, 1.0, sd)) >= 0)
    row = chips.chip_poly_classifier(spark, f"{data_root}/{folder}").first()
    assert row.n_rows == len(y)
    assert [row.intercept, *row.weights] == pytest.approx(list(theta), rel=1e-9, abs=1e-12)
    assert row.error_rate == pytest.approx(error)
    assert (row.accept_1, row.accept_2) == (decide(-0.21947, -0.016813), decide(0.60426, 0.59722))


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_from_start(spark, data_root, folder):
    pts = _table(data_root, folder, "plane_points")
    pts = pts[(pts["dataset"] == "blobs") & pts["x1"].notna() & pts["x2"].notna()].drop_duplicates("point_id")
    x = pts[["x1", "x2"]].to_numpy(float)
    c = np.array([[1.0, 5.0], [6.0, 1.0], [8.0, 8.0]])
    steps = 0
    for _ in range(20):
        label = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(axis=2), axis=1)
        new = np.array([x[label == i].mean(axis=0) if np.any(label == i) else c[i] for i in range(3)])
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c, steps = new, steps + 1
        if moved <= 1e-3:
            break
    d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    label = np.argmin(d, axis=1)
    cost = d.min(axis=1).sum()
    rows = sorted(points.kmeans_from_start(spark, f"{data_root}/{folder}").collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in rows] == [0, 1, 2]
    for r in rows:
        assert (r.c_x1, r.c_x2) == pytest.approx(tuple(c[r.cluster]), rel=1e-9)
        assert r.n_points == int(np.sum(label == r.cluster))
        assert r.cost == pytest.approx(cost, rel=1e-9)
        assert r.steps == steps


@pytest.mark.parametrize("folder", FOLDERS)
def test_ellipse_pca_projection(spark, data_root, folder):
    pts = _table(data_root, folder, "plane_points")
    pts = pts[(pts["dataset"] == "ellipse") & pts["x1"].notna() & pts["x2"].notna()].drop_duplicates("point_id")
    z, _, _ = _scale(pts[["x1", "x2"]].to_numpy(float))
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, ddof=1))
    u = vecs[:, np.argmax(vals)]
    first = u[np.nonzero(np.abs(u) > 1e-9)[0][0]]
    u = u if first > 0 else -u
    expected = dict(zip(pts["point_id"], z @ u))
    got = {r.point_id: r.score for r in points.ellipse_pca_projection(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_digit_one_vs_rest(spark, data_root):
    images = _table(data_root, "sf0.001", "digit_images")
    ok = images["pixels"].map(lambda p: p is not None and len(p) == 400 and not any(v is None for v in p))
    images = images[ok & images["digit"].notna()]
    x = np.vstack(images["pixels"].map(lambda p: np.asarray(p, float)).to_list())
    digit = images["digit"].to_numpy()
    z, _, _ = _scale(x)
    classes = np.unique(digit)
    thetas = np.array([_descend(z, (digit == c).astype(float), 50, 1.0, np.zeros(400), logistic=True) for c in classes])
    margins = np.column_stack([np.ones(len(z)), z]) @ thetas.T
    error = np.mean(classes[np.argmax(margins, axis=1)] != digit)
    rows = {r.digit: r for r in digits.digit_one_vs_rest(spark, f"{data_root}/sf0.001").collect()}
    assert sorted(rows) == list(classes)
    for c, theta in zip(classes, thetas):
        r = rows[c]
        assert [r.intercept, *r.weights] == pytest.approx(list(theta), rel=1e-7, abs=1e-10)
        assert r.error_rate == pytest.approx(error)
        assert r.n_rows == len(digit)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_refit_ends_with_the_full_model(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    months = sorted(admissions.monthly_admission_refit(spark, data_dir).collect(), key=lambda r: r.month_start)
    full = admissions.admission_classifier(spark, data_dir).first()
    last = months[-1]
    assert last.n_rows == full.n_rows
    assert [last.intercept, last.w_exam1, last.w_exam2, last.error_rate] == pytest.approx(
        [full.intercept, full.w_exam1, full.w_exam2, full.error_rate], rel=1e-9, abs=1e-12
    )
    apps = _table(data_root, folder, "applicants")
    utc_months = apps["applied_at"].dropna().dt.tz_convert("UTC").dt.strftime("%Y-%m").unique()
    assert sorted(r.month_start.strftime("%Y-%m") for r in months) == sorted(utc_months)
    assert [r.n_rows for r in months] == sorted(r.n_rows for r in months)


def _photo_pixels(data_root, folder):
    px = _table(data_root, folder, "photo_pixels")
    px = px[px["red"].notna() & px["green"].notna() & px["blue"].notna()].drop_duplicates("pixel_id")
    return px.sort_values("pixel_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_photo_palette_fixed_start(spark, data_root, folder):
    expected = {}
    for photo, g in _photo_pixels(data_root, folder).groupby("photo_id"):
        x = g[["red", "green", "blue"]].to_numpy(float)
        start = []
        for colour in map(tuple, x):
            if colour not in start:
                start.append(colour)
            if len(start) == 16:
                break
        c = np.array(start)
        for _ in range(20):
            label = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(axis=2), axis=1)
            new = np.array([x[label == i].mean(axis=0) if np.any(label == i) else c[i] for i in range(len(c))])
            moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
            c = new
            if moved <= 1e-3:
                break
        d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
        label = np.argmin(d, axis=1)
        for i in range(len(c)):
            expected[(photo, i)] = (*c[i], int(np.sum(label == i)), d.min(axis=1).sum())
    rows = photos.photo_palette_fixed_start(spark, f"{data_root}/{folder}").collect()
    got = {(r.photo_id, r.cluster): (r.red, r.green, r.blue, r.n_pixels, r.photo_cost) for r in rows}
    assert got.keys() == expected.keys()
    for key, e in expected.items():
        assert got[key][3] == e[3]
        assert got[key][:3] + got[key][4:] == pytest.approx(e[:3] + e[4:], rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("folder, open_points", [("sf0.001", kmeans.OPEN_POINTS), ("odd", kmeans.OPEN_POINTS), ("sf0.001", 200)])
def test_photo_palette_cost_by_k(spark, data_root, folder, open_points, monkeypatch):
    monkeypatch.setattr(kmeans.grouped_kmeans, "__defaults__", (open_points,))
    expected = {}
    for photo, g in _photo_pixels(data_root, folder).groupby("photo_id"):
        x, w = np.unique(g[["red", "green", "blue"]].to_numpy(float), axis=0, return_counts=True)
        chosen = [x[0]]
        while len(chosen) < 16:
            d = ((x[:, None] - np.array(chosen)) ** 2).sum(axis=2).min(axis=1)
            if d.max() == 0:
                break
            chosen.append(x[np.flatnonzero(d >= d.max() - 1e-12)[0]])
        for k in (2, 4, 8, 16):
            c, moved = np.array(chosen[:k]), 1.0
            while moved > 1e-3:
                d = ((x[:, None] - c) ** 2).sum(axis=2)
                own = (d <= d.min(axis=1, keepdims=True) + 1e-12).argmax(axis=1)
                new = np.array([np.average(x[own == i], axis=0, weights=w[own == i]) if (own == i).any() else c[i] for i in range(len(c))])
                c, moved = new, np.sqrt(((new - c) ** 2).sum(axis=1)).max()
            expected[photo, k] = (w.sum(), (w * ((x[:, None] - c) ** 2).sum(axis=2).min(axis=1)).sum())
    rows = photos.photo_palette_cost_by_k(spark, f"{data_root}/{folder}").collect()
    found = {(r.photo_id, r.palette_size): (r.n_pixels, r.cost) for r in rows}
    assert found.keys() == expected.keys()
    for key, (n, cost) in expected.items():
        assert found[key] == (n, pytest.approx(cost, rel=1e-9, abs=1e-12))


@pytest.mark.parametrize("folder", FOLDERS)
def test_photo_color_quantization_is_a_fixed_point(spark, data_root, folder):
    px = _photo_pixels(data_root, folder)
    rows = photos.photo_color_quantization(spark, f"{data_root}/{folder}").toPandas()
    assert sorted(rows["pixel_id"]) == sorted(px["pixel_id"])
    merged = rows.merge(px, on=["pixel_id", "photo_id"], suffixes=("", "_px"))
    for photo, g in merged.groupby("photo_id"):
        palette = g.groupby("cluster")[["red", "green", "blue"]].first()
        assert len(palette) <= 16
        x = g[["red_px", "green_px", "blue_px"]].to_numpy(float)
        # Pixels of equal colour share a cluster.
        assert (g.groupby(["red_px", "green_px", "blue_px"])["cluster"].nunique() == 1).all()
        # Every palette colour is within 0.001 of the mean of its pixels.
        means = g.groupby("cluster")[["red_px", "green_px", "blue_px"]].mean().to_numpy()
        assert np.sqrt(((means - palette.to_numpy()) ** 2).sum(axis=1)).max() <= 1e-3 + 1e-12
        # Every pixel sits at a nearest palette colour.
        d = ((x[:, None, :] - palette.to_numpy()[None]) ** 2).sum(axis=2)
        own = ((x - g[["red", "green", "blue"]].to_numpy(float)) ** 2).sum(axis=1)
        assert np.all(own <= d.min(axis=1) + 1e-12)


def test_digit_confusion_matrix_adds_up(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    cells = digits.digit_confusion_matrix(spark, data_dir).collect()
    model = digits.digit_one_vs_rest(spark, data_dir).first()
    assert sum(c.n_images for c in cells) == model.n_rows
    wrong = sum(c.n_images for c in cells if c.digit != c.predicted_digit)
    assert wrong / model.n_rows == pytest.approx(model.error_rate)
    preds = {}
    for r in digits.digit_predictions(spark, data_dir).collect():
        preds[(r.digit, r.predicted_digit)] = preds.get((r.digit, r.predicted_digit), 0) + 1
    assert {(c.digit, c.predicted_digit): c.n_images for c in cells} == preds
    by_digit = {}
    for c in cells:
        by_digit[c.digit] = by_digit.get(c.digit, 0.0) + c.share_of_digit
    assert all(v == pytest.approx(1.0) for v in by_digit.values())


def _usable_digits(data_root, folder):
    images = _table(data_root, folder, "digit_images")
    ok = images["pixels"].map(lambda p: p is not None and len(p) == 400 and np.isfinite(np.array(p, dtype=float)).all())
    images = images[ok & images["digit"].notna()]
    return images["image_id"].to_numpy(), images["digit"].to_numpy(), np.vstack(images["pixels"].to_list()).astype(float)


def test_digit_label_audit(spark, data_root):
    ids, digit, x = _usable_digits(data_root, "sf0.001")
    expected = {}
    for fold in range(5):
        seen, held = ids % 5 != fold, ids % 5 == fold
        z, mean, sd = _scale(x[seen])
        classes = np.unique(digit[seen])
        thetas = np.array([_descend(z, (digit[seen] == c).astype(float), 50, 1.0, np.zeros(400), logistic=True) for c in classes])
        zh = np.where(sd == 0, 0.0, (x[held] - mean) / np.where(sd == 0, 1.0, sd))
        for i, d, m in zip(ids[held], digit[held], np.column_stack([np.ones(len(zh)), zh]) @ thetas.T):
            if classes[m.argmax()] != d:
                expected[i] = (d, classes[m.argmax()], m.max() - m[classes == d][0] if d in classes else None)
    got = {r.image_id: (r.digit, r.predicted_digit, r.doubt) for r in digits.digit_label_audit(spark, f"{data_root}/sf0.001").collect()}
    assert got.keys() == expected.keys()
    for i, (d, p, doubt) in expected.items():
        assert got[i][:2] == (d, p) and got[i][2] == pytest.approx(doubt, rel=1e-6)


def test_digit_pca_classifier(spark, data_root):
    _, digit, x = _usable_digits(data_root, "sf0.001")
    vals = np.linalg.eigvalsh(np.cov(_scale(x)[0], rowvar=False))[::-1]
    kept = np.cumsum(vals) / vals.sum()
    rows = {r.n_components: r for r in digits.digit_pca_classifier(spark, f"{data_root}/sf0.001").collect()}
    assert rows.keys() == {10, int(np.argmax(kept >= 0.99)) + 1, 400}
    for k, r in rows.items():
        assert r.retained == pytest.approx(kept[k - 1]) and r.n_rows == len(digit)
    assert rows[400].error_rate == pytest.approx(digits.digit_one_vs_rest(spark, f"{data_root}/sf0.001").first().error_rate)


def test_town_price_gap(spark, data_root):
    sales = _finite(_table(data_root, "sf0.001", "listings").drop_duplicates(), ["sqft", "bedrooms", "price"])
    a = np.column_stack([np.ones(len(sales)), sales[["sqft", "bedrooms"]].to_numpy(float)])
    price = sales["price"].to_numpy(float)
    gap = price - a @ np.linalg.lstsq(a, price, rcond=None)[0]
    expected = pd.Series(gap).groupby(sales["town_id"].to_numpy()).agg(["size", "mean"])
    names = _table(data_root, "sf0.001", "towns").set_index("town_id")["town_name"]
    rows = housing.town_price_gap(spark, f"{data_root}/sf0.001").collect()
    assert {r.town_id for r in rows} == set(expected.index)
    for r in rows:
        assert r.n_sales == expected["size"][r.town_id] and r.town_name == names.get(r.town_id)
        assert r.mean_gap == pytest.approx(expected["mean"][r.town_id], rel=1e-6, abs=1e-4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_chip_model_selection(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {(r.degree, r.penalty): r for r in chips.chip_model_selection(spark, data_dir).collect()}
    assert len(rows) == 24 and sum(r.chosen for r in rows.values()) == 1
    assert rows[4, 0.05].test_error == pytest.approx(chips.chip_poly_holdout(spark, data_dir).first().error_rate)
    chosen = next(r for r in rows.values() if r.chosen)
    assert (chosen.test_error, chosen.degree, -chosen.penalty) == min((r.test_error, r.degree, -r.penalty) for r in rows.values())
    kept = chips.one_per_test(read_table(spark, data_dir, "chip_tests")).toPandas()
    early = (kept["tested_at"] < "2026-10-01").to_numpy()
    a, b, y = (kept[c].to_numpy(float) for c in ("test1", "test2", "accepted"))
    for degree, penalty in ((1, 0.0), (3, 0.1), (6, 0.01)):
        x = np.column_stack([a ** (i - j) * b**j for i in range(1, degree + 1) for j in range(i + 1)])
        z, mean, sd = _scale(x[early])
        theta = _descend(z, y[early], 20, 1.0, np.zeros(x.shape[1]), logistic=True, l1=penalty)
        wrong = (np.column_stack([np.ones(len(x)), (x - mean) / sd]) @ theta >= 0) != y
        assert rows[degree, penalty].train_error == pytest.approx(wrong[early].mean(), abs=2 / early.sum())
        assert rows[degree, penalty].test_error == pytest.approx(wrong[~early].mean(), abs=2 / (~early).sum())
