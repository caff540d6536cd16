"""Food-truck profit by town and house prices: linear regression jobs.

The original programs fit a line by a fixed number of gradient steps on
scaled data and report half the mean squared error in scaled units.  These
jobs run the same fits over the ``towns`` and ``listings`` tables, plus the
exact least-squares answers they approach, stored-model scoring, per-town
models and a time-based holdout check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.times import utc_instant
from tablefit.functions.vectors import all_finite, dot
from tablefit.operators.fitting import LinearFit, fit_linear_minibatch, fit_linear_scaled
from tablefit.operators.gradient import (
    DescentSettings,
    descend_moment_arrays,
    half_mse_arrays,
    persisted,
)
from tablefit.operators.kmeans import lloyd, nearest, seeded_start
from tablefit.operators.least_squares import (
    LeastSquares,
    covariance_aggregates,
    mean_squared_error,
    solve,
    summary_from_row,
)
from tablefit.operators.models import LinearModel
from tablefit.operators.gradient import Params
from tablefit.operators.scaling import Scaler, deviation, fit_scaler
from tablefit.sources.tables import read_table, stored_table

# Settings of the single-feature profit program: 30 steps of 0.6 from weight 0.8.
TOWN_PROFIT_SETTINGS = DescentSettings(iterations=30, step=0.6)
TOWN_PROFIT_START = (0.8,)
# Settings of the house price program: 10 steps of 0.8 from zero weights.
HOUSE_PRICE_SETTINGS = DescentSettings(iterations=10, step=0.8)
HOUSE_FEATURES = ("sqft", "bedrooms")
# Profit is recorded in units of 10,000.
PROFIT_UNIT = 10000.0
# Listings before this instant train the holdout model; later ones test it.
HOLDOUT_CUTOFF = "2026-10-01 00:00:00"
# Towns with fewer clean sales than this get no model of their own.
MIN_TOWN_SALES = 30
# Towns are resampled in this many blocks.
TOWN_BLOCKS = 64

# A stored price model in scaled units with the statistics it was fitted with.
STORED_PRICE_MODEL = LinearModel(
    Params(0.0, (0.8, -0.1)),
    Scaler((1900.0, 3.0), (750.0, 1.0)),
    Scaler((330000.0,), (110000.0,)),
)


# --------------------------------------------------------------------------- towns


def surveyed_towns(towns: DataFrame) -> DataFrame:
    """Towns whose population and profit are both known and finite."""
    return towns.where(all_finite(["population", "truck_profit"]))


def fit_town_profit(towns: DataFrame) -> LinearFit:
    return fit_linear_scaled(
        surveyed_towns(towns), ["population"], "truck_profit", TOWN_PROFIT_SETTINGS, TOWN_PROFIT_START
    )


def town_profit_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit against population by 30 scaled gradient steps; error and two forecasts."""
    fit = fit_town_profit(read_table(spark, data_dir, "towns"))
    m = fit.model
    row = (
        m.params.intercept,
        m.params.weights[0],
        fit.half_mse,
        m.predict_value([3.5]) * PROFIT_UNIT,
        m.predict_value([7.0]) * PROFIT_UNIT,
        fit.n_rows,
    )
    return spark.createDataFrame(
        [row],
        "intercept DOUBLE, weight DOUBLE, half_mse DOUBLE, profit_at_35000 DOUBLE, profit_at_70000 DOUBLE, n_rows BIGINT",
    )


def town_profit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit as the profit program does, then forecast profit for every town."""
    towns = read_table(spark, data_dir, "towns")
    model = fit_town_profit(towns).model
    return towns.select(
        "town_id", (model.predict(["population"]) * F.lit(PROFIT_UNIT)).alias("predicted_profit")
    )


def town_profit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact least-squares line of profit on population, with two forecasts."""
    towns = surveyed_towns(read_table(spark, data_dir, "towns"))
    row = towns.agg(*covariance_aggregates(["population"], "truck_profit")).first()
    fit = solve(summary_from_row(row, 1))
    out = (
        fit.intercept,
        fit.weights[0],
        fit.predict_value([3.5]) * PROFIT_UNIT,
        fit.predict_value([7.0]) * PROFIT_UNIT,
        fit.n_rows,
    )
    return spark.createDataFrame(
        [out], "intercept DOUBLE, weight DOUBLE, profit_at_35000 DOUBLE, profit_at_70000 DOUBLE, n_rows BIGINT"
    )


# --------------------------------------------------------------------------- listings


def clean_sales(listings: DataFrame) -> DataFrame:
    """Distinct listing rows with a known, finite area, bedroom count and price.

    An exact repeated row counts once; a relisting with other values is its
    own row.  The row filter runs before the de-duplicating shuffle, which
    carries a hash of each note instead of its text.
    """
    sales = listings.where(all_finite([*HOUSE_FEATURES, "price"]))
    return sales.withColumn("note", F.sha2("note", 256)).dropDuplicates()


def fit_house_price(sales: DataFrame) -> LinearFit:
    return fit_linear_scaled(sales, list(HOUSE_FEATURES), "price", HOUSE_PRICE_SETTINGS)


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price against area and bedrooms by 10 scaled gradient steps; error and one quote."""
    fit = fit_house_price(clean_sales(read_table(spark, data_dir, "listings")))
    p = fit.model.params
    row = (p.intercept, p.weights[0], p.weights[1], fit.half_mse, fit.model.predict_value([1650.0, 3.0]), fit.n_rows)
    return spark.createDataFrame(
        [row],
        "intercept DOUBLE, w_sqft DOUBLE, w_bedrooms DOUBLE, half_mse DOUBLE, price_at_1650_3 DOUBLE, n_rows BIGINT",
    )


def fit_price_line(sales: DataFrame) -> LeastSquares:
    row = sales.agg(*covariance_aggregates(list(HOUSE_FEATURES), "price")).first()
    return solve(summary_from_row(row, 2))


def least_squares_house_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares price model in original units and the 1650 sqft, 3-bed quote."""
    fit = fit_price_line(clean_sales(read_table(spark, data_dir, "listings")))
    out = (fit.intercept, fit.weights[0], fit.weights[1], fit.predict_value([1650.0, 3.0]), fit.n_rows)
    return spark.createDataFrame(
        [out], "intercept DOUBLE, w_sqft DOUBLE, w_bedrooms DOUBLE, price_at_1650_3 DOUBLE, n_rows BIGINT"
    )


def standardize_sales(listings: DataFrame) -> tuple[DataFrame, Scaler, Scaler]:
    """Scaled regression input and the statistics it was scaled with.

    Features use population deviations, price its sample deviation.
    """
    sales = clean_sales(listings)
    stats = fit_scaler(sales, list(HOUSE_FEATURES), "price")
    z_sqft, z_bed = stats.features.scale(list(HOUSE_FEATURES))
    scaled = sales.select(
        "listing_id",
        "listed_at",
        z_sqft.alias("z_sqft"),
        z_bed.alias("z_bedrooms"),
        stats.label.scale(["price"])[0].alias("z_price"),
    )
    return scaled, stats.features, stats.label


def standardize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_sales(read_table(spark, data_dir, "listings"))[0]


def predict_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing row with the stored price model; null without features."""
    listings = read_table(spark, data_dir, "listings")
    return listings.select(
        "listing_id", "listed_at", STORED_PRICE_MODEL.predict(list(HOUSE_FEATURES)).alias("predicted_price")
    )


def listing_half_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half the mean squared error of the stored model in scaled price units."""
    sales = clean_sales(read_table(spark, data_dir, "listings"))
    m = STORED_PRICE_MODEL
    zy = m.label_scaler.scale(["price"])[0]
    sq = F.pow(zy - m.margin(list(HOUSE_FEATURES)), 2)
    return sales.agg(F.count(F.lit(1)).alias("n_rows"), (F.avg(sq) / 2).alias("half_mse"))


def fit_linear_minibatch_prices(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """House price fit where each step draws a fresh seeded fraction of the rows.

    Rows are drawn by a hash of the whole row and the step number, so the
    draw repeats exactly on a rerun, however the data is partitioned.
    """
    sales = clean_sales(read_table(spark, data_dir, "listings"))
    sales = sales.withColumn("row_key", F.sha2(F.to_json(F.struct(*sales.columns)), 256))
    settings = DescentSettings(iterations=HOUSE_PRICE_SETTINGS.iterations, step=HOUSE_PRICE_SETTINGS.step, fraction=fraction, seed=seed)
    fit = fit_linear_minibatch(sales, list(HOUSE_FEATURES), "price", settings, key_cols=["row_key"])
    p = fit.model.params
    row = (fraction, p.intercept, p.weights[0], p.weights[1], fit.half_mse, fit.model.predict_value([1650.0, 3.0]), fit.n_rows)
    return spark.createDataFrame(
        [row],
        "fraction DOUBLE, intercept DOUBLE, w_sqft DOUBLE, w_bedrooms DOUBLE, half_mse DOUBLE, "
        "price_at_1650_3 DOUBLE, n_rows BIGINT",
    )


def price_model_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate scaled price model per town with at least 30 clean sales.

    One grouped aggregation gathers each town's means and covariances; a large
    town is summed in parallel by partial aggregation, never in one task.  The
    ten steps then run on that one-row-per-town table, vectorised over towns.
    """
    sales = clean_sales(read_table(spark, data_dir, "listings"))
    xs = list(HOUSE_FEATURES)
    per_town = (
        sales.groupBy("town_id")
        .agg(*covariance_aggregates(xs, "price"), deviation(F.col("price"), F.stddev_samp).alias("sdy"))
        .where(F.col("n") >= MIN_TOWN_SALES)
    )
    settings = HOUSE_PRICE_SETTINGS

    def fit_towns(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            n = pdf["n"].to_numpy(float)
            sd = np.stack([np.sqrt(pdf[f"c{i}_{i}"].to_numpy(float)) for i in range(2)], axis=1)
            inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
            cross = np.zeros((len(pdf), 2, 2))
            for i in range(2):
                for j in range(2):
                    a, b = min(i, j), max(i, j)
                    cross[:, i, j] = pdf[f"c{a}_{b}"].to_numpy(float) * inv[:, i] * inv[:, j]
                cross[:, i, i] = (sd[:, i] > 0).astype(float)
            sdy = pdf["sdy"].to_numpy(float)
            inv_y = np.where(sdy > 0, 1.0 / np.where(sdy > 0, sdy, 1.0), 0.0)
            zy_z = np.stack([pdf[f"cy{i}"].to_numpy(float) * inv[:, i] * inv_y for i in range(2)], axis=1)
            mean = np.zeros((len(pdf), 2))
            mean_y = np.zeros(len(pdf))
            sq_y = pdf["vy"].to_numpy(float) * inv_y * inv_y
            b, w = descend_moment_arrays(mean, cross, zy_z, mean_y, settings, np.zeros(2))
            yield pd.DataFrame(
                {
                    "town_id": pdf["town_id"].astype("int64"),
                    "n_rows": n.astype("int64"),
                    "intercept": b,
                    "w_sqft": w[:, 0],
                    "w_bedrooms": w[:, 1],
                    "half_mse": half_mse_arrays(mean, cross, zy_z, mean_y, sq_y, b, w),
                }
            )

    return per_town.mapInPandas(
        fit_towns,
        "town_id BIGINT, n_rows BIGINT, intercept DOUBLE, w_sqft DOUBLE, w_bedrooms DOUBLE, half_mse DOUBLE",
    )


def house_price_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on earlier listings, judged on later ones against their own optimum.

    A single grouped aggregation summarises both sides; test error of any
    line follows from the test side's means and covariances.
    """
    sales = clean_sales(read_table(spark, data_dir, "listings"))
    side = F.when(F.col("listed_at") < utc_instant(HOLDOUT_CUTOFF), "train").otherwise("test")
    rows = {r["side"]: r for r in sales.groupBy(side.alias("side")).agg(*covariance_aggregates(list(HOUSE_FEATURES), "price")).collect()}
    train = summary_from_row(rows["train"], 2) if "train" in rows else None
    test = summary_from_row(rows["test"], 2) if "test" in rows else None
    if train is None or train.n == 0:
        raise ValueError("no training listings before the cutoff")
    n_test = 0 if test is None else test.n
    rmse = rmse_best = None
    if n_test > 0:
        model = solve(train)
        rmse = float(np.sqrt(mean_squared_error(test, model)))
        try:
            rmse_best = float(np.sqrt(mean_squared_error(test, solve(test))))
        except ValueError:
            rmse_best = None
    return spark.createDataFrame(
        [(train.n, n_test, rmse, rmse_best)], "n_train BIGINT, n_test BIGINT, rmse DOUBLE, rmse_best DOUBLE"
    )


def town_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each town sells above or below what area and bedrooms explain.

    Sales are averaged per town before the survey is joined, so a town with
    many sales adds one row to that join.
    """
    sales = clean_sales(read_table(spark, data_dir, "listings"))
    fit = fit_price_line(sales)
    gap = F.col("price") - dot(list(HOUSE_FEATURES), fit.weights, fit.intercept)
    per_town = sales.groupBy("town_id").agg(F.count(F.lit(1)).alias("n_sales"), F.avg(gap).alias("mean_gap"))
    towns = read_table(spark, data_dir, "towns").select("town_id", "town_name", "population")
    return per_town.join(towns, "town_id", "left").select("town_id", "town_name", "population", "n_sales", "mean_gap")


def resampled_moments(sales: DataFrame, terms: list[Column], resamples: int, seed: int) -> np.ndarray:
    """Sums of all products of two terms, for each resample of whole towns: an array of resample, term and term.

    A resample draws as many towns as there are, with replacement.  Towns lie
    in hashed blocks: how many draws fall to each block is drawn first, and each
    block then draws among its own towns, so no task holds all of them.
    """
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    names = [f"s{i}_{j}" for i, j in pairs]
    sums = [F.sum(terms[i] * terms[j]).alias(name) for (i, j), name in zip(pairs, names)]
    towns = sales.groupBy("town_id").agg(*sums).withColumn("block", F.pmod(F.xxhash64("town_id"), F.lit(TOWN_BLOCKS)))
    towns = persisted(towns)
    try:
        sizes = np.zeros(TOWN_BLOCKS, np.int64)
        for row in towns.groupBy("block").count().collect():
            sizes[row["block"]] = row["count"]
        draws = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)

        def draw(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            rng = np.random.default_rng([seed, int(key[0])])
            moments = block.sort_values("town_id")[names].to_numpy(float)
            times = (np.bincount(rng.integers(len(moments), size=n), minlength=len(moments)) for n in draws[:, key[0]])
            drawn = pd.DataFrame([t @ moments for t in times], columns=names)
            return drawn.assign(resample=np.arange(resamples))

        schema = ", ".join(f"{name} DOUBLE" for name in names) + ", resample BIGINT"
        drawn = towns.groupBy("block").applyInPandas(draw, schema)
        rows = drawn.groupBy("resample").agg(*[F.sum(name).alias(name) for name in names]).orderBy("resample").collect()
    finally:
        towns.unpersist()
    out = np.zeros((resamples, len(terms), len(terms)))
    for (i, j), name in zip(pairs, names):
        out[:, i, j] = out[:, j, i] = [row[name] for row in rows]
    return out


def house_price_uncertainty(spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = 1) -> DataFrame:
    """How far the least-squares price model and its 1650 sqft, 3-bed quote could be off by chance.

    Houses of one town share a price level, so whole towns are resampled.
    Resamples that do not determine a model do not count.
    """
    sales = persisted(clean_sales(read_table(spark, data_dir, "listings")).select("town_id", *HOUSE_FEATURES, "price"))
    try:
        summary = summary_from_row(sales.agg(*covariance_aggregates(list(HOUSE_FEATURES), "price")).first(), 2)
        fit = solve(summary)
        # Terms are taken about their means and in units of their deviations, where sums lose no digits.
        mean = np.append(summary.mean_x, summary.mean_y)
        unit = np.sqrt(np.append(np.diag(summary.cov_xx), summary.var_y))
        unit[unit == 0] = 1.0
        terms = [(F.col(c) - float(m)) / float(u) for c, m, u in zip((*HOUSE_FEATURES, "price"), mean, unit)]
        moments = resampled_moments(sales, [F.lit(1.0), *terms], resamples, seed)
    finally:
        sales.unpersist()
    spread = np.linalg.eigvalsh(moments[:, :3, :3])
    moments = moments[spread[:, 0] > 1e-9 * spread[:, -1]]
    level, *scaled = np.linalg.solve(moments[:, :3, :3], moments[:, :3, 3:])[:, :, 0].T
    w_sqft, w_bedrooms = (w * unit[2] / unit[i] for i, w in enumerate(scaled))
    intercept = mean[2] + level * unit[2] - w_sqft * mean[0] - w_bedrooms * mean[1]
    found = {
        "intercept": (fit.intercept, intercept),
        "w_sqft": (fit.weights[0], w_sqft),
        "w_bedrooms": (fit.weights[1], w_bedrooms),
        "price_at_1650_3": (fit.predict_value([1650.0, 3.0]), intercept + 1650.0 * w_sqft + 3.0 * w_bedrooms),
    }
    rows = [
        (name, float(estimate), *((float(v.std()), *map(float, np.quantile(v, [0.025, 0.975]))) if len(v) else (None,) * 3))
        for name, (estimate, v) in found.items()
    ]
    return spark.createDataFrame(rows, "quantity STRING, estimate DOUBLE, std_error DOUBLE, low DOUBLE, high DOUBLE")


def town_market_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Towns in three segments by population, mean price and mean area, numbered from the cheapest.

    Sales are averaged per town first, so every town weighs the same.  There
    are fewer segments where fewer towns differ.
    """
    sales = read_table(spark, data_dir, "listings").where(all_finite(["sqft", "price"]))
    sales = sales.withColumn("note", F.sha2("note", 256)).dropDuplicates()
    means = sales.groupBy("town_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.avg("price").alias("mean_price"), F.avg("sqft").alias("mean_sqft")
    )
    towns = read_table(spark, data_dir, "towns").where(all_finite(["population"])).select("town_id", "town_name", "population")
    towns = stored_table(towns.join(means, "town_id"), "town-features")
    features, xs = ["population", "mean_price", "mean_sqft"], ["z0", "z1", "z2"]
    scaler = fit_scaler(towns, features).features
    scaled = towns.select("*", *[z.alias(x) for x, z in zip(xs, scaler.scale(features))])
    k = scaled.select(*xs).distinct().limit(k).count()
    if k == 0:
        return towns.withColumn("segment", F.lit(0))
    for seed in range(1, 100):
        found = lloyd(scaled, xs, seeded_start(scaled, xs, k, ["town_id"], seed), max_iter=1000, tol=1e-9, settle=True)
        # A segment can lose all its towns on the way; another start then decides.
        if found.sizes.min() > 0:
            break
    else:
        raise RuntimeError(f"no start led to {k} segments with towns in each")
    index = nearest(xs, found.centroids)[0]
    prices = scaled.groupBy(index.alias("i")).agg(F.avg("mean_price").alias("price")).collect()
    order = [r["i"] for r in sorted(prices, key=lambda r: (r["price"], r["i"]))]
    segment = F.array_position(F.array(*map(F.lit, order)), index) - 1
    return scaled.select("town_id", "town_name", *features[:1], "n_sales", *features[1:], segment.cast("int").alias("segment"))


# DuckDB statements that state what the stored-model and least-squares jobs
# return.  The stored model's prediction in price units is
# (0.8 (sqft - 1900) / 750 - 0.1 (bedrooms - 3)) * 110000 + 330000.
STORED_PRICE_SQL = "(0.0 + 0.8 * ((sqft - 1900.0) / 750.0) + (-0.1) * ((bedrooms - 3.0) / 1.0))"

PREDICT_LISTING_PRICES_SQL = f"""
SELECT listing_id, listed_at, {STORED_PRICE_SQL} * 110000.0 + 330000.0 AS predicted_price FROM listings
"""

LISTING_HALF_MSE_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM listings
  WHERE sqft IS NOT NULL AND bedrooms IS NOT NULL AND price IS NOT NULL
    AND isfinite(sqft) AND isfinite(price)
)
SELECT count(*)::BIGINT AS n_rows,
       avg(pow((price - 330000.0) / 110000.0 - {STORED_PRICE_SQL}, 2)) / 2 AS half_mse
FROM r
"""

TOWN_PROFIT_LEAST_SQUARES_SQL = """
WITH r AS (
  SELECT population AS x, truck_profit AS y FROM towns
  WHERE population IS NOT NULL AND truck_profit IS NOT NULL AND isfinite(population) AND isfinite(truck_profit)
), f AS (SELECT regr_intercept(y, x) AS b, regr_slope(y, x) AS w, count(*) AS n FROM r)
SELECT b AS intercept, w AS weight, (b + 3.5 * w) * 10000 AS profit_at_35000,
       (b + 7.0 * w) * 10000 AS profit_at_70000, n::BIGINT AS n_rows
FROM f
"""
