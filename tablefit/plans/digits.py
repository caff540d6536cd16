"""Handwritten digits: one-vs-rest logistic regression and principal components.

Each image is 400 pixel values.  The original program scales every pixel
position, trains one logistic model per digit for fifty steps and reports
the training misclassification rate.  These jobs run that training (all
classes share each pass over the data, and progress is resumable), score
and validate images, and compute the covariance, components, variance
profile and projections of the scaled pixels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablefit.functions.times import utc_instant
from tablefit.operators.features import one_vs_rest_expand as expand_classes
from tablefit.operators.gradient import DescentSettings, LeftOut, descend_wide
from tablefit.operators.models import OneVsRestModel, scaled_products
from tablefit.operators.pca import (
    Components,
    components_df,
    covariance_matrix,
    covariance_table,
    decompose,
    retained_profile,
)
from tablefit.operators.partials import merged_moments
from tablefit.operators.scaling import Scaler, array_column_stats, fit_array_scaler, moments_by_part, scaler_of
from tablefit.operators.steplog import StepLog
from tablefit.session import output_folder, rows_fingerprint, state_folder
from tablefit.sources.tables import read_table

WIDTH = 400
# Settings of the digit program: 50 steps of 1.0 per class from zero weights.
DIGIT_SETTINGS = DescentSettings(iterations=50, step=1.0, loss="logistic")
N_COMPONENTS = 10
# Scans before this instant train the holdout model; later ones test it.
HOLDOUT_CUTOFF = "2026-10-01 00:00:00"


def usable_images(images: DataFrame) -> DataFrame:
    """Images whose pixel array holds exactly 400 values, none of them null."""
    return images.where(
        (F.size("pixels") == WIDTH) & ~F.exists("pixels", lambda x: x.isNull()) & F.col("digit").isNotNull()
    )


def train_one_vs_rest(images: DataFrame, job: str = "digit_one_vs_rest") -> tuple[OneVsRestModel, int]:
    """Scale the pixels and fit one logistic model per digit class.

    Every step is one distributed pass for all classes over the scaled pixels,
    which are kept in blocks.  Each finished step is saved under the checkpoint folder,
    keyed by the training rows, so a restarted job resumes after the
    last finished step.
    """
    spark = images.sparkSession
    rows = usable_images(images).select("pixels", "digit")
    n, scaler = fit_array_scaler(rows, "pixels", WIDTH)
    classes = sorted(r[0] for r in rows.select("digit").distinct().collect())
    log = StepLog(spark, state_folder(spark, job, rows_fingerprint(rows), classes, DIGIT_SETTINGS))
    params = descend_wide(rows, "pixels", "digit", WIDTH, DIGIT_SETTINGS, classes=classes, state=log, scaler=scaler)
    return OneVsRestModel(tuple(classes), tuple(params), scaler), n


def scored_images(images: DataFrame, model: OneVsRestModel) -> DataFrame:
    """Usable images with every class margin and the predicted class."""
    rows = usable_images(images).select("image_id", "digit", model.margins("pixels").alias("margins"))
    return rows.select(
        "image_id", "digit", "margins", model.predict_class("margins").alias("predicted_digit"), F.array_max("margins").alias("margin")
    )


def digit_one_vs_rest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """One row per class: the fitted model and the shared training error rate."""
    images = read_table(spark, data_dir, "digit_images")
    model, n = train_one_vs_rest(images)
    wrong = scored_images(images, model).agg(F.avg((F.col("predicted_digit") != F.col("digit")).cast("double"))).first()[0]
    models = model.to_df(spark).select(
        F.col("class_id").alias("digit"), "intercept", "weights", F.lit(float(wrong)).alias("error_rate"), F.lit(n).cast("bigint").alias("n_rows")
    )
    models.write.mode("overwrite").parquet(output_folder(spark, "digit-models", model_path))
    return models


def digit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted digit and winning margin for every usable image."""
    images = read_table(spark, data_dir, "digit_images")
    model, _ = train_one_vs_rest(images)
    return scored_images(images, model).select("image_id", "digit", "predicted_digit", "margin")


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each true digit is read as each predicted digit by the one-vs-rest model.

    One row per (digit, predicted_digit) pair that occurs, with its image
    count and its share of that digit's images; the diagonal is the
    per-digit accuracy.  The counts are a partial aggregation over the
    scored images, so a digit holding most images is still summed in
    parallel.
    """
    images = read_table(spark, data_dir, "digit_images")
    model, _ = train_one_vs_rest(images)
    pairs = scored_images(images, model).groupBy("digit", "predicted_digit").agg(F.count(F.lit(1)).alias("n_images"))
    per_digit = F.sum("n_images").over(Window.partitionBy("digit"))
    return pairs.select("digit", "predicted_digit", "n_images", (F.col("n_images") / per_digit).alias("share_of_digit"))


def digit_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class model's probability for every usable image, one row per pair."""
    images = read_table(spark, data_dir, "digit_images")
    model, _ = train_one_vs_rest(images)
    classes = F.array(*[F.lit(c) for c in model.classes])
    scored = scored_images(images, model).select("image_id", F.arrays_zip(classes.alias("c"), F.col("margins").alias("m")).alias("cm"))
    pairs = scored.select("image_id", F.explode("cm").alias("p"))
    m = F.col("p.m")
    e = F.exp(-F.abs(m))
    prob = F.when(m >= 0, 1.0 / (1.0 + e)).otherwise(e / (1.0 + e))
    return pairs.select("image_id", F.col("p.c").cast("int").alias("class_id"), prob.alias("probability"))


def one_vs_rest_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1-labelled row per usable image and class, the training input."""
    rows = usable_images(read_table(spark, data_dir, "digit_images"))
    classes = sorted(r[0] for r in rows.select("digit").distinct().collect())
    return expand_classes(rows, "digit", classes, ["image_id"])


def digit_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on scans before October, report accuracy on later scans."""
    images = usable_images(read_table(spark, data_dir, "digit_images"))
    cutoff = utc_instant(HOLDOUT_CUTOFF)
    model, n_train = train_one_vs_rest(images.where(F.col("scanned_at") < cutoff), job="digit_classifier_holdout")
    test = scored_images(images.where(F.col("scanned_at") >= cutoff), model)
    return test.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted_digit") == F.col("digit")).cast("double")).alias("accuracy"),
    )


def check_digit_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by the first problem that would keep them out of a fit."""
    images = read_table(spark, data_dir, "digit_images")
    width_ok = F.coalesce(F.size("pixels") == WIDTH, F.lit(False))
    has_null = F.exists("pixels", lambda x: x.isNull())
    non_finite = F.exists("pixels", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    bad_label = ~F.coalesce(F.col("digit").between(1, 10), F.lit(False))
    problem = (
        F.when(~width_ok, "wrong_width")
        .when(has_null, "null_pixel")
        .when(non_finite, "non_finite")
        .when(bad_label, "bad_label")
        .otherwise("usable")
    )
    counts = images.groupBy(problem.alias("problem")).count()
    names = ["rows", "wrong_width", "null_pixel", "non_finite", "bad_label", "usable"]
    all_problems = spark.createDataFrame([(p, i) for i, p in enumerate(names)], "problem STRING, ord INT")
    total = images.agg(F.count(F.lit(1)).alias("count")).select(F.lit("rows").alias("problem"), "count")
    return (
        all_problems.join(F.broadcast(counts.unionByName(total)), "problem", "left")
        .select("problem", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n_rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def pixel_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation of every pixel position over all images."""
    return array_column_stats(read_table(spark, data_dir, "digit_images"), "pixels")


def pixel_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of every pixel-position pair i <= j over usable images."""
    rows = usable_images(read_table(spark, data_dir, "digit_images"))
    n, scaler = fit_array_scaler(rows, "pixels", WIDTH)
    return covariance_table(spark, covariance_matrix(rows, "pixels", WIDTH, scaler.mean, n))


def pixel_components(rows: DataFrame) -> tuple[int, Scaler, Components]:
    """Row count, scaler and eigenpairs of the scaled pixels' covariance.

    The covariance of the z-scores is the raw covariance divided by both
    positions' deviations, so no row is scaled: the data is read once for
    the statistics and once for the covariance.
    """
    n, scaler = fit_array_scaler(rows, "pixels", WIDTH)
    std = np.asarray(scaler.std)
    inverse = np.where(std == 0.0, 0.0, 1.0 / np.where(std == 0.0, 1.0, std))
    cov = covariance_matrix(rows, "pixels", WIDTH, scaler.mean, n)
    return n, scaler, decompose(cov * np.outer(inverse, inverse))


def scaled_components(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scaler, Components]:
    rows = usable_images(read_table(spark, data_dir, "digit_images"))
    _, scaler, comps = pixel_components(rows)
    return rows, scaler, comps


def digit_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading components of the scaled pixels with their variances."""
    _, _, comps = scaled_components(spark, data_dir)
    return components_df(spark, comps.leading(N_COMPONENTS))


def digit_retained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 400 eigenvalues, the cumulative share kept, and the 99% choice."""
    _, _, comps = scaled_components(spark, data_dir)
    vals, retained, chosen = retained_profile(comps.eigenvalues)
    rows = [(i + 1, float(comps.eigenvalues[i]), float(retained[i]), i == chosen) for i in range(vals.size)]
    return spark.createDataFrame(rows, "component INT, eigenvalue DOUBLE, retained DOUBLE, chosen BOOLEAN")


def digit_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every usable image on the ten leading components."""
    rows, scaler, comps = scaled_components(spark, data_dir)
    lead = comps.leading(N_COMPONENTS)
    return rows.select("image_id", scaled_products("pixels", lead.vectors.T, scaler=scaler).alias("scores"))


def finite_images(images: DataFrame) -> DataFrame:
    """Usable images without NaN or infinite pixels."""
    return usable_images(images).where(~F.exists("pixels", lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))))


def digit_pca_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the digit classifier loses when it sees only the leading components.

    The one-vs-rest models train on the scores of the first ten components, of
    as many as keep 99% of the variance, and of all 400.  They share each pass:
    all are models over the 400 scores, of which each uses its first ones.
    """
    rows = finite_images(read_table(spark, data_dir, "digit_images")).select("pixels", "digit")
    n, scaler, comps = pixel_components(rows)
    classes = sorted(r[0] for r in rows.select("digit").distinct().collect())
    _, retained, chosen = retained_profile(comps.eigenvalues)
    sizes = sorted({N_COMPONENTS, chosen + 1, WIDTH})
    axes = comps.vectors.T
    params = descend_wide(
        rows, "pixels", "digit", WIDTH, DIGIT_SETTINGS, classes=classes * len(sizes), scaler=scaler, axes=axes,
        used=np.array([np.arange(WIDTH) < k for k in sizes for _ in classes]),
    )
    # A weighted sum of scores is one of the scaled pixels.
    weights, intercepts = np.array([p.weights for p in params]) @ axes, np.array([p.intercept for p in params])
    read = rows.select("digit", scaled_products("pixels", weights, intercepts, scaler).alias("margins"))
    model = OneVsRestModel(tuple(classes), tuple(params[: len(classes)]))
    wrong = read.agg(*[
        F.avg((model.predict_class(F.slice("margins", i * len(classes) + 1, len(classes))) != F.col("digit")).cast("double"))
        for i in range(len(sizes))
    ]).first()
    out = [(k, float(retained[k - 1]), float(share), n) for k, share in zip(sizes, wrong)]
    return spark.createDataFrame(out, "n_components INT, retained DOUBLE, error_rate DOUBLE, n_rows BIGINT")


# Images are judged in this many parts, each by models that never saw it.
AUDIT_FOLDS = 5


def train_without_folds(images: DataFrame) -> dict[int, OneVsRestModel]:
    """For every part of the images, the models that all other parts train; none where no other part has images.

    ``images`` has a column ``fold``.  The models of all parts share each pass.
    """
    spark = images.sparkSession
    rows = images.select("pixels", "digit", "fold")
    found = moments_by_part(rows, "pixels", "fold", AUDIT_FOLDS, WIDTH)
    digits_by_fold = [(r["fold"], r["digit"]) for r in rows.select("fold", "digit").distinct().collect()]
    scalers, classes = {}, {}
    for i in range(AUDIT_FOLDS):
        if known := sorted({digit for fold, digit in digits_by_fold if fold != i}):
            scalers[i], classes[i] = scaler_of(merged_moments(np.delete(found, i, axis=0)))[1], known
    if not classes:
        return {}
    models = [(i, c) for i in classes for c in classes[i]]
    log = StepLog(spark, state_folder(spark, "digit_label_audit", rows_fingerprint(rows), models, DIGIT_SETTINGS))
    params = descend_wide(
        rows, "pixels", "digit", WIDTH, DIGIT_SETTINGS, classes=[c for _, c in models], state=log, scaler=scaler_of(merged_moments(found))[1],
        left_out=LeftOut("fold", [i for i, _ in models], [scalers[i] for i, _ in models]),
    )
    return {i: OneVsRestModel(tuple(classes[i]), tuple(p for p, (j, _) in zip(params, models) if j == i), scalers[i]) for i in classes}


def digit_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose recorded digit is contradicted by models trained without them.

    ``doubt`` is how far the predicted digit's margin exceeds the recorded
    one's; it is null when no training image shows the recorded digit.
    """
    images = finite_images(read_table(spark, data_dir, "digit_images")).withColumn("fold", F.pmod("image_id", F.lit(AUDIT_FOLDS)).cast("int"))
    judged = spark.createDataFrame([], "image_id BIGINT, digit INT, predicted_digit INT, doubt DOUBLE")
    for i, model in train_without_folds(images).items():
        place = F.array_position(F.array(*[F.lit(c) for c in model.classes]), F.col("digit")).cast("int")
        part = scored_images(images.where(F.col("fold") == i), model).where("predicted_digit != digit").select(
            "image_id", "digit", "predicted_digit",
            F.when(place > 0, F.col("margin") - F.try_element_at("margins", F.nullif(place, F.lit(0)))).alias("doubt"),
        )
        judged = judged.unionByName(part)
    return judged


# DuckDB statements for the digit-image checks and statistics.
PIXEL_COLUMN_STATS_SQL = """
WITH e AS (
  SELECT unnest(pixels) AS x, unnest(generate_series(0, len(pixels) - 1)) AS idx FROM digit_images
)
SELECT idx::INTEGER AS idx, count(x)::BIGINT AS n, avg(x) AS mean, stddev_pop(x) AS sd
FROM e WHERE x IS NOT NULL GROUP BY idx
"""

CHECK_DIGIT_INPUT_SQL = """
WITH c AS (
  SELECT CASE
           WHEN pixels IS NULL OR len(pixels) <> 400 THEN 'wrong_width'
           WHEN len(list_filter(pixels, lambda x: x IS NULL)) > 0 THEN 'null_pixel'
           WHEN len(list_filter(pixels, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
           WHEN digit IS NULL OR digit NOT BETWEEN 1 AND 10 THEN 'bad_label'
           ELSE 'usable' END AS problem
  FROM digit_images
), names(problem) AS (
  VALUES ('rows'), ('wrong_width'), ('null_pixel'), ('non_finite'), ('bad_label'), ('usable')
)
SELECT n.problem,
       CASE WHEN n.problem = 'rows' THEN (SELECT count(*) FROM digit_images)
            ELSE (SELECT count(*) FROM c WHERE c.problem = n.problem) END::BIGINT AS n_rows
FROM names n
"""

ONE_VS_REST_EXPAND_SQL = """
WITH u AS (
  SELECT image_id, digit FROM digit_images
  WHERE len(pixels) = 400 AND len(list_filter(pixels, lambda x: x IS NULL)) = 0 AND digit IS NOT NULL
), k AS (SELECT DISTINCT digit AS class_id FROM u)
SELECT image_id, class_id, CASE WHEN digit = class_id THEN 1.0 ELSE 0.0 END AS target FROM u, k
"""
