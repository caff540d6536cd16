"""Jobs that start from landed text files, as the original programs did.

``text_lines`` holds each landed file one line per row.  The ingest jobs
parse lines into typed rows and keep bad lines aside with a reason; the
``*_from_files`` jobs run the model jobs on the good lines of one folder,
every good line counting once.  Each load writes its typed rows and its
quarantined lines to ``lines_path`` or, without one, to a new output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.fitting import fit_linear_scaled
from tablefit.operators.gradient import persisted
from tablefit.operators.kmeans import lloyd, seeded_start, written_table
from tablefit.plans import admissions, chips, digits, housing, photos, points
from tablefit.session import output_folder, scratch_folder
from tablefit.sources.lines import LABELED_FOLDERS, SPACE_FOLDERS, labeled_rows, landed_in, load_lines, parse_lines, quarantine, vector_rows
from tablefit.sources.tables import read_table
from tablefit.sources.text import write_delimited, write_vectors


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "text_lines"))


def loaded_lines(spark: SparkSession, data_dir: str, folders: Sequence[str], job: str, output_path: str | None) -> DataFrame:
    """Good lines of some folders from the table that this load writes beside its quarantine."""
    lines = landed_in(read_table(spark, data_dir, "text_lines"), folders)
    return load_lines(lines, output_folder(spark, job, output_path))[0]


def ingest_labeled_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed rows of the labeled folders: features first, label last."""
    return labeled_rows(loaded_lines(spark, data_dir, LABELED_FOLDERS, "labeled-lines", output_path))


def ingest_vector_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Feature vectors of the comma-separated unlabeled folder."""
    return vector_rows(loaded_lines(spark, data_dir, ["ellipse"], "vector-lines", output_path), ["ellipse"])


def ingest_space_points(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Feature vectors of the space-separated folders; an empty field reads as 0."""
    return vector_rows(loaded_lines(spark, data_dir, SPACE_FOLDERS, "space-points", output_path), SPACE_FOLDERS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every landed line that cannot be loaded, with its reason and text, kept as a table."""
    return written_table(quarantine(parsed_lines(spark, data_dir)), output_folder(spark, "bad-lines", output_path))


def line_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank, good, bad-number and wrong-width counts."""
    parsed = parsed_lines(spark, data_dir)
    status = F.when(F.col("status") == "unknown_folder", "bad_number").otherwise(F.col("status"))

    def count(s: str):
        return F.sum((status == s).cast("long")).alias(f"n_{s}")

    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), count("blank"), count("good"), count("bad_number"), count("wrong_width")
    )


def _folder_rows(spark: SparkSession, data_dir: str, folder: str, labeled: bool, lines_path: str | None) -> DataFrame:
    good = loaded_lines(spark, data_dir, [folder], f"{folder}-lines", lines_path)
    rows = labeled_rows(good, [folder]) if labeled else vector_rows(good, [folder])
    if rows.isEmpty():
        raise ValueError(f"no good lines under landing/{folder}/")
    return rows


def town_profit_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "towns", True, lines_path)
    fit = fit_linear_scaled(
        rows.select(F.col("features")[0].alias("population"), F.col("label").alias("profit")),
        ["population"], "profit", housing.TOWN_PROFIT_SETTINGS, housing.TOWN_PROFIT_START,
    )
    m = fit.model
    row = (m.params.intercept, m.params.weights[0], fit.half_mse,
           m.predict_value([3.5]) * housing.PROFIT_UNIT, m.predict_value([7.0]) * housing.PROFIT_UNIT, fit.n_rows)
    return spark.createDataFrame(
        [row], "intercept DOUBLE, weight DOUBLE, half_mse DOUBLE, profit_at_35000 DOUBLE, profit_at_70000 DOUBLE, n_rows BIGINT"
    )


def house_price_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "houses", True, lines_path)
    sales = rows.select(F.col("features")[0].alias("sqft"), F.col("features")[1].alias("bedrooms"), F.col("label").alias("price"))
    fit = housing.fit_house_price(sales)
    p = fit.model.params
    row = (p.intercept, p.weights[0], p.weights[1], fit.half_mse, fit.model.predict_value([1650.0, 3.0]), fit.n_rows)
    return spark.createDataFrame(
        [row], "intercept DOUBLE, w_sqft DOUBLE, w_bedrooms DOUBLE, half_mse DOUBLE, price_at_1650_3 DOUBLE, n_rows BIGINT"
    )


def admission_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "scores", True, lines_path).where(F.col("label").isin(0.0, 1.0))
    applicants = rows.select(F.col("features")[0].alias("exam1"), F.col("features")[1].alias("exam2"), F.col("label").alias("admitted"))
    fit = admissions.fit_admission(applicants)
    m = fit.model
    row = (m.params.intercept, m.params.weights[0], m.params.weights[1], fit.error_rate,
           m.probability_value([85.0, 45.0]), m.probability_value([25.0, 45.0]),
           m.decision_value([85.0, 45.0]), m.decision_value([25.0, 45.0]), fit.n_rows)
    return spark.createDataFrame(
        [row],
        "intercept DOUBLE, w_exam1 DOUBLE, w_exam2 DOUBLE, error_rate DOUBLE, p_85_45 DOUBLE, p_25_45 DOUBLE, "
        "admit_85_45 INT, admit_25_45 INT, n_rows BIGINT",
    )


def chip_poly_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "chips", True, lines_path).where(F.col("label").isin(0.0, 1.0))
    tests = rows.select(F.col("features")[0].alias("test1"), F.col("features")[1].alias("test2"), F.col("label").alias("accepted"))
    fit = chips.fit_chips(tests)
    return spark.createDataFrame([chips.classifier_row(fit)], chips.CLASSIFIER_SCHEMA)


def digits_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "digits", True, lines_path).where(F.col("label") == F.floor("label"))
    images = rows.select(
        F.xxhash64("file_name", "line_no").alias("image_id"),
        # A whole number beyond INT is no class; usable images have one.
        F.col("label").try_cast("int").alias("digit"),
        F.col("features").alias("pixels"),
    )
    model, n = digits.train_one_vs_rest(images, job="digits_from_files")
    wrong = digits.scored_images(images, model).agg(F.avg((F.col("predicted_digit") != F.col("digit")).cast("double"))).first()[0]
    return model.to_df(spark).select(
        F.col("class_id").alias("digit"), "intercept", "weights", F.lit(float(wrong)).alias("error_rate"), F.lit(n).cast("bigint").alias("n_rows")
    )


def blob_clusters_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "blobs", False, lines_path)
    pts = rows.select("file_name", "line_no", F.col("features")[0].alias("x1"), F.col("features")[1].alias("x2")).transform(persisted)
    try:
        start = seeded_start(pts, points.XS, points.K_BLOBS, ["file_name", "line_no"])
        result = lloyd(pts, points.XS, start, max_iter=1000, tol=1e-9, settle=True)
    finally:
        pts.unpersist()
    order = sorted(range(points.K_BLOBS), key=lambda i: (result.centroids[i][0], result.centroids[i][1]))
    return points._cluster_rows(spark, result.centroids, result.sizes, result.cost, order)


def ellipse_pca_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None, output_path: str | None = None) -> DataFrame:
    rows = _folder_rows(spark, data_dir, "ellipse", False, lines_path)
    pts = rows.select("file_name", "line_no", F.col("features")[0].alias("x1"), F.col("features")[1].alias("x2"))
    scaler, comps = points.fit_plane_pca(pts)
    u = comps.vectors[:, 0]
    z = scaler.scale(points.XS)
    scores = pts.select("file_name", "line_no", (z[0] * F.lit(float(u[0])) + z[1] * F.lit(float(u[1]))).alias("score"))
    write_delimited(scores, ["score"], ",", output_folder(spark, "ellipse-scores", output_path))
    return scores


def pixel_quantization_from_files(spark: SparkSession, data_dir: str, lines_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Each landed pixel file is one image with its own 16-colour palette."""
    rows = _folder_rows(spark, data_dir, "pixels", False, lines_path)
    pixels = rows.select(
        F.col("file_name").alias("photo_id"), F.col("line_no").alias("pixel_id"),
        *[F.col("features")[j].alias(c) for j, c in enumerate(photos.RGB)],
    )
    pixels = written_table(pixels, scratch_folder(spark, "landed-pixels"))
    palette = photos.fit_palettes(photos.colour_table(pixels), photos.SETTLED)
    out = photos.quantize_photos(pixels, palette).select(
        F.col("photo_id").alias("file_name"), F.col("pixel_id").alias("line_no"), "cluster", *photos.RGB
    )
    write_vectors(out, photos.RGB, output_folder(spark, "quantized-lines", output_path))
    return out


