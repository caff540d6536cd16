"""Inputs that once gave wrong rows: tables in several files, stray line ends, changed labels, constant columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.kmeans import StepRules, assign_to_palette, farthest_first, grouped_kmeans, lloyd
from tablefit.operators.scaling import fit_scaler
from tablefit.plans import digits, landing, photos, points
from tablefit.sources.lines import parse_lines
from tablefit.sources.tables import read_table
from tablefit.streaming import jobs


def test_stream_reads_a_table_stored_as_several_files(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "listings")
    rows.repartition(4).write.parquet(f"{tmp_path}/listings.parquet")
    order = ["listing_id", "listed_at", "received_at"]
    one = jobs.stream_listing_price_scores(spark, small_dir).orderBy(*order).collect()
    many = jobs.stream_listing_price_scores(spark, str(tmp_path)).orderBy(*order).collect()
    assert one and one == many


@pytest.mark.parametrize("line,status", [
    ("1,2,3\r", "good"), ("1\r,2,3", "bad_number"), ("1,2,3\r\r", "bad_number"), ("\r", "blank"), ("\r\r", "bad_number"),
])
def test_only_one_trailing_carriage_return_is_dropped(spark, line, status):
    # Made-up lines with misplaced line ends.
    df = spark.createDataFrame([("landing/houses/a.csv", 1, line)], "file_name string, line_no long, line string")
    assert parse_lines(df).first()["status"] == status


def test_constant_column_has_no_deviation(spark):
    df = spark.range(0, 11, 1, 3).select(F.lit(7.7).alias("x"), F.col("id").cast("double").alias("y"))
    assert fit_scaler(df, ["x", "y"]).features.std[0] == 0.0


def test_changed_labels_train_a_new_digit_model(spark, small_dir):
    images = read_table(spark, small_dir, "digit_images")
    first, _ = digits.train_one_vs_rest(images, "relabel-test")
    turned = images.withColumn("digit", F.col("digit") % 10 + 1)
    second, _ = digits.train_one_vs_rest(turned, "relabel-test")
    before = digits.scored_images(images, first).where("predicted_digit = digit").count()
    after = digits.scored_images(turned, second).where("predicted_digit = digit").count()
    assert after > 0.9 * before > 0


def test_palette_colours_are_the_means_of_their_pixels(spark, small_dir):
    palettes = {}
    for r in photos.photo_palettes(spark, small_dir).collect():
        palettes.setdefault(r["photo_id"], []).append([r["red"], r["green"], r["blue"]])
    pixels = read_table(spark, small_dir, "photo_pixels").dropna().dropDuplicates(["pixel_id"]).toPandas()
    for photo, own in pixels.groupby("photo_id"):
        colours, centres = own[["red", "green", "blue"]].to_numpy(), np.array(palettes[photo])
        near = ((colours[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        for k in np.unique(near):
            assert np.allclose(colours[near == k].mean(axis=0), centres[k], atol=1e-3)


def test_summed_points_leave_the_centres_as_they_are(spark):
    rows = [(g, float(i * i % 23), float(i % (7 + g))) for g in range(3) for i in range(60)]
    pts = spark.createDataFrame(rows, "g INT, x DOUBLE, y DOUBLE").distinct().withColumn("_w", F.lit(1.0))
    start = spark.createDataFrame([(g, c, 5.0 * c, 3.0) for g in range(3) for c in range(4)], "g INT, cluster INT, x DOUBLE, y DOUBLE")
    runs = []
    for limit in (1000, 20, 0):
        out = grouped_kmeans(pts, start, ["g"], ["x", "y"], StepRules(max_iter=200, tol=1e-12, fixed_point=True), open_points=limit)
        runs.append(np.array(out.orderBy("g", "cluster").collect(), dtype=float))
    assert np.allclose(runs[0], runs[1]) and np.allclose(runs[0], runs[2])


def test_unsettled_clusters_are_an_error(spark):
    pts = spark.range(100).select(F.col("id").cast("double").alias("x"))
    with pytest.raises(RuntimeError, match="fixed point"):
        lloyd(pts, ["x"], np.array([[0.0], [1.0]]), max_iter=1, tol=1e-9, settle=True)


def test_load_keeps_typed_rows_and_quarantine(spark, small_dir, tmp_path):
    rows = landing.ingest_labeled_lines(spark, small_dir, f"{tmp_path}/load")
    written = spark.read.parquet(f"{tmp_path}/load")
    assert rows.count() == written.where("outcome = 'loaded'").count() > 0
    bad = written.where("outcome = 'quarantined'").select("file_name", "line_no", "reason", "line").collect()
    labeled = landing.quarantine_bad_lines(spark, small_dir).where(r"file_name RLIKE '^landing/(towns|houses|scores|chips|digits)/'")
    assert bad and sorted(bad) == sorted(labeled.collect())


def test_scores_are_written_as_lines(spark, small_dir, tmp_path):
    scores = points.ellipse_pca_projection(spark, small_dir, f"{tmp_path}/scores").collect()
    lines = [r.value.split(",") for r in spark.read.text(f"{tmp_path}/scores").collect()]
    assert sorted((int(i), float(s)) for i, s in lines) == sorted(map(tuple, scores))


def test_each_landed_pixel_file_gets_its_own_palette(spark, tmp_path):
    # Made-up files: 20 greys that need 16 colours, two colours, and a line that is no pixel.
    greys = [("landing/pixels/a.txt", i, f"{i / 20} {i / 20} {i / 20}") for i in range(20)]
    two = [("landing/pixels/b.txt", i, "1 0 0" if i % 3 else "0 0 1") for i in range(9)]
    lines = [*greys, *two, ("landing/pixels/b.txt", 9, "1 x 0")]
    spark.createDataFrame(lines, "file_name STRING, line_no LONG, line STRING").write.parquet(f"{tmp_path}/text_lines.parquet")
    rows = landing.pixel_quantization_from_files(spark, str(tmp_path), f"{tmp_path}/load", f"{tmp_path}/colours").collect()
    found = {(r.file_name, r.line_no): (r.red, r.green, r.blue) for r in rows}
    assert found.keys() == {(name, i) for name, i, _ in lines[:-1]}
    assert len({c for (name, _), c in found.items() if name == "landing/pixels/a.txt"}) == 16
    assert all(found[name, i] == tuple(map(float, line.split())) for name, i, line in two)
    assert spark.read.text(f"{tmp_path}/colours").count() == len(rows)
    assert spark.read.parquet(f"{tmp_path}/load").where("outcome = 'quarantined'").count() == 1


def test_start_colours_do_not_depend_on_the_size_of_a_group(spark):
    rows = [(g, float(i * i % 23), float(i % (7 + g))) for g in range(3) for i in range(60)]
    pts = spark.createDataFrame([*rows, (3, 1.0, 1.0)], "g INT, x DOUBLE, y DOUBLE").distinct()
    one_task, passes, mixed = (sorted(farthest_first(pts, ["g"], ["x", "y"], 5, limit).collect()) for limit in (1000, 0, 20))
    assert one_task == passes == mixed
    assert [len(r["_palette"]) for r in one_task] == [5, 5, 5, 1]


def test_nearest_colour_among_palettes_of_different_sizes(spark):
    pts = spark.createDataFrame([(1, 1.0), (1, 9.0), (2, 5.0)], "g INT, x DOUBLE")
    palettes = spark.createDataFrame([(1, [[0.0], [2.0], [8.0]]), (2, [[1.0]])], "g INT, _palette ARRAY<ARRAY<DOUBLE>>")
    near = assign_to_palette(pts, palettes, ["x"], 2, ["g"]).select("g", "x", "cluster", "_d", "_second").collect()
    assert sorted(map(tuple, near)) == [(1, 1.0, 0, 1.0, 1.0), (1, 9.0, 2, 1.0, 49.0), (2, 5.0, 0, 16.0, float("inf"))]
