"""Colour photos: per-photo k-means palettes and colour quantization.

The original program clusters a photo's pixels into 16 colours and writes
each pixel's palette colour.  Here every photo gets its own independent
k-means, run for all photos at once: pixels are reduced to distinct colours
with counts, each step joins them with their photo's palette (at most 16
entries) and averages per (photo, cluster) with partial aggregation, so a
panorama holding a large share of all pixels is still split across tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions.vectors import all_finite, argmin, squared_distance
from tablefit.operators.kmeans import (
    StepRules,
    assign_to_palette,
    centroid_rows,
    farthest_first,
    first_distinct_start,
    grouped_kmeans,
    palettes_by_group,
    weighted_points,
    written_table,
)
from tablefit.session import output_folder, scratch_folder
from tablefit.sources.tables import read_table
from tablefit.sources.text import write_vectors

RGB = ["red", "green", "blue"]
PHOTO = ["photo_id"]
PALETTE_SIZE = 16
# A fixed 16-colour palette: index 8r + 4g + q for r, g in {0, 1}, q in {0..3},
# colour (0.2 + 0.6r, 0.2 + 0.6g, 0.1 + 0.3q).
FIXED_PALETTE = np.array(
    [[0.2 + 0.6 * r, 0.2 + 0.6 * g, 0.1 + 0.3 * q] for r in (0, 1) for g in (0, 1) for q in range(4)]
)


def clean_pixels(pixels: DataFrame) -> DataFrame:
    """One row per pixel_id with all three channels known (copies share an id)."""
    return pixels.where(F.col("red").isNotNull() & F.col("green").isNotNull() & F.col("blue").isNotNull()).dropDuplicates(["pixel_id"])


def cleaned_pixel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pixels written once to the checkpoint folder and read back.

    Quantization reads the pixels twice (for their colours, and to replace
    them); a written table saves repeating the de-duplication shuffle, cuts
    the lineage, and leaves no cached blocks behind the lazy result.
    """
    pixels = clean_pixels(read_table(spark, data_dir, "photo_pixels")).select("photo_id", "pixel_id", *RGB)
    return written_table(pixels, scratch_folder(spark, "clean-pixels"))


# Every colour of a settled palette lies this near to the mean of its pixels.
SETTLED = StepRules(max_iter=2000, tol=5e-4, fixed_point=True)
FROM_FIRST_COLOURS = StepRules(max_iter=20, tol=1e-3)
# Palette sizes to choose from.
CANDIDATE_SIZES = (2, 4, 8, 16)
BY_SIZE = StepRules(max_iter=10_000, tol=1e-3, tie=1e-12)


def colour_table(pixels: DataFrame) -> DataFrame:
    """Every photo's distinct colours with their number of pixels and first pixel_id, written once."""
    return written_table(weighted_points(pixels, PHOTO, RGB, "pixel_id"), scratch_folder(pixels.sparkSession, "photo-colours"))


def fit_palettes(colours: DataFrame, rules: StepRules) -> DataFrame:
    """Per photo: start at its first 16 distinct colours by pixel_id, then Lloyd steps.

    Returns photo_id, cluster, red, green, blue, steps.
    """
    start = first_distinct_start(colours, PHOTO, RGB, PALETTE_SIZE)
    return grouped_kmeans(colours, start, PHOTO, RGB, rules)


def _palette_report(colours: DataFrame, palette: DataFrame) -> DataFrame:
    """Pixel counts per palette colour, and the squared-distance cost per photo, from one look at each colour."""
    n_photos = palette.select("photo_id").distinct().count()
    assigned = assign_to_palette(colours, palettes_by_group(palette, PHOTO, RGB), RGB, n_photos, PHOTO)
    counts = assigned.groupBy("photo_id", "cluster").agg(
        F.sum("_w").cast("bigint").alias("n_pixels"), F.sum(F.col("_d") * F.col("_w")).alias("cost")
    )
    whole = Window.partitionBy("photo_id")
    return palette.join(counts, ["photo_id", "cluster"], "left").select(
        "photo_id", "cluster", *RGB, F.coalesce("n_pixels", F.lit(0).cast("bigint")).alias("n_pixels"), F.sum("cost").over(whole).alias("photo_cost")
    )


def photo_palette_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each photo's 16-colour palette from its first distinct colours, at most 20 steps."""
    colours = colour_table(clean_pixels(read_table(spark, data_dir, "photo_pixels")))
    return _palette_report(colours, fit_palettes(colours, FROM_FIRST_COLOURS))


def photo_palettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each photo's palette run to a k-means fixed point where every colour has pixels."""
    colours = colour_table(clean_pixels(read_table(spark, data_dir, "photo_pixels")))
    return _palette_report(colours, fit_palettes(colours, SETTLED)).drop("photo_cost")


def photo_palette_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """What palettes of 2, 4, 8 and 16 colours cost each photo, to choose a size.

    The cost is the squared distance of all pixels to their palette colour.  All
    sizes start from colours far from each other and are fitted together.
    """
    finite = clean_pixels(read_table(spark, data_dir, "photo_pixels")).where(all_finite(RGB))
    colours = colour_table(finite)
    chosen = farthest_first(colours, PHOTO, RGB, max(CANDIDATE_SIZES))
    by = [*PHOTO, "palette_size"]
    start = chosen.select("*", F.explode(F.array(*map(F.lit, CANDIDATE_SIZES))).alias("palette_size"))
    start = centroid_rows(start.withColumn("_palette", F.slice("_palette", F.lit(1), F.col("palette_size"))), by, RGB)
    palettes = palettes_by_group(grouped_kmeans(colours, start, PHOTO, RGB, BY_SIZE, fits=["palette_size"]), by, RGB)
    assigned = assign_to_palette(colours, palettes, RGB, len(CANDIDATE_SIZES) * chosen.count(), PHOTO)
    return assigned.groupBy(*by).agg(F.sum("_w").cast("bigint").alias("n_pixels"), F.sum(F.col("_d") * F.col("_w")).alias("cost"))


def quantize_photos(pixels: DataFrame, palette: DataFrame) -> DataFrame:
    """Every pixel with its cluster and palette colour."""
    n_photos = palette.select("photo_id").distinct().count()
    assigned = assign_to_palette(pixels, palettes_by_group(palette, PHOTO, RGB), RGB, n_photos, PHOTO)
    colour = F.get("_palette", F.col("cluster"))
    return assigned.select("pixel_id", "photo_id", "cluster", *[colour[j].alias(c) for j, c in enumerate(RGB)])


def photo_color_quantization(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Replace every pixel by its photo's palette colour, and write the colours as tab-separated lines."""
    pixels = cleaned_pixel_table(spark, data_dir)
    palette = fit_palettes(colour_table(pixels), SETTLED)
    out = quantize_photos(pixels, palette)
    write_vectors(out, RGB, output_folder(spark, "quantized-pixels", output_path))
    return out


def write_pixel_text(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Each pixel's colour as one tab-separated line of three numbers."""
    pixels = clean_pixels(read_table(spark, data_dir, "photo_pixels"))
    lines = pixels.select("pixel_id", F.concat_ws("\t", *[F.col(c).cast("string") for c in RGB]).alias("line"))
    lines.select("line").write.mode("overwrite").text(output_folder(spark, "pixel-text", output_path))
    return lines


def nearest_fixed_colour(rgb=RGB):
    """Index of the nearest fixed-palette colour, lowest index on exact ties."""
    return argmin([squared_distance(rgb, c) for c in FIXED_PALETTE])
