"""Continuous jobs: ingest, score and monitor tables as their rows arrive.

Every job reads its table as a stream, keeps de-duplication state in the
stream's checkpoint, writes each micro-batch idempotently and returns the
final result once all available input is processed.  Re-running a job over
the same input folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.times import utc_date
from tablefit.plans import digits, housing, photos
from tablefit.plans.chips import COPY_ORDER
from tablefit.sources.lines import LAYOUTS, parse_lines
from tablefit.sources.tables import read_table
from tablefit.streaming.runner import StreamState, read_table_stream

# A deployed chip acceptance model over polynomial terms: m = 1.0 - 1.8 test1^2 - 1.5 test2^2.
CHIP_MONITOR_INTERCEPT = 1.0
CHIP_MONITOR_SQUARES = (-1.8, -1.5)
# A test counts as late when received more than this long after its hour ends.
LATE_AFTER = "2 hours"


def row_digest(rows: DataFrame) -> Column:
    """A hash of all values of a row; timestamps count to the microsecond."""
    values = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in rows.dtypes]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def stream_listing_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct listing row once with the stored price model."""
    state = StreamState(spark, "stream_listing_price_scores", data_dir, "listings")
    rows = read_table_stream(spark, data_dir, "listings")
    keyed = rows.withColumn("_row", row_digest(rows)).dropDuplicates(["_row"])
    scored = keyed.select(
        "listing_id", "listed_at", "received_at",
        housing.STORED_PRICE_MODEL.predict(list(housing.HOUSE_FEATURES)).alias("predicted_price"),
    )
    state.run(scored)
    return state.read("rows", "listing_id BIGINT, listed_at TIMESTAMP, received_at TIMESTAMP, predicted_price DOUBLE, batch_id INT").drop("batch_id")


def fixed_colours(pixels: DataFrame) -> DataFrame:
    """Each pixel with the index of its nearest fixed-palette colour, null where a channel is unknown.

    An unknown channel makes every distance null, and so the index.  Under a
    condition of its own Spark would compute the distances anew for each use, in
    a method too long for the JVM to compile.
    """
    return pixels.select("pixel_id", "photo_id", photos.nearest_fixed_colour().alias("cluster"))


def stream_pixel_quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed-palette colour of each arriving pixel, once per pixel_id."""
    state = StreamState(spark, "stream_pixel_quantize", data_dir, "photo_pixels")
    out = fixed_colours(read_table_stream(spark, data_dir, "photo_pixels")).dropDuplicates(["pixel_id"])
    state.run(out)
    return state.read("rows", "pixel_id BIGINT, photo_id BIGINT, cluster INT, batch_id INT").drop("batch_id")


def stream_digit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label arriving images with the batch-trained one-vs-rest models, once per image."""
    model, _ = digits.train_one_vs_rest(read_table(spark, data_dir, "digit_images"))
    # Weights of equal fits may differ in their last digits.
    rounded = [[round(v, 6) + 0.0 for v in p.as_list()] for p in model.models]
    state = StreamState(spark, "stream_digit_predictions", data_dir, "digit_images", rounded)
    rows = read_table_stream(spark, data_dir, "digit_images").dropDuplicates(["image_id"])
    usable = (F.size("pixels") == digits.WIDTH) & ~F.exists("pixels", lambda x: x.isNull())
    predicted = model.predict_class(model.margins("pixels"))
    out = rows.select("image_id", F.when(usable, predicted).alias("predicted_digit"))
    state.run(out)
    return state.read("rows", "image_id BIGINT, predicted_digit INT, batch_id INT").drop("batch_id")


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse arriving lines once each; good rows and quarantined lines go to their tables."""
    state = StreamState(spark, "stream_ingest_lines", data_dir, "text_lines")
    lines = read_table_stream(spark, data_dir, "text_lines").dropDuplicates(["file_name", "line_no"])
    parsed = parse_lines(lines).where(F.col("status") != "blank")
    labeled = F.col("folder").isin(*[f for f, (_, _, lab) in LAYOUTS.items() if lab])
    good = F.col("status") == "good"
    out = parsed.select(
        "file_name",
        "line_no",
        F.when(good, "good").otherwise("bad").alias("status"),
        F.when(good & labeled, F.element_at("values", -1)).alias("label"),
        F.when(good & labeled, F.slice("values", 1, F.size("values") - 1)).when(good, F.col("values")).alias("features"),
        F.col("status").alias("reason"),
        "line",
    )

    def tables(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "rows": batch.select("file_name", "line_no", "status", "label", "features"),
            "quarantine": batch.where(F.col("status") == "bad").select("file_name", "line_no", "reason", "line"),
        }

    state.run(out, tables)
    return state.read("rows", "file_name STRING, line_no BIGINT, status STRING, label DOUBLE, features ARRAY<DOUBLE>, batch_id INT"
    ).drop("batch_id")


def stream_listing_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily statistics of distinct arriving listings, however late they arrive.

    The stream keeps, per day, mergeable partial sums (count, sum, sum of
    squared deviations) in its state; the final table derives means and
    population deviations from them.
    """
    state = StreamState(spark, "stream_listing_daily_stats", data_dir, "listings")
    rows = read_table_stream(spark, data_dir, "listings")
    keyed = rows.withColumn("_row", row_digest(rows)).dropDuplicates(["_row"])
    cols = ["sqft", "bedrooms", "price"]
    day = utc_date("listed_at").alias("listed_day")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"sd_{c}")]
    daily = keyed.groupBy(day).agg(*aggs)
    state.run(daily, output_mode="complete")
    schema = "listed_day DATE, n_rows BIGINT, " + ", ".join(f"n_{c} BIGINT, mean_{c} DOUBLE, sd_{c} DOUBLE" for c in cols) + ", batch_id INT"
    final = state.read("rows", schema)
    last = final.agg(F.max("batch_id")).first()[0]
    return final.where(F.col("batch_id") == F.lit(last)).select(
        "listed_day", "n_rows", *[x for c in cols for x in (f"mean_{c}", f"sd_{c}")]
    )


def stream_chip_hourly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly misclassification counts of a deployed chip model on arriving results.

    Per test only the copy received first counts (ties: see ``chips.COPY_ORDER``),
    and that copy also decides the hour, since copies sent again may carry
    another test time.  The stream keeps one row per test in its state; hourly
    counts are summed from the sink, so no per-hour state is held open.
    """
    state = StreamState(spark, "stream_chip_hourly_error", data_dir, "chip_tests")
    rows = read_table_stream(spark, data_dir, "chip_tests")
    # The struct orders by its columns in turn, so min picks the copy received first.
    per_test = rows.groupBy("test_id").agg(F.min(F.struct(*COPY_ORDER)).alias("first"))
    state.run(per_test, output_mode="update")
    seen = state.read("rows", f"test_id BIGINT, first STRUCT<{per_test.schema['first'].dataType.simpleString()[7:-1]}>, batch_id INT")
    latest = seen.groupBy("test_id").agg(F.max_by("first", "batch_id").alias("first")).select("first.*")
    # The UTC hour, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("tested_at") / 3600) * 3600)
    late = F.col("received_at") > hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {LATE_AFTER}")
    squares = (F.lit(w) * F.col(x) * F.col(x) for w, x in zip(CHIP_MONITOR_SQUARES, ("test1", "test2")))
    decision = (sum(squares, F.lit(CHIP_MONITOR_INTERCEPT)) >= 0).cast("int")
    latest = latest.select(hour.alias("hour_start"), late.alias("late"), (decision != F.col("accepted")).alias("wrong"))
    return latest.groupBy("hour_start").agg(
        F.sum((~F.col("late")).cast("long")).alias("n_tests"),
        F.sum((~F.col("late") & F.col("wrong")).cast("long")).alias("n_wrong"),
        F.sum(F.col("late").cast("long")).alias("n_late"),
    ).select("hour_start", "n_tests", "n_wrong", "n_late", F.when(F.col("n_tests") > 0, F.col("n_wrong") / F.col("n_tests")).alias("error_rate"))



# DuckDB statement of the hourly chip monitor's final table, over a table
# registered as chip_tests (timestamps read in UTC).
CHIP_HOURLY_ERROR_SQL = """
WITH copies AS (
    SELECT *,
           date_trunc('hour', tested_at) AS hour_start,
           received_at > date_trunc('hour', tested_at) + INTERVAL 3 HOUR AS late,
           CAST(1.0 - 1.8 * test1 * test1 - 1.5 * test2 * test2 >= 0 AS INTEGER) <> accepted AS wrong
    FROM chip_tests
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY received_at, tested_at, lot_id, test1, test2, accepted) AS rn
    FROM copies
)
SELECT hour_start,
       sum(CAST(NOT late AS BIGINT)) AS n_tests,
       sum(CAST(NOT late AND wrong AS BIGINT)) AS n_wrong,
       sum(CAST(late AS BIGINT)) AS n_late,
       CASE WHEN sum(CAST(NOT late AS BIGINT)) > 0
            THEN sum(CAST(NOT late AND wrong AS BIGINT)) / sum(CAST(NOT late AS BIGINT)) END AS error_rate
FROM firsts
WHERE rn = 1
GROUP BY hour_start
"""
