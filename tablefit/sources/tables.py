"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps jobs stable
when files change, and lets the Parquet scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tablefit.session import scratch_folder

SCHEMAS = {
    "towns": "town_id BIGINT, town_name STRING, population DOUBLE, truck_profit DOUBLE, surveyed_at TIMESTAMP",
    "listings": (
        "listing_id BIGINT, town_id BIGINT, listed_at TIMESTAMP, received_at TIMESTAMP, "
        "sqft DOUBLE, bedrooms INT, price DOUBLE, note STRING"
    ),
    "applicants": "applicant_id BIGINT, exam1 DOUBLE, exam2 DOUBLE, admitted INT, applied_at TIMESTAMP",
    "chip_tests": (
        "test_id BIGINT, lot_id BIGINT, test1 DOUBLE, test2 DOUBLE, accepted INT, "
        "tested_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "digit_images": "image_id BIGINT, digit INT, pixels ARRAY<DOUBLE>, scanned_at TIMESTAMP",
    "photo_pixels": (
        "photo_id BIGINT, pixel_id BIGINT, row_no INT, col_no INT, red DOUBLE, green DOUBLE, blue DOUBLE"
    ),
    "plane_points": "point_id BIGINT, dataset STRING, x1 DOUBLE, x2 DOUBLE, recorded_at TIMESTAMP",
    "text_lines": "file_name STRING, line_no BIGINT, line STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """The same rows as a table in the shared checkpoint folder, for jobs that read them several times."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
