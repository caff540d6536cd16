"""Continuous jobs agree with DuckDB statements of their final tables."""

import datetime
import os
import re

import pytest
from pyarrow import parquet

from helpers import assert_rows_close, duckdb_rows
from tablefit.plans import chips
from tablefit.sources.tables import SCHEMAS, read_table
from tablefit.streaming import jobs, runner


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chip_hourly_error_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    actual = [tuple(r) for r in jobs.stream_chip_hourly_error(spark, data_dir).collect()]
    expected = duckdb_rows(data_dir, jobs.CHIP_HOURLY_ERROR_SQL)
    # DuckDB returns aware timestamps; compare as naive UTC like Spark's.
    expected = [(r[0].replace(tzinfo=None),) + tuple(r[1:]) for r in expected]
    assert_rows_close(actual, expected)


def test_chip_hourly_error_survives_a_rerun(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = sorted(tuple(r) for r in jobs.stream_chip_hourly_error(spark, data_dir).collect())
    again = sorted(tuple(r) for r in jobs.stream_chip_hourly_error(spark, data_dir).collect())
    assert first == again


def test_streamed_lines_match_the_batch_ingest(spark, data_root):
    from pyspark.sql import functions as F

    from tablefit.plans import landing

    data_dir = f"{data_root}/odd"
    streamed = jobs.stream_ingest_lines(spark, data_dir)
    good_labeled = streamed.where((F.col("status") == "good") & F.col("label").isNotNull())
    got = sorted(tuple(r) for r in good_labeled.select("file_name", "line_no", "label", "features").collect())
    batch = landing.ingest_labeled_lines(spark, data_dir)
    expected = sorted(tuple(r) for r in batch.select("file_name", "line_no", "label", "features").collect())
    assert got == expected


def write_file(spark, rows, schema, folder, name):
    """One Parquet file of a table folder, put there as a whole."""
    os.makedirs(folder, exist_ok=True)
    parquet.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet.part")
    os.replace(f"{folder}/{name}.parquet.part", f"{folder}/{name}.parquet")


def listing_rows(first, count):
    at = datetime.datetime(2026, 3, 1)
    return [(i, 1, at, at, 1900.0 + i, 3, 1.0, None) for i in range(first, first + count)]


def test_new_files_are_added_and_replaced_files_read_again(spark, tmp_path, monkeypatch):
    batches = []
    write = runner.idempotent_writer

    def counting(sink, tables=None):
        inner = write(sink, tables)
        return lambda batch, batch_id: (batches.append(batch.count()), inner(batch, batch_id))

    monkeypatch.setattr(runner, "idempotent_writer", counting)
    folder, schema = f"{tmp_path}/listings.parquet", SCHEMAS["listings"]

    def scored():
        return sorted(r.listing_id for r in jobs.stream_listing_price_scores(spark, str(tmp_path)).collect())

    write_file(spark, listing_rows(0, 20), schema, folder, "a")
    assert scored() == list(range(20)) and sum(batches) == 20
    # A restart repeats nothing, and a new file adds its rows only.
    assert scored() == list(range(20)) and sum(batches) == 20
    write_file(spark, listing_rows(100, 5), schema, folder, "b")
    assert scored() == [*range(20), *range(100, 105)] and sum(batches) == 25
    # A replaced file's old rows go, whether it was there at first or came later.
    write_file(spark, listing_rows(200, 7), schema, folder, "b")
    assert scored() == [*range(20), *range(200, 207)]
    write_file(spark, listing_rows(300, 30), schema, folder, "a")
    assert scored() == [*range(200, 207), *range(300, 330)]


def test_equal_arrival_times_fall_to_the_lowest_lot(spark, tmp_path):
    at = datetime.datetime(2026, 3, 1, 10, 5)
    # The model accepts (0, 0): the copy of lot 1 is judged wrong, that of lot 2 right.
    rows = [(7, 2, 0.0, 0.0, 1, at, at), (7, 1, 0.0, 0.0, 0, at, at)]
    write_file(spark, rows, SCHEMAS["chip_tests"], f"{tmp_path}/chip_tests.parquet", "a")
    assert [(r.n_tests, r.n_wrong) for r in jobs.stream_chip_hourly_error(spark, str(tmp_path)).collect()] == [(1, 1)]
    kept = chips.one_per_test(read_table(spark, str(tmp_path), "chip_tests")).first()
    assert (kept.lot_id, kept.accepted) == (1, 0)


def test_fixed_colours_run_as_compiled_code(spark, capsys):
    pixels = spark.createDataFrame(
        [(1, 7, 0.1, 0.3, 0.1), (2, 7, 0.9, 0.7, 0.95), (3, 7, 0.5, None, 0.5)],
        "pixel_id LONG, photo_id LONG, red DOUBLE, green DOUBLE, blue DOUBLE",
    )
    colours = jobs.fixed_colours(pixels)
    assert [tuple(r) for r in colours.orderBy("pixel_id").collect()] == [(1, 7, 0), (2, 7, 15), (3, 7, None)]
    colours.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) < 8000
