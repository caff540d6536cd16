"""Parsing of landed delimited text, one row per line.

Files land under ``landing/<folder>/``; the folder names the layout.  Each
line is classified as blank, good, bad_number, wrong_width or
unknown_folder by column expressions alone, so parsing is a narrow
projection with no shuffle, whatever the number of files or lines.

Line rules: drop one trailing carriage return; a line that is empty or all
spaces is blank.  Comma folders drop trailing commas and split on commas;
space folders drop trailing spaces and split on each single space, where an
empty field reads as 0.  Every field, trimmed of spaces, must be a finite
decimal.  A bad number wins over a wrong field count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.numbers import DECIMAL_PATTERN

# Folder layouts: separator, number of fields, and whether the last field is a label.
LAYOUTS = {
    "towns": (",", 2, True),
    "houses": (",", 3, True),
    "scores": (",", 3, True),
    "chips": (",", 3, True),
    "digits": (",", 401, True),
    "ellipse": (",", 2, False),
    "blobs": (" ", 2, False),
    "pixels": (" ", 3, False),
}
LABELED_FOLDERS = [f for f, (_, _, labeled) in LAYOUTS.items() if labeled]
SPACE_FOLDERS = [f for f, (sep, _, _) in LAYOUTS.items() if sep == " "]


def folder_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def _width(folder: Column) -> Column:
    expr = None
    for name, (_, width, _) in LAYOUTS.items():
        expr = (F.when(folder == name, F.lit(width)) if expr is None else expr.when(folder == name, F.lit(width)))
    return expr


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every landed line.

    Adds ``folder``, ``status`` (blank, good, bad_number, wrong_width,
    unknown_folder) and ``values`` (all fields as doubles, null unless good).
    """
    folder = folder_of(F.col("file_name"))
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    is_space = folder.isin(*SPACE_FOLDERS)
    stripped = F.when(is_space, F.regexp_replace(body, r" +\z", "")).otherwise(F.regexp_replace(body, r",+\z", ""))
    fields = F.when(is_space, F.split(stripped, " ", -1)).otherwise(F.split(stripped, ",", -1))
    df = lines.select(
        "*",
        folder.alias("folder"),
        body.rlike(r"^ *\z").alias("_blank"),
        is_space.alias("_space"),
        fields.alias("_fields"),
    )
    values = F.transform(
        "_fields",
        lambda f: F.when(F.col("_space") & (F.trim(f) == ""), F.lit(0.0)).when(
            F.trim(f).rlike(DECIMAL_PATTERN), F.trim(f).try_cast("double")
        ),
    )
    df = df.withColumn("_values", values)
    bad = F.exists("_values", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    width = _width(F.col("folder"))
    status = (
        F.when(F.col("_blank"), "blank")
        .when(width.isNull(), "unknown_folder")
        .when(bad, "bad_number")
        .when(F.size("_values") != width, "wrong_width")
        .otherwise("good")
    )
    return df.select(
        "file_name",
        "line_no",
        "line",
        "folder",
        status.alias("status"),
        F.when(status == "good", F.col("_values")).alias("values"),
    )


def labeled_rows(parsed: DataFrame, folders=None) -> DataFrame:
    """Good lines of labeled folders: the last field is the label, the rest features."""
    folders = LABELED_FOLDERS if folders is None else folders
    good = parsed.where((F.col("status") == "good") & F.col("folder").isin(*folders))
    return good.select(
        "file_name",
        "line_no",
        F.element_at("values", -1).alias("label"),
        F.slice("values", 1, F.size("values") - 1).alias("features"),
    )


def vector_rows(parsed: DataFrame, folders) -> DataFrame:
    """Good lines of unlabeled folders: every field is a feature."""
    good = parsed.where((F.col("status") == "good") & F.col("folder").isin(*folders))
    return good.select("file_name", "line_no", F.col("values").alias("features"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every non-blank line that cannot be loaded, with the reason."""
    return parsed.where(F.col("status").isin("bad_number", "wrong_width", "unknown_folder")).select(
        "file_name", "line_no", F.col("status").alias("reason"), "line"
    )


LANDED_SCHEMA = "file_name STRING, line_no BIGINT, reason STRING, line STRING, values ARRAY<DOUBLE>, outcome STRING"


def landed_in(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Lines of some folders, by a prefix filter that reaches the Parquet scan."""
    return lines.where(reduce(or_, [F.col("file_name").startswith(f"landing/{f}/") for f in folders]))


def load_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parses lines once into a table under ``path`` and returns its good and its quarantined rows.

    The table has a part ``outcome=loaded`` with file, line number and values,
    and a part ``outcome=quarantined`` with file, line number, reason and the
    line as it landed, for inspection and replay.  Blank lines are left out.
    """
    good = F.col("status") == "good"
    parsed = parse_lines(lines).where("status != 'blank'").select(
        "file_name", "line_no",
        F.when(~good, F.col("status")).alias("reason"),
        F.when(~good, F.col("line")).alias("line"),
        "values",
        F.when(good, "loaded").otherwise("quarantined").alias("outcome"),
    )
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(path)
    table = lines.sparkSession.read.schema(LANDED_SCHEMA).parquet(path)
    loaded = table.where("outcome = 'loaded'").select(
        "file_name", "line_no", F.lit("good").alias("status"), folder_of(F.col("file_name")).alias("folder"), "values"
    )
    return loaded, table.where("outcome = 'quarantined'").select("file_name", "line_no", "reason", "line")
