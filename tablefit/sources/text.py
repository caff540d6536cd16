"""Plain-text sinks: delimited lines of numbers, one per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(cols: Sequence[str | Column], sep: str) -> Column:
    """Values joined by ``sep``; doubles print in a form that reads back exactly."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, cols: Sequence[str | Column], sep: str, path: str, mode: str = "overwrite") -> None:
    """Write one line per row: the columns joined by ``sep``."""
    df.select(delimited_line(cols, sep).alias("value")).write.mode(mode).text(path)


def write_vectors(df: DataFrame, cols: Sequence[str | Column], path: str, mode: str = "overwrite") -> None:
    """Write one tab-separated vector per row, the quantization job's layout."""
    write_delimited(df, cols, "\t", path, mode)
