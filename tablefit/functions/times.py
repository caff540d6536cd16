"""UTC calendar arithmetic that does not depend on the session time zone.

Casting a string to a timestamp or a timestamp to a date uses the session
time zone; these helpers work on epoch seconds instead, so the same data
gives the same days, months and cut-offs on every cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablefit.functions.vectors import ColumnLike, col

SECONDS_PER_DAY = 86400


def utc_instant(text: str) -> Column:
    """The timestamp of a ``YYYY-MM-DD HH:MM:SS`` wall-clock time in UTC."""
    epoch = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()
    return F.timestamp_seconds(F.lit(int(epoch)))


def utc_date(ts: ColumnLike) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_month_start(ts: ColumnLike) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
