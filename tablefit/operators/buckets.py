"""Training rows stored in random buckets, so that a step on some rows does not read the others."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions.vectors import seeded_uniform
from tablefit.session import scratch_folder

BUCKET = "bucket"
BUCKETS = 64


def in_buckets(df: DataFrame, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """``df`` as a written table with one folder for each bucket; a row's bucket depends on its key alone.

    Rows are dealt by ranges, so a bucket is one file when it is small and as
    many as it needs when it is large.
    """
    path = scratch_folder(df.sparkSession, "training-rows")
    bucket = F.floor(seeded_uniform(seed, *key_cols) * BUCKETS).cast("int")
    df.withColumn(BUCKET, bucket).repartitionByRange(BUCKET, *key_cols).write.partitionBy(BUCKET).parquet(path)
    return df.sparkSession.read.schema(f"{_ddl(df)}, {BUCKET} INT").parquet(path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def draw_rows(stored: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """A fresh random ``fraction`` of the rows: whole buckets, and the missing part from one more."""
    order = [int(b) for b in np.random.default_rng(seed).permutation(BUCKETS)]
    whole = int(fraction * BUCKETS)
    rest = fraction * BUCKETS - whole
    if not rest:
        return stored.where(F.col(BUCKET).isin(order[:whole]))
    part = (F.col(BUCKET) != order[whole]) | (seeded_uniform(seed, *key_cols) < rest)
    return stored.where(F.col(BUCKET).isin(order[: whole + 1]) & part)
