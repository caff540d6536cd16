"""Model-sized statistics of all rows, merged in stages.

As many tasks run as the cluster works on at once, however many splits the
input has.  Each reads its rows with NumPy and returns one matrix, cut into
binary pieces.  The pieces of all tasks meet by their number and are merged
there, so what is shuffled follows the model's size and the cluster's, and
neither one task nor the driver adds up everything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Numbers in a piece: 64 KB.
PIECE_NUMBERS = 8192

# Rows that a task turns into a matrix at a time: 3 MB for 400 columns.
SLICE_ROWS = 1024

Merge = Callable[[np.ndarray], np.ndarray]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in short pieces, so that what a task computes from one stays small beside it."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def added(parts: np.ndarray) -> np.ndarray:
    return parts.sum(axis=0)


def merged(df: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], merge: Merge = added) -> np.ndarray | None:
    """What ``part`` makes of each task's rows, merged over all tasks; None when no task returns anything.

    ``part`` returns a matrix.  ``merge`` joins such matrices, stacked along a
    new first axis, and must treat their columns alike, since it sees some
    columns at a time.  Missing columns count as zeros.
    """
    spark = df.sparkSession
    at_once = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = part(batches)
        if matrix is not None:
            step = max(1, PIECE_NUMBERS // len(matrix))
            starts = range(0, matrix.shape[1], step)
            pieces = [np.ascontiguousarray(matrix[:, s : s + step], float).tobytes() for s in starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(starts), pa.int64()), pa.array([len(matrix)] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())],
                names=["start", "n_rows", "numbers"],
            )

    def join(table: pa.Table) -> pa.Table:
        n_rows = table.column("n_rows")[0].as_py()
        parts = [np.frombuffer(b).reshape(n_rows, -1) for b in table.column("numbers").to_pylist()]
        width = max(p.shape[1] for p in parts)
        stack = np.zeros((len(parts), n_rows, width))
        for filled, p in zip(stack, parts):
            filled[:, : p.shape[1]] = p
        return pa.table({"start": table.column("start")[:1], "n_rows": table.column("n_rows")[:1], "numbers": [merge(stack).tobytes()]})

    schema = "start LONG, n_rows INT, numbers BINARY"
    # A model has few pieces: more tasks than the cluster runs at once would only be started in vain.
    pieces = df.coalesce(at_once).mapInArrow(cut, schema).repartition(spark.sparkContext.defaultParallelism, "start")
    rows = pieces.groupBy("start").applyInArrow(join, schema).collect()
    if not rows:
        return None
    return np.hstack([np.frombuffer(r["numbers"]).reshape(r["n_rows"], -1) for r in sorted(rows, key=lambda r: r["start"])])


def moments(x: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """Count, mean and summed squared deviations of every column of ``x``, as three rows.

    Only ``known`` entries count.  A NaN or infinite entry makes its column's
    mean and deviations NaN.
    """
    known = np.ones(x.shape, bool) if known is None else known
    x = np.where(np.isfinite(x), x, np.nan)
    n = known.sum(axis=0)
    # Distances to a value of the column itself: a constant column gives exact zeros.
    first = x[known.argmax(axis=0), np.arange(x.shape[1])] if len(x) else np.zeros(x.shape[1])
    first = np.where(n > 0, first, 0.0)
    mean = first + np.where(known, x - first, 0.0).sum(axis=0) / np.maximum(n, 1)
    return np.vstack([n, mean, (np.where(known, x - mean, 0.0) ** 2).sum(axis=0)])


def merged_moments(parts: np.ndarray) -> np.ndarray:
    """The moments of all rows from those of their parts; equal means of constant parts stay exact."""
    n, mean, squares = parts[:, 0], parts[:, 1], parts[:, 2]
    total = n.sum(axis=0)
    first = np.take_along_axis(mean, (n > 0).argmax(axis=0)[None], axis=0)[0]
    shared = first + np.where(n > 0, n * (mean - first), 0.0).sum(axis=0) / np.maximum(total, 1)
    between = np.where(n > 0, n * (mean - shared) ** 2, 0.0)
    return np.vstack([total, shared, (squares + between).sum(axis=0)])
