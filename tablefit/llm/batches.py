"""Arrow helpers for operators that read whole texts inside Spark tasks.

A Spark task hands texts over in Arrow batches whose size in bytes depends on
the texts.  ``pieces_of`` cuts a batch into runs of whole texts of bounded
total length, so the memory that a task needs follows its longest text and not
the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16_000_000


def texts_of(column: pa.Array) -> pa.Array:
    """The column as strings without nulls; a null text reads as an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def pieces_of(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose ``column`` holds about ``limit`` bytes at most; a longer text comes alone.

    The column has texts, bytes or arrays, whose entries count as four bytes.
    """
    if not batch.num_rows:
        return
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    for start, stop in runs_within(sizes, limit):
        yield batch.slice(start, stop - start)


def runs_within(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Begin and end of runs of neighbours whose sizes add up to ``limit`` at most; a larger one comes alone."""
    run = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(run):
        before = run[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(run, before + limit, side="right")))
        yield start, stop
        start = stop


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets where each begins and the last ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def sums_of(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run ``offsets[i]:offsets[i + 1]``; an empty run gives 0."""
    run = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return run[offsets[1:]] - run[offsets[:-1]]
