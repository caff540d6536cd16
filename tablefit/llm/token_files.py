"""Token ids in compact files: frequency-ranked, byte-aligned codes with separate control bytes.

Ids are replaced by their rank, the most frequent id first, so most take one
byte.  A document has two streams: control bytes with the lengths of four codes
each (two bits a code), and the codes' bytes without the zero bytes at their
ends.  Decoding looks the lengths up in a table of 256 entries and
gathers the bytes, all in NumPy.

Documents are rows of Parquet files, so Spark writes and commits them: a lost
executor repeats its own files only.  Files and rows follow ascending doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.batches import pieces_of, ragged, string_bytes, sums_of
from tablefit.session import scratch_folder

CODE_LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)
# Ids or codes that a task works on at a time.
PART_BYTES = 4_000_000
# Byte-aligned codes leave it to the files' compression to give frequent bytes fewer bits, which Snappy does not do.
CODEC = "zstd"
FILE_SCHEMA = "shard int, before long, doc_id long, n_tokens long, control binary, data binary"


def parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in runs that need little memory, however long their documents are."""
    for batch in batches:
        yield from pieces_of(batch, column, PART_BYTES)


def padded_places(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Where each code stands if every run of codes is filled up to a multiple of four, and their total."""
    quads = -(-counts // 4) * 4
    return ragged(np.cumsum(quads) - quads, counts), int(quads.sum())


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and code bytes of each run ``offsets[i]:offsets[i + 1]`` of unsigned 32-bit integers."""
    values, counts = values.astype("<u4"), np.diff(offsets)
    lengths = 1 + (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    places, total = padded_places(counts)
    codes = np.zeros(total, np.uint8)
    codes[places] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return binaries(control, -(-counts // 4)), binaries(data, sums_of(lengths, offsets))


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(data)])


def unpack(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The integers of all runs that ``pack`` wrote, in a row."""
    lengths = CODE_LENGTHS[string_bytes(control)[0]].reshape(-1)[padded_places(counts)[0]]
    values = np.zeros((len(lengths), 4), np.uint8)
    values[np.arange(4) < lengths[:, None]] = string_bytes(data)[0]
    return values.reshape(-1).view("<u4")


def id_ranks(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first (ties: the smaller id).

    Counted over the whole table; what reaches the driver is one row for each
    id of the tokenizer's vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in parts(batches, "ids"):
            counts = np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=len(total))
            counts[: len(total)] += total
            total = counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], np.int64)


def write_token_files(encoded: DataFrame, path: str) -> np.ndarray:
    """Writes (doc_id, ids) into ``path`` in ascending doc_id and returns the ranking of ids.

    ``encoded`` is read twice, so it should be a stored table.  Null ids count
    as none.  Equal doc_ids stay next to each other, and null ones come first.
    """
    ranking = id_ranks(encoded)
    rank = np.zeros(int(ranking.max()) + 1 if len(ranking) else 1, np.uint32)
    rank[ranking] = np.arange(len(ranking))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "ids"):
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy().astype(np.int64)
            ids = rank[lists.flatten().to_numpy(zero_copy_only=False)]
            control, data = pack(ids, offsets - offsets[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), control, data],
                names=["doc_id", "n_tokens", "control", "data"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum(batch.column("n_tokens").to_numpy())
            starts = pa.array(ends - batch.column("n_tokens").to_numpy())
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), shard, np.int32)), starts, *batch.columns],
                names=["shard", "before", *batch.schema.names],
            )

    filled = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    # Sorting reads its rows twice, first for the bounds of its ranges.
    short = stored(filled.mapInArrow(shorten, "doc_id long, n_tokens long, control binary, data binary"), "short-ids", CODEC)
    ordered = short.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "data")
    ordered.mapInArrow(number, FILE_SCHEMA).write.parquet(path, compression=CODEC)
    return ranking


def read_token_files(spark: SparkSession, path: str, ranking: np.ndarray) -> DataFrame:
    """Each document of the files: (doc_id, start, n_tokens, ids_crc32 long).

    ``start`` counts the ids of all documents before it.  The checksum covers
    its ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file, however many documents there are.
    first, firsts = 0, {}
    for r in rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect():
        firsts[r.shard], first = first, first + r.n
    known = ranking.astype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "data"):
            counts = batch.column("n_tokens").to_numpy()
            ids = known[unpack(batch.column("control"), batch.column("data"), counts)]
            ends = np.cumsum(counts)
            sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends, counts)]
            shard = np.array([firsts[s] for s in batch.column("shard").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(shard + batch.column("before").to_numpy()),
                    batch.column("n_tokens"), pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """The same rows as a table in the shared checkpoint folder, so that later steps do not repeat the work.

    ``codec`` compresses its files; the session names one otherwise.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
