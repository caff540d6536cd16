"""Running a stream to completion with exactly-once results.

A stream reads one table's files from a folder, applies its transformation,
and hands every micro-batch to an idempotent writer: batch ``N`` overwrites
``<sink>/batch_id=N``, so a batch replayed after a failure replaces its own
earlier output instead of adding to it.  The query's checkpoint records which
input files and which batches are done, so a stopped job restarts where it
left off, without repeating or losing rows.

Spark knows a file that it has read by its path alone.  Each job therefore also
keeps a manifest of the sizes and times of its input files.  When one of them
was replaced or is gone, rows that it gave are no longer in the table, and the
job starts afresh in new folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.steplog import StepLog
from tablefit.session import path_exists, state_folder
from tablefit.sources.tables import SCHEMAS, table_path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 200) -> DataFrame:
    """Table ``name`` in ``data_dir`` as a stream, whether it is one Parquet file or a folder of them.

    Only a path with a pattern may name a single file, hence the braces.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Path, size and time of every file of table ``name``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    return files.select("path", "length", F.unix_micros("modificationTime").alias("changed_at"))


class StreamState:
    """Folders that hold the output and the progress of one job over one table.

    ``fingerprint`` names what else the output depends on, such as a model's
    weights: another one has folders of its own.
    """

    def __init__(self, spark: SparkSession, job: str, data_dir: str, table: str, *fingerprint: object):
        self.spark, self.data_dir, self.table = spark, data_dir, table
        self.root = state_folder(spark, f"stream-{job}", data_dir, *fingerprint)
        # Step n says that the n-th start is the current one.
        self.starts = StepLog(spark, f"{self.root}/starts")
        latest = self.starts.latest()
        self.start = latest[0] if latest else 1
        if latest and self._replaced():
            self.start += 1
        if not latest or self.start > latest[0]:
            self.starts.save(self.start, {})
        self._remember()

    @property
    def folder(self) -> str:
        return f"{self.root}/start-{self.start}"

    @property
    def sink(self) -> str:
        return f"{self.folder}/sink"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def _known(self) -> DataFrame:
        path = f"{self.folder}/files"
        schema = "path STRING, length BIGINT, changed_at BIGINT"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _replaced(self) -> bool:
        """Whether a file of the manifest has another size or time now, or is gone."""
        now = input_files(self.spark, self.data_dir, self.table)
        return not self._known().join(now, ["path", "length", "changed_at"], "left_anti").isEmpty()

    def _remember(self) -> None:
        """Adds files that the manifest does not list yet."""
        new = input_files(self.spark, self.data_dir, self.table).join(self._known(), "path", "left_anti")
        if not new.isEmpty():
            new.write.mode("append").parquet(f"{self.folder}/files")

    def run(self, stream: DataFrame, tables=None, output_mode: str = "append") -> None:
        """Process everything available now, then stop."""
        use_disk_state_store(self.spark)
        query = (
            stream.writeStream.foreachBatch(idempotent_writer(self.sink, tables))
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        # Files that came after the first look have been read too.
        self._remember()

    def read(self, name: str, schema: str) -> DataFrame:
        """Everything the stream has written to one of its sink tables."""
        path = f"{self.sink}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def idempotent_writer(sink: str, tables: Callable[[DataFrame], dict[str, DataFrame]] | None = None):
    """foreachBatch function writing each batch (or each derived table) once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        outputs = {"rows": batch} if tables is None else tables(batch)
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")

    return write


# Keyed de-duplication state grows with the number of distinct keys, so it
# lives in RocksDB on local disk rather than in executor memory.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Choose the RocksDB state store unless the session names another one."""
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)
