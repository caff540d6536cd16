"""Session-level helpers: the shared checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows of a small side that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


# Private folders of local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; jobs keep intermediate
    tables and resumable state there, under names that do not depend on the
    application, so a restarted application finds the state of the last one.
    Only a local session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="tablefit-checkpoint-")
        path = _LOCAL_ROOTS[sc.applicationId]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def state_folder(spark: SparkSession, job: str, *fingerprint: object) -> str:
    """A folder for resumable state of ``job``, keyed by what the job depends on.

    The key hashes parameters and statistics of the input, so a rerun over the
    same data finds its earlier progress and a run over other data does not.
    """
    digest = hashlib.sha256(repr(_stable(fingerprint)).encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark).rstrip('/')}/tablefit-state/{job}/{digest}"


def rows_fingerprint(df: DataFrame) -> tuple[int, int, int]:
    """A summary of all rows that does not depend on their order: other rows give another one."""
    row = F.xxhash64(*df.columns)
    n, mixed, total = df.agg(
        F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(2**31 - 1)))
    ).first()
    return n, mixed or 0, total or 0


def _stable(value: object) -> object:
    """Floats to 10 significant digits, so sums added in another order match."""
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, (list, tuple)):
        return tuple(_stable(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((str(k), _stable(v)) for k, v in value.items()))
    return value


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/tablefit-scratch/{job}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, path: str | None = None) -> str:
    """Where a job writes its files: ``path``, or a fresh folder under the checkpoint root."""
    return path or f"{checkpoint_root(spark).rstrip('/')}/tablefit-output/{job}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The plain file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def maybe_broadcast(small: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when its counted size is within ``limit`` rows.

    Above the limit the join is left to the planner (a shuffle join, with
    adaptive execution splitting skewed partitions).
    """
    return F.broadcast(small) if rows <= limit else small


@contextmanager
def iteration_conf(spark: SparkSession, rows_per_batch: int | None = None):
    """Settings for the many small global aggregations of an iterative fit.

    A step's aggregate has no grouping key: its shuffle carries one partial
    row per task into a single partition, which adaptive execution cannot
    improve, so re-planning each step only adds latency.  Where rows are large,
    ``rows_per_batch`` bounds how many of them Python receives at a time.  The
    previous values are restored afterwards.
    """
    settings = {"spark.sql.adaptive.enabled": "false"}
    if rows_per_batch is not None:
        settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(rows_per_batch)
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
