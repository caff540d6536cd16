"""Resumable progress of an iterative job, kept as small JSON files.

Each finished step writes ``step-NNNNNN.json`` under the job's state folder
through Hadoop's file system, so the folder may live on any store the cluster
shares.  A restarted job reads the newest complete step and continues after it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class StepLog:
    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._fs = self._folder.getFileSystem(conf)
        self.folder = folder

    def latest(self) -> tuple[int, dict] | None:
        """The newest saved step and its payload, or None when nothing is saved."""
        if not self._fs.exists(self._folder):
            return None
        best = None
        for status in self._fs.listStatus(self._folder):
            name = status.getPath().getName()
            if name.startswith("step-") and name.endswith(".json"):
                step = int(name[5:-5])
                if best is None or step > best[0]:
                    best = (step, status.getPath())
        if best is None:
            return None
        return best[0], json.loads(self._read(best[1]))

    def save(self, step: int, payload: dict) -> None:
        """Write a step atomically: a temporary file renamed into place."""
        data = json.dumps(payload).encode()
        final = self._jvm.org.apache.hadoop.fs.Path(self._folder, f"step-{step:06d}.json")
        tmp = self._jvm.org.apache.hadoop.fs.Path(self._folder, f".step-{step:06d}.json.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if self._fs.exists(final):
            self._fs.delete(final, False)
        self._fs.rename(tmp, final)

    def _read(self, path) -> str:
        stream = self._fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            parts = []
            line = reader.readLine()
            while line is not None:
                parts.append(line)
                line = reader.readLine()
            return "\n".join(parts)
        finally:
            stream.close()
