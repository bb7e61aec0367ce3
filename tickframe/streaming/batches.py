"""Idempotent micro-batch writes and versioned snapshots for foreachBatch sinks.

``foreachBatch`` may run a micro-batch again after a failure.  Batch output is
therefore written under an ``ingest_batch`` partition, named by the stream and
the batch, with dynamic partition overwrite: a replay replaces exactly what the
first attempt wrote, and several streams can write to one table.

Snapshot views are written as a new folder per attempt, and only after the
folder is complete does the view's ``_current`` file name it.  Readers follow that
file, so they never see a partial snapshot.  It names the version before as well:
a replayed batch merges with the newest version below its own, as the first
attempt did, and writes another complete folder under the same version.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import join_path
from tickframe.sources.files import read_text, remove, replace_text

BATCH_COLUMN = "ingest_batch"
CURRENT = "_current"
# How long a replaced snapshot stays for readers that have opened it.
KEEP_MINUTES = 60


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint: the same after a restart, new for a new checkpoint."""
    return json.loads(spark.read.text(join_path(checkpoint, "metadata")).first()["value"])["id"]


def batch_name(stream: str, batch_id: int) -> str:
    """What marks the rows that a stream wrote in one micro-batch."""
    return f"{stream}-{batch_id}"


def write_batch(df: DataFrame, path: str, partition_cols: list[str], batch_id: int, stream: str) -> None:
    """Write one micro-batch of a stream so that writing it again replaces it, and nothing else."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_name(stream, batch_id)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, BATCH_COLUMN).parquet(path))


def _versions(spark: SparkSession, view_root: str) -> list[tuple[int, str]]:
    """Number and path of the newest version and the one before it, newest first."""
    return [tuple(entry) for entry in json.loads(read_text(spark, join_path(view_root, CURRENT)) or "[]")]


def latest_snapshot_path(spark: SparkSession, view_root: str, below: int | None = None) -> str | None:
    """Path of the newest complete snapshot (of a version under ``below``), or None before the first."""
    return next((path for version, path in _versions(spark, view_root) if below is None or version < below), None)


def read_snapshot(spark: SparkSession, view_root: str, schema=None, below: int | None = None) -> DataFrame:
    """The newest complete snapshot of a view.

    Before the first snapshot this is empty with ``schema``; with no schema
    the snapshot's own file schema is used.
    """
    path = latest_snapshot_path(spark, view_root, below)
    if path is None:
        if schema is None:
            raise ValueError(f"view {view_root} has no snapshot yet")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def publish_snapshot(spark: SparkSession, view_root: str, df: DataFrame, version: int) -> str:
    """Write ``df`` as a new snapshot folder, then name it as the newest version."""
    path = join_path(view_root, f"v{version:012d}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    before = [entry for entry in _versions(spark, view_root) if entry[0] < version]
    replace_text(spark, join_path(view_root, CURRENT), json.dumps([(version, path), *before[:1]]))
    return path


class Publisher:
    """Publishes the snapshots of one stream run and removes those that have served.

    A snapshot goes once it has been out of ``_current`` for ``keep_minutes``, so a
    reader has that long to finish.  Only this run's own snapshots are ever removed;
    the last few of a run that ended stay.
    """

    def __init__(self, spark: SparkSession, view_root: str, keep_minutes: float = KEEP_MINUTES):
        self.spark, self.view_root, self.keep_seconds = spark, view_root, 60 * keep_minutes
        self._published: list[str] = []
        self._replaced: dict[str, float] = {}

    def publish(self, df: DataFrame, version: int) -> None:
        self._published.append(publish_snapshot(self.spark, self.view_root, df, version))
        now, named = time.monotonic(), {path for _, path in _versions(self.spark, self.view_root)}
        for path in [path for path in self._published if path not in named]:
            if now - self._replaced.setdefault(path, now) >= self.keep_seconds:
                remove(self.spark, path)
                self._published.remove(path)
                del self._replaced[path]
