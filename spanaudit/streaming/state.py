"""Stored state of the streaming audit: folder layout and reading the merge state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanaudit import schemas
from spanaudit.operators.merge import STATE_COLUMNS, fold_events
from spanaudit.streaming import delta_log


@dataclass(frozen=True)
class AuditStreamPaths:
    """Folders of one streaming audit under its root (see `audit_stream`)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def spans(self) -> str:
        return f"{self.root}/spans"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def changelog(self) -> str:
        return f"{self.root}/changelog"

    @property
    def audit_topic(self) -> str:
        return f"{self.root}/audit_topic"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def status(self) -> str:
        return f"{self.root}/status"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/state_snapshot"


def _state_schema(spark: SparkSession) -> T.StructType:
    return fold_events(spark.createDataFrame([], schemas.AUDIT_EVENT)).schema


def latest_snapshot(spark: SparkSession, paths: AuditStreamPaths, before: int) -> int | None:
    """Greatest batch id covered by a complete state snapshot, among those before `before`."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(paths.snapshots)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            n = int(name.split("=", 1)[1])
            if n < before:
                ids.append(n)
    return max(ids) if ids else None


def previous_state(spark: SparkSession, paths: AuditStreamPaths, before: int, traces: DataFrame | None = None) -> DataFrame:
    """Current merge state as of the end of batch `before - 1` (optionally only some traces).

    Reads the latest snapshot before that batch, if any, and only the batch
    folders after it.
    """
    schema = _state_schema(spark)
    snap = latest_snapshot(spark, paths, before)
    log = delta_log.read_log(spark, paths.state, schema, before)
    if snap is not None:
        log = log.where(F.col("batch_id") > F.lit(snap)).unionByName(
            spark.read.parquet(f"{paths.snapshots}/upto={snap}").withColumn("batch_id", F.lit(snap)),
            allowMissingColumns=True)
    if traces is not None:
        log = log.join(traces, "traceID", "left_semi")
    return delta_log.latest(log, ["traceID"]).select(*STATE_COLUMNS)


def compact_state(spark: SparkSession, paths: AuditStreamPaths, upto: int) -> None:
    """Write the state as of the end of batch `upto` as one snapshot (idempotent)."""
    previous_state(spark, paths, upto + 1).write.mode("overwrite").parquet(f"{paths.snapshots}/upto={upto}")
