"""Streaming jobs equal their batch definitions whatever the batch splits, stops and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from spanaudit.operators.merge import merge_traces
from spanaudit.operators.spans import audit_events, span_rejects
from spanaudit.sources import read_table
from spanaudit.streaming import audit_stream
from spanaudit.streaming.state import AuditStreamPaths
from tests.compare import diff, spark_rows
from tests.conftest import scale_dir

PARTS = 6


def _write_parts(df, folder, parts, order):
    """Write df as `parts` files split by a hash of `order` (so seq order is scrambled across files)."""
    keyed = df.withColumn("_part", F.pmod(F.hash(order), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def span_source(spark, tmp_path_factory):
    raw = read_table(spark, scale_dir("sf0.001"), "span_log")
    first = str(tmp_path_factory.mktemp("spans"))
    _write_parts(raw.where(F.pmod(F.col("seq"), F.lit(2)) == 0), first, PARTS // 2, "seq")
    return raw, first


def test_stream_equals_batch_across_restart_and_replay(spark, span_source, tmp_path):
    raw, src = span_source
    root = str(tmp_path / "audit")
    # Snapshots every 2 batches, so later batches read snapshot plus recent folders.
    audit_stream.start_audit_stream(spark, src, root, max_files_per_trigger=1, compact_every=2).awaitTermination()
    # Stop point: the other half of the topic arrives after a restart.
    _write_parts(raw.where(F.pmod(F.col("seq"), F.lit(2)) == 1), src, PARTS // 2, "seq")
    audit_stream.start_audit_stream(spark, src, root, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(root, "state_snapshot", "upto=3"))

    want = spark_rows(merge_traces(audit_events(raw)))
    got = spark_rows(audit_stream.current_records(spark, root))
    assert diff(got, want) == ([], [])

    changelog = audit_stream.changelog(spark, root)
    assert changelog.select("batch_id").distinct().count() == PARTS
    last = changelog.groupBy("traceID").agg(F.max("batch_id").alias("batch_id")).join(changelog, ["traceID", "batch_id"])
    assert diff(spark_rows(last.drop("batch_id").select(*merge_traces(audit_events(raw)).columns)), want) == ([], [])

    counts = {r.status: r.traces for r in audit_stream.status_counts(spark, root).collect()}
    expected = {r.status: r["count"] for r in merge_traces(audit_events(raw)).groupBy("status").count().collect()}
    assert counts == expected

    assert sorted(spark_rows(audit_stream.rejects(spark, root))) == sorted(spark_rows(span_rejects(raw)))

    # Replaying the last micro-batch leaves every table unchanged.
    paths = AuditStreamPaths(root)
    last_id = PARTS - 1
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    replay = spark.read.parquet(*[os.path.join(src, f) for f in files])
    from spanaudit.streaming.audit_stream import process_batch
    batch_seqs = spark.read.parquet(f"{paths.changelog}/batch_id={last_id}").count()
    assert batch_seqs > 0
    process_batch(spark, replay.where(F.col("seq") % 2 == 1), last_id, paths)
    assert diff(spark_rows(audit_stream.current_records(spark, root)), want) == ([], [])
