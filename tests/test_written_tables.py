"""Tables that the jobs write, read back from their folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanaudit.operators import recovery
from spanaudit.plans import message_jobs, span_jobs
from tests.conftest import scale_dir


def test_tables_are_written_apart(spark, tmp_path):
    data = scale_dir("sf0.001")
    for job, by in ((message_jobs.message_ingest, "accepted"), (message_jobs.message_publish, "topic"), (message_jobs.sink_delivery, "delivered"), (message_jobs.redelivery_list, "target_id")):
        folder = str(tmp_path / job.__name__)
        rows = job(spark, data, folder=folder)
        counts = {str(r[0]).lower(): r["count"] for r in rows.groupBy(by).count().collect()}
        assert len(counts) > 1
        assert {value: spark.read.parquet(f"{folder}/{by}={value}").count() for value in counts} == counts
    failed = spark.read.parquet(f"{tmp_path}/sink_delivery/delivered=false")
    assert failed.where("reason is null").count() == 0


def test_publishing_appends_to_the_topic(spark, tmp_path):
    topic = str(tmp_path / "topic")
    once = span_jobs.audit_publish(spark, scale_dir("sf0.001"), topic).count()
    assert span_jobs.audit_publish(spark, scale_dir("sf0.001"), topic).count() == 2 * once


def test_error_field_and_causes(spark):
    """Made-up events: the last tag of that name counts, and the last text by seq."""
    rows = [
        (1, "a", "ERROR", "T1", [("error.stack", "old"), ("Error.Stack", "timeout\r\nat line 1")]),
        (2, "a", "error", "t1", [("error.stack", "timeout\nat line 2")]),
        (3, "a", "END", "t1", [("error.stack", None)]),
        (4, "b", "ERROR", None, [("stage", "ERROR")]),
    ]
    events = recovery.with_error(spark.createDataFrame(rows, "seq long, traceID string, status string, targetSystem string, tags array<struct<key: string, vStr: string>>"))
    assert {tuple(r) for r in recovery.failure_causes(events).collect()} == {("t1", "timeout", 2, 1), (None, None, 1, 1)}
    records = spark.createDataFrame([("a",), ("b",)], "traceID string").withColumn("error", F.lit(None).cast("string"))
    assert {r.traceID: r.error for r in recovery.fill_errors(records, events).collect()} == {"a": "timeout\nat line 2", "b": None}
