"""Physical plans and batch-size laws of the main jobs."""

from __future__ import annotations

from spanaudit.operators.merge import merge_traces
from spanaudit.plans import ingest, message_jobs, span_jobs
from tests.compare import diff
from tests.conftest import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_plan_is_native_and_pushes_down(spark):
    events = ingest.events(spark, scale_dir("sf0.01"))
    plan = _plan(merge_traces(events))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "from_json" not in plan  # reads the decoded event table, never the JSON again
    assert "PartitionFilters: [isnotnull(kind" in plan  # only the event partition is read
    assert "value" not in plan.split("ReadSchema")[1].split("\n")[0]  # span text is not read


def test_audit_table_is_written_once(spark):
    d = scale_dir("sf0.01")
    first = ingest.audit_table(spark, d)
    assert ingest.audit_table(spark, d) == first
    assert span_jobs.trace_audit(spark, d).count() == spark.read.parquet(first).count()


def test_failure_model_reads_rows_joined_once(spark, monkeypatch):
    monkeypatch.setattr(message_jobs.failure_model, "fit_and_score", lambda rows, path: rows)
    assert "Join" not in _plan(message_jobs.delivery_failure_model(spark, scale_dir("sf0.001")))
