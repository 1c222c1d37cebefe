"""Message flow: validation, fan-out rules, generated spans and the end-to-end audit."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spanaudit import schemas
from spanaudit.operators import messages
from spanaudit.operators.merge import merge_traces
from spanaudit.operators.spans import audit_events, span_rejects
from spanaudit.plans import message_jobs, span_jobs
from tests.conftest import scale_dir

T0 = dt.datetime(2024, 5, 6, 10, 0, 0, 123456)

# Made-up configuration and requests for the test.
ADAPTERS = [(1, "intake-a", "catalog", "erp", "topic.a"), (2, "intake-b", "stock", "hub", "topic.b")]
TARGETS = [(1, "shop", "fail", "topic.a", "sink-shop"), (2, "search", "fail2", "topic.a", "sink-search"),
           (3, "ledger", "fail3", "topic.c", "sink-ledger")]


def _req(rid, body, ctype="application/json", pid="42", adapter=1, trace="0a" * 16):
    return (rid, adapter, pid, body, ctype, T0, trace)


REQUESTS = [
    _req(1, json.dumps({"fail": True, "fail2": "TRUE"})),
    _req(2, json.dumps({"fail": 1, "fail2": "yes", "filterOut": True}), trace="0b" * 16),
    _req(3, "[1]"),
    _req(4, "{}", ctype="Application/JSON; charset=utf-8", pid=" \t7\n", trace="0c" * 16),
    _req(5, "{}", ctype="text/plain"),
    _req(6, "{}", pid="  "),
    _req(7, json.dumps({"fail": False}), adapter=2, trace="0d" * 16),
    _req(7, json.dumps({"fail": False}), adapter=2, trace="0d" * 16),
    _req(8, "{}", adapter=9),
]


def _frames(spark):
    return (spark.createDataFrame(REQUESTS, schemas.PRODUCT_REQUESTS),
            spark.createDataFrame(ADAPTERS, schemas.SOURCE_ADAPTERS),
            spark.createDataFrame(TARGETS, schemas.DELIVERY_TARGETS))


def test_validation_reasons(spark):
    req, _, _ = _frames(spark)
    got = {r.request_id: (r.accepted, r.reason, r.product_id) for r in messages.validate_requests(req).collect()}
    assert got == {
        1: (True, None, "42"), 2: (True, None, "42"), 3: (False, "bad_body", "42"), 4: (True, None, "7"),
        5: (False, "bad_content_type", "42"), 6: (False, "missing_product_id", ""), 7: (True, None, "42"),
        8: (True, None, "42"),
    }


def test_fanout_and_flags(spark):
    req, ad, tg = _frames(spark)
    got = {(r.request_id, r.target_id): (r.outcome, r.reason)
           for r in messages.deliveries(req, ad, tg).collect()}
    assert got == {
        (1, 1): ("ERROR", "flag fail"), (1, 2): ("ERROR", "flag fail2"),
        (2, 1): ("END", None), (2, 2): ("END", None),
        (4, 1): ("END", None), (4, 2): ("END", None),
    }
    filtered = {(r.request_id, r.target_id): r.outcome
                for r in messages.deliveries(req, ad, tg, filter_out=True).collect()}
    assert filtered[(2, 1)] == "END" and filtered[(1, 1)] == "ERROR"


def test_generated_spans_audit_end_to_end(spark):
    req, ad, tg = _frames(spark)
    spans = messages.request_spans(req, ad, tg)
    raw = spans.select("seq", F.lit(None).cast("string").alias("record_key"), "value")
    assert span_rejects(raw).count() == 0
    recs = {r.traceID: r for r in merge_traces(audit_events(raw)).collect()}
    r1 = recs["0a" * 16]
    assert r1.status == "ERROR" and r1.productId == "42" and r1.targetSystem is None
    assert [(e.system, e.state) for e in r1.targetState] == [("shop", "ERROR"), ("search", "ERROR")]
    assert r1.startTimestamp == T0.replace(microsecond=123000)
    assert r1.updateTimestamp >= r1.startTimestamp
    r7 = recs["0d" * 16]
    assert r7.status == "START" and r7.targetState == [] and r7.updateTimestamp is None


def test_spans_of_requests_and_targets_with_large_ids(spark, tmp_path):
    big = 1 << 60
    rows = {"product_requests": ([(r[0] + big, *r[1:]) for r in REQUESTS], schemas.PRODUCT_REQUESTS),
            "source_adapters": (ADAPTERS, schemas.SOURCE_ADAPTERS),
            "delivery_targets": ([(t[0] + 2_000_000_000, *t[1:]) for t in TARGETS], schemas.DELIVERY_TARGETS),
            "span_log": ([], schemas.SPAN_LOG)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    spans = message_jobs.request_spans(spark, str(tmp_path), f"{tmp_path}/spans").orderBy("seq").collect()
    assert [s.origin for s in spans] == ["source", "target", "target"] * 3 + ["source"]
    assert len({s.seq for s in spans}) == len(spans)
    assert span_jobs.span_ingest(spark, f"{tmp_path}/spans").count() == len(spans)
    states = {r.traceID: [(e.system, e.state) for e in r.targetState] for r in message_jobs.request_audit(spark, str(tmp_path)).collect()}
    assert states == {"0a" * 16: [("shop", "ERROR"), ("search", "ERROR")], "0b" * 16: [("shop", "END"), ("search", "END")],
                      "0c" * 16: [("shop", "END"), ("search", "END")], "0d" * 16: []}
    assert message_jobs.span_union(spark, str(tmp_path)).count() == len(spans)


@pytest.mark.parametrize("top", [7, (1 << 63) - 1])
def test_union_of_spans_numbers_them_apart(spark, tmp_path, top):
    collected = [(seq, None, "{}", "spans", 0, seq, T0) for seq in (top - 5, top, top)]
    rows = {"product_requests": (REQUESTS, schemas.PRODUCT_REQUESTS), "source_adapters": (ADAPTERS, schemas.SOURCE_ADAPTERS),
            "delivery_targets": (TARGETS, schemas.DELIVERY_TARGETS), "span_log": (collected, schemas.SPAN_LOG)}
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    union = message_jobs.span_union(spark, str(tmp_path)).orderBy("seq").collect()
    assert sorted(s.seq for s in union if s.origin == "collector") == [top - 5, top, top]
    generated = [s for s in union if s.origin != "collector"]
    assert [s.origin for s in generated] == ["source", "target", "target"] * 3 + ["source"]
    assert len({s.seq for s in union}) == len(generated) + 2


def test_request_audit_follows_delivery_rules(spark):
    d = scale_dir("sf0.01")
    audit = message_jobs.request_audit(spark, d)
    deliveries = message_jobs.sink_delivery(spark, d)
    last = (deliveries.where(F.col("traceID").isNotNull())
            .groupBy("traceID").agg(F.max_by("outcome", "target_id").alias("expected")))
    mism = audit.join(last, "traceID").where(F.col("status") != F.col("expected")).count()
    assert mism == 0
    no_target = audit.join(last, "traceID", "left_anti")
    assert no_target.where(F.col("status") != "START").count() == 0


def test_failure_model_beats_majority_on_held_out(spark):
    scored = message_jobs.delivery_failure_model(spark, scale_dir("sf0.01"))
    n = scored.count()
    assert n > 100
    acc = scored.where(F.col("failed") == F.col("predicted")).count() / n
    majority = max(scored.where("failed = 1").count(), scored.where("failed = 0").count()) / n
    assert acc > majority
