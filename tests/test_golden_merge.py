"""Golden cases of the arrival-order merge and of span quarantine."""

from __future__ import annotations

import datetime as dt

import pytest

from spanaudit import schemas
from spanaudit.operators.merge import merge_traces
from spanaudit.operators.spans import audit_events, classify_spans, span_rejects
from tests.spans import BASE, T1, T2, case_rows, span_value

END, ERR, START = "END", "ERROR", "START"


def t(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


# case: (arrival order, status, productId, targetSystem, targetState, start, update)
GOLDEN = {
    "G1": ("S A B", END, "123", None, [(T1, END), (T2, END)], 0.0, 0.25),
    "G2": ("S Ax B", END, "123", None, [(T1, ERR), (T2, END)], 0.0, 0.25),
    "G3": ("S A Bx", ERR, "123", None, [(T1, END), (T2, ERR)], 0.0, 0.25),
    "G4": ("S Ax Bx", ERR, "123", None, [(T1, ERR), (T2, ERR)], 0.0, 0.25),
    "G5": ("S B A", END, "123", None, [(T2, END), (T1, END)], 0.0, 0.25),
    "G6": ("A S B", END, "123", T1, [(T2, END)], None, 0.25),
    "G7": ("A B S", START, "123", T1, [(T2, END)], None, 0.25),
    "G8": ("S", START, "123", None, [], 0.0, None),
    "G9": ("A", END, None, T1, [], None, 0.1),
    "G10": ("S Ax R", END, "123", None, [(T1, END)], 0.0, 5.0),
    "G11": ("S A T", END, "123", None, [(T1, None)], 0.0, 0.1),
    "G12": ("S A B A", END, "123", None, [(T1, END), (T2, END)], 0.0, 0.25),
    "G14": ("V S", START, "9", None, [], 0.0, None),
    "G15": ("W", END, None, None, [], 0.0, 0.0),
    "G16": ("A A", END, None, T1, [(T1, END)], None, 0.1),
}


def _spans(spark, rows):
    return spark.createDataFrame(rows, schemas.SPAN_LOG)


@pytest.mark.parametrize("case", sorted(GOLDEN))
def test_golden_case(spark, case):
    order, status, pid, target, states, start, update = GOLDEN[case]
    rec = merge_traces(audit_events(_spans(spark, case_rows(order)), dedupe=False)).collect()
    assert len(rec) == 1
    r = rec[0]
    with_s = "S" in order.split()
    assert r.status == status
    assert r.productId == pid
    assert r.targetSystem == target
    assert [(e.system, e.state) for e in r.targetState] == states
    assert r.startTimestamp == t(start)
    assert r.updateTimestamp == t(update)
    assert r.error is None
    assert r.productName == ("product1" if with_s else None)
    assert r.sourceSystem == ("system1" if with_s else None)


def test_non_audit_spans_give_no_record(spark):
    # G13: a span without audit tags and one tagged only STAGE are both dropped.
    df = _spans(spark, case_rows("N U"))
    assert merge_traces(audit_events(df)).count() == 0
    assert span_rejects(df).count() == 0


def test_redelivered_copies_count_once(spark):
    rows = case_rows("S A B")
    copies = rows + [rows[1], rows[1]]
    got = merge_traces(audit_events(_spans(spark, copies), dedupe=False)).collect()[0]
    assert [(e.system, e.state) for e in got.targetState] == [(T1, END), (T2, END)]
    assert audit_events(_spans(spark, copies)).count() == 3


def test_result_does_not_depend_on_partitioning(spark):
    rows = []
    for i, order in enumerate(["S A B", "A S B", "S Ax R", "A B S", "S A T", "A A"]):
        rows += case_rows(order, trace_hex=f"{i + 1:032x}", first_seq=100 * i + 1)
    df = _spans(spark, rows)
    a = sorted(map(str, merge_traces(audit_events(df)).collect()))
    b = sorted(map(str, merge_traces(audit_events(df.repartition(7, "seq"))).collect()))
    c = sorted(map(str, merge_traces(audit_events(df.coalesce(1))).collect()))
    assert a == b == c


# Records that must be quarantined, and records dropped or accepted (made up for the test).
BAD = [
    ("truncated", '{"traceId":"AAAA', "bad_json"),
    ("null", None, "bad_json"),
    ("array", "[1, 2]", "bad_json"),
    ("string", '"text"', "bad_json"),
    ("no trace id", span_value([("stage", "END"), ("target-system", T1)], trace_hex="00" * 16,
                               ).replace('"traceId": "AAAAAAAAAAAAAAAAAAAAAA=="', '"traceX": 1'), "bad_trace_id"),
    ("invalid trace id", span_value([("stage", "END")]).replace("AAAAAAAAAAAAAAAAAAAAAQ==", "%%%%"), "bad_trace_id"),
    ("whitespace trace id", span_value([("stage", "END")]).replace("AAAAAAAAAAAAAAAAAAAAAQ==", "QUJ D"), "bad_trace_id"),
    ("bad padding", span_value([("stage", "END")]).replace("AAAAAAAAAAAAAAAAAAAAAQ==", "QQ="), "bad_trace_id"),
    ("empty trace id", span_value([("stage", "END")]).replace("AAAAAAAAAAAAAAAAAAAAAQ==", ""), "bad_trace_id"),
    ("stage without vStr", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z",'
                           '"tags":[{"key":"target-system","vStr":"t"},{"key":"Stage"}]}', "null_stage"),
    ("bad time", span_value([("stage", "END")], start_text="2022-02-28 10:00:00"), "bad_time"),
    ("missing time", '{"traceId":"QUJD","tags":[{"key":"stage","vStr":"END"}]}', "bad_time"),
]

DROPPED_OR_ACCEPTED = [
    ("only a mis-spelled audit key", '{"traceId":"QUJD","startTime":"x","tags":[{"key":"Stage"}]}', None),
    ("no tags field", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z"}', None),
    ("empty tags", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z","tags":[]}', None),
    ("tags not an array", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z","tags":"x"}', None),
    ("bad time, no stage", '{"traceId":"QUJD","startTime":"yesterday","tags":[{"key":"product-id","vStr":"7"}]}', "event"),
    ("numeric vStr", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z","tags":[{"key":"product-id","vStr":42}]}', "event"),
    ("tag without key", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z","tags":[{"vStr":"x"},{"key":"stage","vStr":"END"}]}', "event"),
    ("zone offset", span_value([("stage", "START")], start_text="2022-02-28T12:00:00.123456+02:00"), "event"),
    ("unpadded 3-byte id", '{"traceId":"QUJD","startTime":"2022-02-28T10:00:00Z","tags":[{"key":"stage","vStr":"END"}]}', "event"),
]


def test_rejects_with_first_reason(spark):
    rows = [(i + 1, None, v, "tracing.spans", 0, i, BASE) for i, (_, v, _) in enumerate(BAD)]
    got = {r.seq: r.reason for r in span_rejects(_spans(spark, rows)).collect()}
    assert got == {i + 1: reason for i, (_, _, reason) in enumerate(BAD)}


def test_dropped_and_accepted_records(spark):
    rows = [(i + 1, None, v, "tracing.spans", 0, i, BASE) for i, (_, v, _) in enumerate(DROPPED_OR_ACCEPTED)]
    c = {r.seq: r for r in classify_spans(_spans(spark, rows)).collect()}
    for i, (name, _, expect) in enumerate(DROPPED_OR_ACCEPTED):
        r = c[i + 1]
        assert r.reason is None, name
        assert r.is_audit == (expect == "event"), name
    ev = {r.seq: r for r in audit_events(_spans(spark, rows)).collect()}
    assert ev[5].spanTime is None and ev[5].productId == "7"
    assert ev[6].productId == "42"
    assert ev[7].status == "END"
    assert ev[8].startTimestamp == dt.datetime(2022, 2, 28, 10, 0, 0, 123000)
    assert ev[9].traceID == "414243"
