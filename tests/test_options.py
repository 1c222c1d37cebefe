"""Optional modes and parameters: strict ingestion, search limits, index replay."""

from __future__ import annotations

import datetime as dt

import pytest

from spanaudit import schemas
from spanaudit.operators import reports
from spanaudit.operators.spans import classify_spans, fail_on_reject
from tests.compare import diff
from tests.spans import BASE, case_rows


def test_strict_mode_stops_at_first_bad_record(spark):
    rows = case_rows("S A") + [(99, None, '{"traceId": "QUJD", "tags": [{"key": "stage"', "tracing.spans", 0, 99, BASE)]
    c = fail_on_reject(classify_spans(spark.createDataFrame(rows, schemas.SPAN_LOG)))
    with pytest.raises(Exception, match="rejected span record seq=99"):
        c.collect()


def test_search_range_is_half_open(spark):
    t0 = dt.datetime(2024, 5, 8)
    rec = spark.createDataFrame(
        [("a", t0), ("b", t0 + dt.timedelta(days=1)), ("c", None)],
        "traceID string, startTimestamp timestamp")
    got = {r.traceID for r in reports.audit_search(rec, "2024-05-08T00:00:00Z", "2024-05-09T00:00:00Z").collect()}
    assert got == {"a"}
