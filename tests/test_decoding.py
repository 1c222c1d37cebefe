"""Odd span and audit values, each with the result written by hand; all values are made up."""

from __future__ import annotations

import json

import pytest
from spanaudit.operators.spans import classify_spans

TRACE = "AAAAAAAAAAAAAAAAAAAAAQ=="
GOOD = {"traceId": TRACE, "startTime": "2024-05-06T10:00:00Z", "tags": [{"key": "stage", "vStr": "END"}]}

# value, (is a JSON object, is an audit span, reason, status)
SPANS = {
    "plain": (json.dumps(GOOD), (True, True, None, "END")),
    "blanks around": ("\n " + json.dumps(GOOD) + " \t", (True, True, None, "END")),
    "empty": ("", (False, False, "bad_json", None)),
    "blank": ("  ", (False, False, "bad_json", None)),
    "null": (None, (False, False, "bad_json", None)),
    "list": ("[" + json.dumps(GOOD) + "]", (False, False, "bad_json", None)),
    "text behind": (json.dumps(GOOD) + " x", (False, False, "bad_json", None)),
    "object behind": (json.dumps(GOOD) + "," + json.dumps(GOOD), (False, False, "bad_json", None)),
    "bracket behind": (json.dumps(GOOD) + "]", (False, False, "bad_json", None)),
    "numeric trace id": (json.dumps({**GOOD, "traceId": 12345678}), (True, True, "bad_trace_id", "END")),
    "process is text": (json.dumps({**GOOD, "process": "shop"}), (True, True, None, "END")),
    "odd tag": (json.dumps({**GOOD, "tags": ["x", 5, None, *GOOD["tags"]]}), (True, True, None, "END")),
    "numeric tag value": (json.dumps({**GOOD, "tags": [{"key": "stage", "vStr": 7}]}), (True, True, None, "7")),
    "repeated key": ('{"traceId": 1, ' + json.dumps(GOOD)[1:], (True, True, None, "END")),
    "tags is text": (json.dumps({**GOOD, "tags": "stage"}), (True, False, None, None)),
}


@pytest.mark.parametrize("name", SPANS)
def test_span_values(spark, name):
    value, expected = SPANS[name]
    row = classify_spans(spark.createDataFrame([(1, value)], "seq long, value string")).first()
    assert (row.is_json, row.is_audit, row.reason, row.status) == expected
