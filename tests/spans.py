"""Builders of span records for tests (all values are made up for the tests)."""

from __future__ import annotations

import base64
import datetime as dt
import json

BASE = dt.datetime(2022, 2, 28, 10, 0, 0)
TRACE_HEX = "00000000000000000000000000000001"


def b64(hex_id: str) -> str:
    return base64.b64encode(bytes.fromhex(hex_id)).decode()


def span_value(tags, seconds=0.0, trace_hex=TRACE_HEX, start_text=None, **extra) -> str:
    start = start_text if start_text is not None else (
        (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.") +
        f"{int(round(seconds * 1000)) % 1000:03d}Z")
    doc = {"traceId": b64(trace_hex), "spanId": extra.pop("span_id", "c3Bhbg=="), "operationName": "op",
           "startTime": start, "tags": [{"key": k, "vStr": v} for k, v in tags], "process": {"serviceName": "svc"}}
    doc.update(extra)
    return json.dumps(doc)


# The spans of the golden cases: (seconds after BASE, tags in order).
T1, T2 = "target-system1", "target-system2"
SPANS = {
    "S": (0.0, [("product-name", "product1"), ("source-system", "system1"), ("product-id", "123"), ("stage", "START")]),
    "A": (0.1, [("stage", "END"), ("target-system", T1), ("stage", "END")]),
    "Ax": (0.1, [("stage", "END"), ("target-system", T1), ("stage", "ERROR")]),
    "B": (0.25, [("stage", "END"), ("target-system", T2), ("stage", "END")]),
    "Bx": (0.25, [("stage", "END"), ("target-system", T2), ("stage", "ERROR")]),
    "R": (5.0, [("target-system", "TARGET-SYSTEM1"), ("stage", "END")]),
    "T": (6.0, [("target-system", T1)]),
    "N": (0.0, [("component", "kafka")]),
    "U": (0.0, [("STAGE", "START")]),
    "V": (0.0, [("product-id", "9"), ("STAGE", "start")]),
    "W": (0.0, [("stage", "START"), ("stage", "END")]),
}


def case_rows(order: str, trace_hex: str = TRACE_HEX, first_seq: int = 1):
    """span_log rows for spans given by name in arrival order, e.g. 'S A B'."""
    rows = []
    for i, name in enumerate(order.split()):
        seconds, tags = SPANS[name]
        rows.append((first_seq + i, None, span_value(tags, seconds, trace_hex), "tracing.spans", 0,
                     first_seq + i, BASE + dt.timedelta(seconds=seconds + 1)))
    return rows
