"""Column expressions shared by the operators; all run inside the JVM."""

from spanaudit.functions.columns import (
    AUDIT_TIME_FORMAT,
    audit_time_text,
    body_flag,
    first_non_null,
    last_non_null,
    parse_span_time,
    span_time_text,
    trace_id_hex,
    trace_id_b64,
)

__all__ = [
    "AUDIT_TIME_FORMAT", "audit_time_text", "body_flag", "first_non_null", "last_non_null",
    "parse_span_time", "span_time_text", "trace_id_hex", "trace_id_b64",
]
