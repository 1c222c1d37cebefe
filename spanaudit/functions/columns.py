"""Column expressions for span fields, audit times and message flags.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of audit timestamps in published documents: UTC, milliseconds,
# numeric zone, e.g. 2024-05-06T10:00:00.250+0000.
AUDIT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"

# Text layout of span start times written by our own span producer.
SPAN_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# ISO-8601 instant accepted as a span start time: T separator, seconds,
# optional fraction, and Z or a +hh:mm / -hh:mm offset.
SPAN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Standard Base64 alphabet, no white space, with optional padding.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trace_id_hex(b64: Column | str) -> Column:
    """Base64 trace id -> lower-case hex of all its bytes, or null if invalid.

    Invalid means: not standard Base64 (white space included), padding that is
    present but wrong, a length that cannot be Base64, or zero bytes.
    """
    s = _col(b64)
    padded_ok = F.when(F.instr(s, "=") > 0, F.length(s) % 4 == 0).otherwise(F.length(s) % 4 != 1)
    binary = F.try_to_binary(s, F.lit("base64"))
    valid = s.rlike(BASE64_PATTERN) & padded_ok & binary.isNotNull() & (F.length(binary) > 0)
    return F.when(valid, F.lower(F.hex(binary)))


def trace_id_b64(hex_id: Column | str) -> Column:
    """Lower- or upper-case hex trace id -> Base64 text of its bytes."""
    return F.base64(F.unhex(_col(hex_id)))


def parse_span_time(text: Column | str) -> Column:
    """Span start time text -> UTC timestamp truncated to milliseconds, else null."""
    s = _col(text)
    return F.when(
        s.rlike(SPAN_TIME_PATTERN),
        F.date_trunc("millisecond", F.try_to_timestamp(s)),
    )


def span_time_text(ts: Column | str) -> Column:
    """Timestamp -> span start time text with milliseconds and a Z zone."""
    return F.date_format(_col(ts), SPAN_TIME_FORMAT)


def audit_time_text(ts: Column | str) -> Column:
    """Timestamp -> audit document time text (session zone must be UTC)."""
    return F.date_format(_col(ts), AUDIT_TIME_FORMAT)


def body_flag(body_map: Column | str, key: str) -> Column:
    """True when a message body's top-level flag is JSON true or the text true in any case.

    `body_map` is the body decoded as map<string,string>; JSON true decodes to
    the text "true", so false, 1, yes, empty, null and absent are all unset.
    """
    return F.coalesce(F.lower(F.try_element_at(_col(body_map), F.lit(key))) == F.lit("true"), F.lit(False))


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value at the least `order` among rows where it is non-null."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), _col(order)))


def last_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value at the greatest `order` among rows where it is non-null."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), _col(order)))
