"""Span decoding, the audit-span filter, tag pivot and quarantine.

One projection classifies every span record: it decodes the JSON value once,
decides whether the span is an audit span, pivots the audit tags into record
fields and names the first reason a record cannot become an audit event.
Everything is a native expression, so the whole step is one narrow stage that
runs the same on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanaudit import schemas
from spanaudit.functions import parse_span_time, trace_id_hex
from spanaudit.functions.variants import is_object, parse_objects, text_at, value_at
from spanaudit.session import configure

REASON_BAD_JSON = "bad_json"
REASON_BAD_TRACE_ID = "bad_trace_id"
REASON_NULL_STAGE = "null_stage"
REASON_BAD_TIME = "bad_time"
REJECT_REASONS = (REASON_BAD_JSON, REASON_BAD_TRACE_ID, REASON_NULL_STAGE, REASON_BAD_TIME)


def _decode(raw: DataFrame) -> DataFrame:
    """Add `_span`: the fields of the span value that the audit uses, null if the value is no JSON object.

    Fields that must be text are null when they hold anything else. A tag that
    is not an object has neither key nor value; numbers in tags become text.
    """
    tags = F.transform(
        value_at("_json", ".tags", "array<variant>"),
        lambda t: F.struct(F.try_variant_get(t, "$.key", "string").alias("key"), F.try_variant_get(t, "$.vStr", "string").alias("vStr")),
    )
    parents = F.transform(
        value_at("_json", ".references", "array<variant>"),
        lambda r: F.struct(F.try_variant_get(r, "$.traceId", "string").alias("trace_b64"), F.try_variant_get(r, "$.spanId", "string").alias("span_id")),
    )
    span = F.struct(
        F.lit(True).alias("ok"),
        text_at("_json", ".traceId").alias("trace_b64"),
        text_at("_json", ".spanId").alias("span_id"),
        text_at("_json", ".operationName").alias("operation_name"),
        text_at("_json", ".process.serviceName").alias("service_name"),
        text_at("_json", ".startTime").alias("start_time_text"),
        text_at("_json", ".duration").alias("duration_text"),
        tags.alias("tags"),
        parents.alias("parents"),
    )
    parsed = raw.withColumn("_json", parse_objects("value"))
    return parsed.select(*raw.columns, F.when(is_object("_json", "value"), span).alias("_span"))


def emit_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows of `df` meeting `condition`, projected to `columns`.

    Written as a generator over a zero-or-one element array rather than a
    filter: a filter on decoded fields would be pushed below the decoding and
    repeat the JSON parse for every field it reads.
    """
    row = F.array(F.struct(*columns))
    return df.select(F.inline(F.filter(row, lambda _: F.coalesce(condition, F.lit(False)))))


def classify_spans(raw: DataFrame) -> DataFrame:
    """Decode and classify span records.

    Input: span_log rows (at least `seq` and `value`). Output keeps the input
    columns and adds: `span` (decoded struct, null when not a JSON object),
    `is_json`, `is_audit`, `reason` (first rejection reason or null), the
    pivoted audit fields and the parsed times.

    Tags are pivoted through one map keyed by the lower-cased tag key; the
    session's map-key policy LAST_WIN makes a later tag overwrite an earlier
    one (see `session.configure`). Stage tests use array built-ins, so each
    tag list is walked by a handful of expressions only.
    """
    configure(raw.sparkSession)
    keys = list(schemas.AUDIT_TAGS)
    df = _decode(raw)
    span = F.col("_span")
    is_json = F.coalesce(span["ok"], F.lit(False))
    tags = span["tags"]
    lowered = F.filter(
        F.transform(tags, lambda t: F.struct(F.lower(t["key"]).alias("k"), t["vStr"].alias("v"))),
        lambda t: t["k"].isNotNull(),
    )
    pivot = F.map_from_entries(lowered)
    stages_expr = F.transform(F.filter(lowered, lambda t: t["k"] == F.lit("stage")), lambda t: t["v"])
    staged = df.select(*raw.columns, "_span", pivot.alias("_tags"), stages_expr.alias("_stages"),
                       F.transform(tags, lambda t: t["key"]).alias("_keys"))
    stages = F.col("_stages")
    lower_stages = F.transform(stages, lambda v: F.lower(v))
    is_audit = is_json & F.coalesce(F.arrays_overlap(F.col("_keys"), F.array(*[F.lit(k) for k in keys])), F.lit(False))
    span_time = parse_span_time(span["start_time_text"])
    trace_id = trace_id_hex(span["trace_b64"])
    n_stages = F.coalesce(F.size(stages), F.lit(0))
    has_stage = n_stages > 0
    null_stage = n_stages > F.size(F.array_compact(stages))
    starts = F.coalesce(F.array_contains(lower_stages, F.lit("start")), F.lit(False))
    updates = F.coalesce(F.size(F.array_compact(F.array_remove(lower_stages, F.lit("start")))) > 0, F.lit(False))
    reason = (
        F.when(~is_json, F.lit(REASON_BAD_JSON))
        .when(~is_audit, F.lit(None))
        .when(trace_id.isNull(), F.lit(REASON_BAD_TRACE_ID))
        .when(null_stage, F.lit(REASON_NULL_STAGE))
        .when(has_stage & span_time.isNull(), F.lit(REASON_BAD_TIME))
    )
    fields = [F.col("_tags")[key].alias(col) for key, col in schemas.AUDIT_TAGS.items()]
    return staged.select(
        *[c for c in raw.columns],
        F.when(is_json, span).alias("span"),
        is_json.alias("is_json"),
        is_audit.alias("is_audit"),
        reason.alias("reason"),
        trace_id.alias("traceID"),
        *fields,
        span_time.alias("spanTime"),
        F.when(starts, span_time).alias("startTimestamp"),
        F.when(updates, span_time).alias("updateTimestamp"),
    )


def audit_events(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Audit events: one row per audit span that is not rejected.

    Redelivered copies of a record share its `seq`; `dedupe` keeps one. The
    merge itself is insensitive to such copies, so callers that only merge
    can skip that shuffle.
    """
    c = classify_spans(raw)
    events = emit_where(c, F.col("is_audit") & F.col("reason").isNull(), [F.col(n) for n in schemas.AUDIT_EVENT_COLUMNS])
    return events.dropDuplicates(["seq"]) if dedupe else events


def span_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: records that cannot become audit events, with the first reason."""
    c = classify_spans(raw)
    return emit_where(c, F.col("reason").isNotNull(), [F.col("seq"), F.col("value"), F.col("reason")]).dropDuplicates(["seq"])


def decoded_spans(raw: DataFrame) -> DataFrame:
    """The typed span table: one row per record whose value is a JSON object."""
    c = classify_spans(raw)
    cols = [
        F.col("seq"),
        F.col("span.trace_b64").alias("trace_b64"),
        F.col("span.span_id").alias("span_id"),
        F.col("span.operation_name").alias("operation_name"),
        F.col("span.service_name").alias("service_name"),
        F.col("span.start_time_text").alias("start_time_text"),
        F.col("spanTime").alias("span_time"),
        F.col("span.duration_text").alias("duration_text"),
        F.col("span.tags").alias("tags"),
        F.col("is_audit"),
    ]
    return emit_where(c, F.col("is_json"), cols).dropDuplicates(["seq"])


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Strict mode: stop the job at the first record that would be quarantined."""
    return classified.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("rejected span record seq="), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))),
        ),
    )
