"""Declared schemas of the input tables, decoded spans and audit records.

Inputs are never inferred: every reader and stream passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- input tables -----------------------------------------------------------

SPAN_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

PRODUCT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("adapter_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("trace_id", T.StringType()),
])

AUDIT_CHANGELOG = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

SOURCE_ADAPTERS = T.StructType([
    T.StructField("adapter_id", T.IntegerType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("topic", T.StringType()),
])

DELIVERY_TARGETS = T.StructType([
    T.StructField("target_id", T.IntegerType()),
    T.StructField("target_system", T.StringType()),
    T.StructField("fail_flag", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("service_name", T.StringType()),
])

TABLES = {
    "span_log": SPAN_LOG,
    "product_requests": PRODUCT_REQUESTS,
    "audit_changelog": AUDIT_CHANGELOG,
    "consumer_offsets": CONSUMER_OFFSETS,
    "source_adapters": SOURCE_ADAPTERS,
    "delivery_targets": DELIVERY_TARGETS,
}

# -- spans ------------------------------------------------------------------

TAG = T.StructType([T.StructField("key", T.StringType()), T.StructField("vStr", T.StringType())])
TAGS = T.ArrayType(TAG)

# -- audit records ----------------------------------------------------------

TARGET_STATE = T.StructType([T.StructField("system", T.StringType()), T.StructField("state", T.StringType())])
TARGET_STATES = T.ArrayType(TARGET_STATE)

AUDIT_RECORD = T.StructType([
    T.StructField("traceID", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("sourceSystem", T.StringType()),
    T.StructField("targetSystem", T.StringType()),
    T.StructField("targetState", TARGET_STATES),
    T.StructField("productId", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("startTimestamp", T.TimestampType()),
    T.StructField("updateTimestamp", T.TimestampType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT_RECORD.fields]
# Current records as stored for searches, partitioned by the date they started.
AUDIT_SNAPSHOT = T.StructType([*AUDIT_RECORD.fields, T.StructField("start_date", T.DateType())])

# Audit document as published: the same fields, timestamps as text.
AUDIT_DOCUMENT = T.StructType([
    T.StructField("traceID", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("sourceSystem", T.StringType()),
    T.StructField("targetSystem", T.StringType()),
    T.StructField("targetState", TARGET_STATES),
    T.StructField("productId", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("startTimestamp", T.StringType()),
    T.StructField("updateTimestamp", T.StringType()),
])

# Audit event: one audit span with its tags pivoted into record fields.
AUDIT_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("traceID", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("sourceSystem", T.StringType()),
    T.StructField("targetSystem", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("spanTime", T.TimestampType()),
    T.StructField("startTimestamp", T.TimestampType()),
    T.StructField("updateTimestamp", T.TimestampType()),
])
AUDIT_EVENT_COLUMNS = [f.name for f in AUDIT_EVENT.fields]

# Tag keys that make a span an audit span (matched exactly) and the record
# field each one fills (matched ignoring case).
AUDIT_TAGS = {
    "product-name": "productName",
    "source-system": "sourceSystem",
    "product-id": "productId",
    "stage": "status",
    "target-system": "targetSystem",
}
