"""Span ingestion: decode the span topic once and write the span table.

One pass reads span_log, keeps one row per `seq` (redelivered copies share
it), decodes and classifies every record and writes a single table
partitioned by `kind`:

    kind=event   audit events (the audit event table)
    kind=reject  quarantined records with their reason and original value
    kind=other   decoded spans that are not audit spans

The decoded span fields are kept for every JSON record, so this table is
also the typed span table later jobs read instead of parsing JSON again.
Counts per stage are observed while the write runs (no second pass).

Within one Spark application the table is written once per source table and
reused by every job that needs it.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spanaudit import schemas
from spanaudit.operators.merge import merge_traces
from spanaudit.operators.spans import classify_spans, fail_on_reject
from spanaudit.session import new_work_dir, use_utc
from spanaudit.sources.tables import drop_copies, input_stamp, read_table, table_path

KIND_EVENT, KIND_REJECT, KIND_OTHER = "event", "reject", "other"

METRICS = ["records", "distinct_records", "bad_json", "bad_trace_id", "null_stage", "bad_time",
           "non_audit", "audit_events"]


@dataclass
class IngestResult:
    path: str
    metrics: dict = field(default_factory=dict)


def ingest_frame(raw: DataFrame, fail_fast: bool = False) -> tuple[DataFrame, Observation, Observation]:
    """The span table rows of `raw` plus the observations that count them."""
    all_rows = Observation("span_records")
    # Copies of a record share its seq. Removing them first is the pass's
    # only shuffle, and it also spreads the JSON decoding over all shuffle
    # partitions however the input files are split.
    raw = drop_copies(raw.observe(all_rows, F.count(F.lit(1)).alias("records")), "seq")
    c = classify_spans(raw)
    if fail_fast:
        c = fail_on_reject(c)
    kind = (F.when(F.col("reason").isNotNull(), F.lit(KIND_REJECT))
            .when(F.col("is_audit"), F.lit(KIND_EVENT)).otherwise(F.lit(KIND_OTHER)))
    rows = c.select(
        "seq",
        kind.alias("kind"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "arrival_ts", "kafka_partition", "kafka_offset",
        F.col("span.trace_b64").alias("trace_b64"),
        F.col("span.span_id").alias("span_id"),
        F.col("span.operation_name").alias("operation_name"),
        F.col("span.service_name").alias("service_name"),
        F.col("span.start_time_text").alias("start_time_text"),
        F.col("span.duration_text").alias("duration_text"),
        F.col("span.tags").alias("tags"),
        F.col("span.parents").alias("parents"),
        "is_json", "is_audit",
        F.xxhash64("value").alias("value_hash"),
        F.hash("value").alias("value_hash2"),
        *[F.col(n) for n in schemas.AUDIT_EVENT_COLUMNS if n != "seq"],
    )
    stages = Observation("span_stages")
    rows = rows.observe(
        stages,
        F.count(F.lit(1)).alias("distinct_records"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in ("bad_json", "bad_trace_id", "null_stage", "bad_time")],
        F.count_if(F.col("kind") == F.lit(KIND_OTHER)).alias("non_audit"),
        F.count_if(F.col("kind") == F.lit(KIND_EVENT)).alias("audit_events"),
    )
    return rows, all_rows, stages


def write_span_table(raw: DataFrame, out_dir: str, fail_fast: bool = False) -> IngestResult:
    """Run the ingestion pass over `raw` and write the span table to `out_dir`."""
    rows, all_rows, stages = ingest_frame(raw, fail_fast)
    rows.write.mode("overwrite").partitionBy("kind").parquet(out_dir)
    metrics = {**all_rows.get, **stages.get}
    return IngestResult(out_dir, {k: int(metrics.get(k) or 0) for k in METRICS})


_lock = threading.Lock()
_ingested: dict[tuple, IngestResult] = {}


def _source_key(spark: SparkSession, data_dir: str) -> tuple:
    path = table_path(data_dir, "span_log")
    return spark.sparkContext.applicationId, path, input_stamp(spark, path)


def span_table(spark: SparkSession, data_dir: str) -> IngestResult:
    """The ingested span table of `data_dir`, written on first use in this application."""
    use_utc(spark)
    key = _source_key(spark, data_dir)
    with _lock:
        done = _ingested.get(key)
        if done is None or not _exists(spark, done.path):
            done = write_span_table(read_table(spark, data_dir, "span_log"), new_work_dir(spark, "spans"))
            _ingested[key] = done
        return done


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    path = span_table(spark, data_dir).path
    return spark.read.parquet(path).where(F.col("kind") == F.lit(kind))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit event table: one row per audit span not rejected."""
    return read_kind(spark, data_dir, KIND_EVENT).select(*schemas.AUDIT_EVENT_COLUMNS)


def events_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_kind(spark, data_dir, KIND_EVENT).select(*schemas.AUDIT_EVENT_COLUMNS, "arrival_ts")


def events_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_kind(spark, data_dir, KIND_EVENT).select(*schemas.AUDIT_EVENT_COLUMNS, "tags")


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_kind(spark, data_dir, KIND_REJECT).select("seq", "value", "reason")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed span table: every record whose value is a JSON object."""
    path = span_table(spark, data_dir).path
    return spark.read.parquet(path).where(F.col("is_json")).select(
        "seq", "trace_b64", "span_id", "operation_name", "service_name", "start_time_text",
        F.col("spanTime").alias("span_time"), "duration_text", "tags", "is_audit")


def linked_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded span with the spans it refers to as its parents."""
    path = span_table(spark, data_dir).path
    return spark.read.parquet(path).where(F.col("is_json")).select("seq", "trace_b64", "span_id", "service_name", "parents")


_audits: dict[tuple, str] = {}


def audit_table(spark: SparkSession, data_dir: str) -> str:
    """Path of the current audit table of `data_dir`, merged and written on first use."""
    key = _source_key(spark, data_dir)
    with _lock:
        path = _audits.get(key)
        if path is not None and _exists(spark, path):
            return path
    path = new_work_dir(spark, "audit")
    merge_traces(events(spark, data_dir)).write.mode("overwrite").parquet(path)
    with _lock:
        _audits[key] = path
    return path
