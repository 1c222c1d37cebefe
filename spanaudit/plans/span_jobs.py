"""Jobs over the span topic (span_log).

Each function takes (spark, data_dir) and returns a DataFrame. They read the
span table written once by the ingestion job (see `plans.ingest`), so the
JSON of the topic is parsed once per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanaudit.operators import consumption, dependencies, merge, recovery, reports, timelines
from spanaudit.operators.publish import audit_documents
from spanaudit.operators.config import small_side
from spanaudit.operators.history import audit_history as history_of
from spanaudit.plans import ingest
from spanaudit.session import new_work_dir, use_utc
from spanaudit.sources import read_table

AUDIT_SEARCH_DEFAULTS = {"start": "2024-05-08T00:00:00Z", "end": "2024-05-09T00:00:00Z", "status": "ERROR"}


def span_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit event table: one row per audit span, tags pivoted into record fields."""
    return ingest.events(spark, data_dir)


def span_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined span records with the first reason that applies."""
    return ingest.rejects(spark, data_dir)


def span_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed span table: every span record decoded once."""
    return ingest.decoded(spark, data_dir)


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per ingestion stage, observed while the span table was written."""
    m = dict(ingest.span_table(spark, data_dir).metrics)
    m["traces"] = trace_audit(spark, data_dir).count()
    rows = [(k, int(v)) for k, v in m.items()]
    return spark.createDataFrame(rows, "metric string, value bigint")


def trace_audit(spark: SparkSession, data_dir: str, error_tag: str | None = None) -> DataFrame:
    """One audit record per trace, merged in arrival order.

    With an error_tag, `error` holds the trace's last text under that tag;
    else it is null.

    The merge runs once per application over the audit event table and
    writes the current audit table; this and every report over records read
    that table.
    """
    records = spark.read.parquet(ingest.audit_table(spark, data_dir))
    if error_tag is None:
        return records
    return recovery.fill_errors(records, recovery.with_error(ingest.events_with_tags(spark, data_dir), error_tag))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of each trace as it stood after each of its events."""
    return history_of(ingest.events(spark, data_dir))


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records with each trace's events ordered by span time."""
    return merge.merge_traces_by_event_time(ingest.events(spark, data_dir))


def audit_publish(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Audit records as JSON documents keyed by trace id, appended to a topic folder (default: a new one) and read from it."""
    topic = topic or new_work_dir(spark, "audit-topic")
    write_audit_topic(audit_documents(trace_audit(spark, data_dir)), topic)
    return spark.read.parquet(topic)


def write_audit_topic(documents: DataFrame, path: str) -> None:
    """Append documents to an audit topic folder (key, value as text)."""
    documents.write.mode("append").parquet(path)


def hidden_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hidden_failures(trace_audit(spark, data_dir))


def product_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_delivery_summary(trace_audit(spark, data_dir))


def orphan_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_deliveries(ingest.events(spark, data_dir))


def in_flight_messages(spark: SparkSession, data_dir: str, wait_seconds: float = 900.0) -> DataFrame:
    use_utc(spark)
    as_of = read_table(spark, data_dir, "span_log").agg(F.max("arrival_ts")).first()[0]
    return reports.in_flight_messages(ingest.events(spark, data_dir), as_of, wait_seconds)


def retry_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retry_recoveries(ingest.events(spark, data_dir))


def target_delivery_times(spark: SparkSession, data_dir: str, sla_seconds: float = 5.0) -> DataFrame:
    return reports.target_delivery_times(ingest.events(spark, data_dir), sla_seconds)


def conflicting_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conflicting_product_ids(ingest.events(spark, data_dir))


def unknown_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_targets(ingest.events(spark, data_dir), read_table(spark, data_dir, "delivery_targets"))


def service_span_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_span_volume(ingest.decoded(spark, data_dir))


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service calls which, with the number of calls and traces."""
    return dependencies.service_calls(ingest.linked_spans(spark, data_dir))


def target_outages(spark: SparkSession, data_dir: str, min_traces: int = 2) -> DataFrame:
    """Periods in which a target failed every delivery it reported."""
    return timelines.target_outages(ingest.events(spark, data_dir), min_traces)


def trace_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest silence within each trace."""
    return timelines.trace_gaps(ingest.events(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str, error_tag: str = "error.stack") -> DataFrame:
    """Why deliveries fail: failures per target and first line of the error text."""
    return recovery.failure_causes(recovery.with_error(ingest.events_with_tags(spark, data_dir), error_tag))


def target_product_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each target system holds of each product, and whether that is outdated."""
    return recovery.target_product_state(ingest.events(spark, data_dir))


def late_span_report(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    return reports.late_spans(ingest.events_with_arrival(spark, data_dir), threshold_seconds)


def hot_trace_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.hot_traces(ingest.events(spark, data_dir), k)


def approx_distinct_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_traces(ingest.events(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Product ids with the most traced messages.

    Per-product counts are a partial aggregation (a hot product collapses
    map-side) and the top k a bounded per-partition selection, so the exact
    counts cost no more than a sketch here and are reported as the estimate.
    """
    recs = trace_audit(spark, data_dir).where(F.col("productId").isNotNull())
    counts = recs.groupBy("productId").agg(F.count(F.lit(1)).cast("double").alias("messages_approx"))
    return reports.rank_top(counts, "messages_approx", "productId", k)


def resent_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans sent more than once under different seq numbers."""
    path = ingest.span_table(spark, data_dir).path
    spans = spark.read.parquet(path).where(
        F.col("is_json") & F.col("trace_b64").isNotNull() & F.col("span_id").isNotNull())
    return (
        spans.groupBy("trace_b64", "span_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            ((F.min("value_hash") == F.max("value_hash")) & (F.min("value_hash2") == F.max("value_hash2"))).alias("same_value"),
        )
        .where(F.col("copies") >= 2)
    )


def stream_resume(spark: SparkSession, data_dir: str, group_id: str = "audit-ingester", folder: str | None = None) -> DataFrame:
    """Span records a consumer group still has to read after a restart from its commits.

    They are written to folder and the group's new offsets after them, so the
    next call with the same folder goes on where this one ended.
    """
    use_utc(spark)
    spans = read_table(spark, data_dir, "span_log").select("seq", "kafka_partition", "kafka_offset", "value", "arrival_ts")
    return consumption.consume(spans, read_table(spark, data_dir, "consumer_offsets"), group_id, folder or new_work_dir(spark, "consumed"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: resume offset, end offset and records still to read."""
    use_utc(spark)
    commits = read_table(spark, data_dir, "consumer_offsets")
    latest = commits.groupBy("group_id", "kafka_partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), F.struct("committed_at", "commit_id")).alias("c"))
    latest = latest.select("group_id", "kafka_partition", F.col("c.committed_offset").alias("resume_offset"),
                           F.col("c.committed_at").alias("last_commit_at"))
    spans = read_table(spark, data_dir, "span_log").select("seq", "kafka_partition", "kafka_offset").dropDuplicates(["seq"])
    ends = spans.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end_offset"))
    # Records at or past the resume offset, per (group, partition). The
    # latest commits (one row per group and partition) are broadcast after a
    # size check, so the span side is never shuffled on its few partitions.
    behind = (
        spans.join(small_side(latest.select("group_id", "kafka_partition", "resume_offset")), "kafka_partition")
        .where(F.col("kafka_offset") >= F.col("resume_offset"))
        .groupBy("group_id", "kafka_partition").agg(F.count(F.lit(1)).alias("lag"))
    )
    return (
        latest.join(ends, "kafka_partition", "left")
        .join(behind, ["group_id", "kafka_partition"], "left")
        .select("group_id", "kafka_partition", "resume_offset", "last_commit_at", "end_offset",
                F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"))
    )
