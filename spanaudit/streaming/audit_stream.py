"""The streaming audit: keep every trace's audit record current as spans arrive.

`start_audit_stream` reads the span topic as a stream and, in `foreachBatch`,
folds each micro-batch into the merge state of `operators.merge`:

  spans/       the batch's decoded span rows (columns later steps need)
  state/       merge-state rows of the traces a batch touched (delta log);
               a trace's current state is its row from the greatest batch
  changelog/   the full audit record of every touched trace, per batch
  audit_topic/ the same records as (key, value) JSON documents
  rejects/     quarantined span records with their reason
  status/      +1 / -1 changes of the per-status trace counts
  alerts/      first ERROR event per trace, when a batch finds an earlier one

No span is dropped for lateness and no trace expires. Every output of batch
n is written to its own `batch_id=n` folder with overwrite, and batch n reads
only outputs of batches before n, so re-running a batch after a failure
gives the same files; Spark's checkpoint stores the progress. The merge is
insensitive to copies of a record, so a redelivered seq counts once.

Only the rows of touched traces are written per batch; every few batches
the state is compacted into a snapshot that later batches read instead of
all earlier batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spanaudit.operators.merge import fold_events, state_to_records
from spanaudit.operators.publish import audit_documents
from spanaudit.operators.spans import classify_spans
from spanaudit.schemas import AUDIT_EVENT_COLUMNS
from spanaudit.sources import read_stream
from spanaudit.sources.tables import drop_copies
from spanaudit.streaming import delta_log
from spanaudit.streaming.dedupe import fold_deduplicated
from spanaudit.streaming.state import AuditStreamPaths, compact_state, previous_state


# Batches between state snapshots.
COMPACT_EVERY = 20


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: AuditStreamPaths,
                  dedupe_spans: bool = False, compact_every: int = COMPACT_EVERY) -> None:
    """Fold one micro-batch of span records into the stored audit state."""
    # Copies of a record within the batch are removed first; that shuffle also
    # spreads the decoding over all partitions. The batch's decoded rows are
    # written once (only the columns later steps need) and read back, so the
    # JSON is parsed once and later steps start from a stored table.
    c = classify_spans(drop_copies(batch, "seq"))
    narrow = c.select(
        "seq", "reason", "is_audit", *AUDIT_EVENT_COLUMNS[1:],
        F.col("span.trace_b64").alias("trace_b64"), F.col("span.span_id").alias("span_id"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    delta_log.write_batch(narrow, paths.spans, batch_id)
    classified = spark.read.parquet(delta_log.batch_path(paths.spans, batch_id))
    rejects = classified.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    delta_log.write_batch(rejects, paths.rejects, batch_id)

    events = classified.where(F.col("is_audit") & F.col("reason").isNull()).select(
        *AUDIT_EVENT_COLUMNS, "trace_b64", "span_id")
    if dedupe_spans:
        new_state = fold_deduplicated(spark, events, batch_id, paths)
    else:
        touched = events.select("traceID").distinct()
        prev = previous_state(spark, paths, batch_id, touched)
        new_state = fold_events(events.select(*AUDIT_EVENT_COLUMNS), prev, state_is_touched=True)
    delta_log.write_batch(new_state, paths.state, batch_id)

    errors = (
        events.where(F.upper("status") == F.lit("ERROR"))
        .groupBy("traceID")
        .agg(F.min_by(F.struct(F.col("seq").alias("first_error_seq"), F.col("spanTime").alias("first_error_time"),
                               F.col("targetSystem").alias("target_system"), "productId"), "seq").alias("a"))
        .select("traceID", "a.*")
    )
    earlier = all_alerts(spark, paths, before=batch_id).select("traceID", F.col("first_error_seq").alias("_prev"))
    new_alerts = (errors.join(earlier, "traceID", "left")
                  .where(F.col("_prev").isNull() | (F.col("first_error_seq") < F.col("_prev"))).drop("_prev"))
    delta_log.write_batch(new_alerts, paths.alerts, batch_id)

    state = spark.read.parquet(delta_log.batch_path(paths.state, batch_id))
    records = state_to_records(state)
    delta_log.write_batch(records, paths.changelog, batch_id)
    delta_log.write_batch(audit_documents(records), paths.audit_topic, batch_id)

    prev = previous_state(spark, paths, batch_id, state.select("traceID"))
    minus = state_to_records(prev).select("status", F.lit(-1).alias("delta"))
    plus = records.select("status", F.lit(1).alias("delta"))
    status = plus.unionByName(minus).groupBy("status").agg(F.sum("delta").cast("bigint").alias("delta"))
    delta_log.write_batch(status, paths.status, batch_id)

    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_state(spark, paths, batch_id)


ALERT_SCHEMA = T.StructType([
    T.StructField("traceID", T.StringType()), T.StructField("first_error_seq", T.LongType()),
    T.StructField("first_error_time", T.TimestampType()), T.StructField("target_system", T.StringType()),
    T.StructField("productId", T.StringType()),
])


def all_alerts(spark: SparkSession, paths: AuditStreamPaths, before: int | None = None) -> DataFrame:
    """One alert per trace: its earliest ERROR event among alerts written so far."""
    log = delta_log.read_log(spark, paths.alerts, ALERT_SCHEMA, before)
    cols = [c for c in ALERT_SCHEMA.fieldNames() if c != "traceID"]
    return (log.groupBy("traceID").agg(F.min_by(F.struct(*cols), "first_error_seq").alias("a"))
            .select("traceID", "a.*"))


def failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return all_alerts(spark, AuditStreamPaths(root))


def start_audit_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, dedupe_spans: bool = False,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the streaming audit over span-topic files at `source`, storing everything under `root`.

    Every `compact_every` batches the state is written as one snapshot, and
    later batches read the snapshot instead of all earlier batch folders.
    """
    paths = AuditStreamPaths(root)
    stream = read_stream(spark, source, "span_log", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, paths, dedupe_spans, compact_every)
    ).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_state(spark: SparkSession, root: str) -> DataFrame:
    paths = AuditStreamPaths(root)
    return previous_state(spark, paths, 1 << 62)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The current audit table: one record per trace."""
    return state_to_records(current_state(spark, root))


def changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted version: one row per (batch_id, traceID)."""
    paths = AuditStreamPaths(root)
    df = spark.read.option("basePath", paths.changelog).parquet(paths.changelog)
    return df.select(F.col("batch_id").cast("bigint").alias("batch_id"), *[c for c in df.columns if c != "batch_id"])


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Traces per current status, summed from the per-batch changes."""
    paths = AuditStreamPaths(root)
    df = spark.read.option("basePath", paths.status).parquet(paths.status)
    return (df.groupBy("status").agg(F.sum("delta").cast("bigint").alias("traces"))
            .where(F.col("traces") != 0))


def rejects(spark: SparkSession, root: str) -> DataFrame:
    paths = AuditStreamPaths(root)
    return spark.read.option("basePath", paths.rejects).parquet(paths.rejects).drop("batch_id").dropDuplicates(["seq"])
