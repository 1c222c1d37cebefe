"""Jobs over business messages (product_requests) and their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanaudit.operators import failure_model, merge, messages, recovery
from spanaudit.operators.spans import audit_events
from spanaudit.plans import ingest, span_jobs
from spanaudit.session import new_work_dir, use_utc
from spanaudit.sources import read_table
from spanaudit.sources.tables import table_path, write_split

LARGEST_SEQ = (1 << 63) - 1


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return (read_table(spark, data_dir, "product_requests"), read_table(spark, data_dir, "source_adapters"),
            read_table(spark, data_dir, "delivery_targets"))


def message_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every request with the first failing reason, from the tables accepted=true and accepted=false written to folder."""
    requests, _, _ = _inputs(spark, data_dir)
    return write_split(messages.validate_requests(requests), folder or new_work_dir(spark, "requests"), "accepted")


def message_publish(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Accepted messages appended to a folder per topic, and read from there."""
    requests, adapters, _ = _inputs(spark, data_dir)
    return write_split(messages.publish_messages(requests, adapters), folder or new_work_dir(spark, "topics"), "topic")


def source_start_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, adapters, _ = _inputs(spark, data_dir)
    return messages.start_spans(requests, adapters)


def sink_delivery(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every delivery, from the tables delivered=true and delivered=false (with reasons) written to folder."""
    requests, adapters, targets = _inputs(spark, data_dir)
    outcomes = messages.deliveries(requests, adapters, targets).select(
        "request_id", "target_id", "target_system", "traceID", "outcome", "delivered", "reason")
    return write_split(outcomes, folder or new_work_dir(spark, "deliveries"), "delivered")


def redelivery_list(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Messages to send again, from the tables per target_id written to folder."""
    requests, adapters, targets = _inputs(spark, data_dir)
    due = recovery.redeliveries(messages.deliveries(requests, adapters, targets), ingest.events(spark, data_dir))
    return write_split(due, folder or new_work_dir(spark, "redeliveries"), "target_id")


def message_filter_out(spark: SparkSession, data_dir: str, enabled: bool = False) -> DataFrame:
    requests, adapters, targets = _inputs(spark, data_dir)
    return messages.deliveries(requests, adapters, targets, filter_out=enabled).select(
        "request_id", "target_id", "filtered", "outcome")


def request_spans(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Source and target spans, from the table span_log written to folder, where span_ingest reads them too."""
    requests, adapters, targets = _inputs(spark, data_dir)
    spans = messages.request_spans(requests, adapters, targets)
    path = table_path(folder or new_work_dir(spark, "request-spans"), "span_log")
    spans.write.parquet(path)
    return spark.read.schema(spans.schema).parquet(path)


def request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: requests -> source and target spans -> audit records."""
    events = audit_events(request_spans(spark, data_dir), dedupe=False)
    path = new_work_dir(spark, "request-events")
    events.write.parquet(path)
    return merge.merge_traces(spark.read.schema(events.schema).parquet(path))


def delivery_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's expected outcome with the traced audit record."""
    return _rule_check(spark, data_dir).select("request_id", "target_id", "traceID", "expected", "observed", "finding")


def delivery_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source adapter and target: expected deliveries against what the tracing reported.

    expected counts deliveries by topic; ended and failed count traced END and
    ERROR states; missing counts deliveries the audit records do not show;
    mismatched counts traced outcomes that differ from the flag rule.
    """
    return _rule_check(spark, data_dir).groupBy("adapter_id", "target_id", "target_system").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count_if(F.col("observed") == F.lit("END")).alias("ended"),
        F.count_if(F.col("observed") == F.lit("ERROR")).alias("failed"),
        F.count_if(F.col("finding") == F.lit("missing")).alias("missing"),
        F.count_if(F.col("finding") == F.lit("mismatch")).alias("mismatched"),
    )


def _rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, adapters, targets = _inputs(spark, data_dir)
    d = messages.deliveries(requests, adapters, targets)
    states = (
        span_jobs.trace_audit(spark, data_dir)
        .select("traceID", F.inline("targetState"))
        .select("traceID", F.lower("system").alias("lsys"), F.upper("state").alias("observed"))
        .groupBy("traceID", "lsys").agg(F.first("observed").alias("observed"))
    )
    j = d.withColumn("lsys", F.lower("target_system")).join(states, ["traceID", "lsys"], "left")
    finding = (F.when(F.col("observed").isNull(), F.lit("missing"))
               .when(F.col("observed") == F.col("outcome"), F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select("request_id", "adapter_id", "target_id", "target_system", "traceID",
                    F.col("outcome").alias("expected"), "observed", finding.alias("finding"))


def request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests without an audit record and records without a request."""
    requests, _, _ = _inputs(spark, data_dir)
    req = (
        messages.validate_requests(requests).where(F.col("accepted") & F.col("trace_id").isNotNull())
        .groupBy(F.lower("trace_id").alias("traceID")).agg(F.min("request_id").alias("request_id"))
        .withColumn("_req", F.lit(True))
    )
    rec = span_jobs.trace_audit(spark, data_dir).select("traceID", "status", "productId", F.lit(True).alias("_rec"))
    j = req.join(rec, "traceID", "full_outer")
    no_audit = F.col("_req") & F.col("_rec").isNull()
    no_request = F.col("_rec") & F.col("_req").isNull() & F.col("productId").isNotNull()
    return j.where(F.coalesce(no_audit, F.lit(False)) | F.coalesce(no_request, F.lit(False))).select(
        "traceID",
        F.when(F.col("_rec").isNull(), F.lit("no_audit")).otherwise(F.lit("no_request")).alias("finding"),
        F.when(F.col("_rec").isNull(), F.col("request_id")).alias("request_id"),
        F.when(F.col("_rec").isNotNull(), F.col("status")).alias("status"),
    )


def message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake per source adapter: requests, accepted, rejected and distinct products."""
    requests, _, _ = _inputs(spark, data_dir)
    v = messages.validate_requests(requests)
    return v.groupBy(F.to_date("received_at").alias("day"), "adapter_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_distinct(F.when(F.col("accepted"), F.col("product_id"))).alias("products"),
    )


def delivery_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out deliveries scored by a failure model trained on traced outcomes."""
    requests, adapters, targets = _inputs(spark, data_dir)
    flag_names = sorted(r.fail_flag for r in targets.select("fail_flag").distinct().collect())
    rows = failure_model.training_rows(messages.deliveries(requests, adapters, targets),
                                       span_jobs.trace_audit(spark, data_dir), flag_names)
    # Indexing, training and scoring each read the rows, which are joined once for all.
    path = new_work_dir(spark, "failure-rows")
    rows.write.parquet(path)
    return failure_model.fit_and_score(spark.read.schema(rows.schema).parquet(path), new_work_dir(spark, "failure-model"))


def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published messages as a target consumes them: body decoded to a map of top-level keys."""
    requests, adapters, _ = _inputs(spark, data_dir)
    return messages.publish_messages(requests, adapters).select(
        "request_id", "topic", "product_id", F.from_json("value", "map<string,string>").alias("body"))


def target_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published message paired with every target consuming its topic (before classification)."""
    requests, adapters, targets = _inputs(spark, data_dir)
    return messages.deliveries(requests, adapters, targets).select(
        "request_id", "target_id", "target_system", "traceID", "fail_flag")


def span_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of all reporting services in one topic: tracer-collected spans plus the spans of the message flow.

    Rows keep their duplicates; `origin` says which stream a row came from and
    the generated spans are numbered after the collected ones so seq stays unique.
    Where the numbers left after those don't suffice, they are numbered before them.
    """
    collected = read_table(spark, data_dir, "span_log").select("seq", "value", F.lit("collector").alias("origin"))
    generated = request_spans(spark, data_dir)
    least, top = collected.agg(F.min("seq"), F.max("seq")).first()
    last = generated.agg(F.max("seq")).first()[0] or 0
    shift = (top or 0) + 1
    if shift + last > LARGEST_SEQ:
        shift = least - last - 1
    return collected.unionByName(generated.withColumn("seq", F.col("seq") + F.lit(shift)))
