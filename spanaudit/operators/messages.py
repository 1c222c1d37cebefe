"""Business messages: intake validation, publishing, fan-out to targets.

The source adapters accept a JSON body with a product id header, stamp a
START span and publish the body to their topic; every target consuming that
topic receives the message and reports END, or ERROR when the body sets the
target's failure flag. Here each step is a DataFrame operator over the
request table, so the whole flow can be replayed, checked and turned into
the span records the audit consumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.functions import body_flag, span_time_text, trace_id_b64
from spanaudit.functions.variants import is_object, parse_objects
from spanaudit.operators.config import small_side
from spanaudit.operators.ranking import rank_by
from spanaudit.sources.tables import drop_copies

ACCEPTED_MEDIA_TYPE = "application/json"
REASON_CONTENT_TYPE = "bad_content_type"
REASON_PRODUCT_ID = "missing_product_id"
REASON_BODY = "bad_body"

# Seq numbers of generated spans: n * SEQ_STRIDE + k for the n-th message in
# request_id order, with k = 0 for the source span and k = 1, 2, ... for the
# targets in target_id order. Ids are ranked, so they may be of any size.
SEQ_STRIDE = 1 << 20


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _tag(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.alias("vStr"))


def is_json_object(text: Column) -> Column:
    return is_object(parse_objects(text), text)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request (copies removed) with `accepted` and the first failing `reason`."""
    media = F.lower(F.trim(F.split(F.col("content_type"), ";").getItem(0)))
    pid = trim_ws(F.col("product_id"))
    reason = (
        F.when(F.coalesce(media != F.lit(ACCEPTED_MEDIA_TYPE), F.lit(True)), F.lit(REASON_CONTENT_TYPE))
        .when(pid.isNull() | (pid == F.lit("")), F.lit(REASON_PRODUCT_ID))
        .when(~is_json_object(F.col("body")), F.lit(REASON_BODY))
    )
    return drop_copies(requests, "request_id").select(
        "request_id", "adapter_id", pid.alias("product_id"), "body", "trace_id", "received_at",
        reason.isNull().alias("accepted"), reason.alias("reason"),
    )


def accepted_messages(requests: DataFrame, adapters: DataFrame) -> DataFrame:
    """Accepted requests of known adapters, with the adapter's configuration."""
    ok = validate_requests(requests).where("accepted")
    conf = adapters.select("adapter_id", F.col("topic").alias("adapter_topic"), "product_name", "source_system")
    return ok.join(small_side(conf), "adapter_id")


def publish_messages(requests: DataFrame, adapters: DataFrame) -> DataFrame:
    """Records for the adapters' topics: body as value, no key, product id as header."""
    return accepted_messages(requests, adapters).select(
        "request_id",
        F.col("adapter_topic").alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("body").alias("value"),
        "product_id",
    )


def start_spans(requests: DataFrame, adapters: DataFrame) -> DataFrame:
    """The source span of each traced accepted message: tags and start time."""
    return _start_spans(accepted_messages(requests, adapters).where(F.col("trace_id").isNotNull()))


def _start_spans(messages: DataFrame) -> DataFrame:
    return messages.select(
        "request_id",
        F.lower("trace_id").alias("traceID"),
        F.array(
            _tag("product-name", F.col("product_name")),
            _tag("source-system", F.col("source_system")),
            _tag("product-id", F.col("product_id")),
            _tag("stage", F.lit("START")),
        ).alias("tags"),
        F.date_trunc("millisecond", "received_at").alias("startTime"),
    )


def deliveries(requests: DataFrame, adapters: DataFrame, targets: DataFrame, filter_out: bool = False) -> DataFrame:
    """Every accepted message delivered to every target consuming its topic.

    outcome is ERROR when the body sets the target's failure flag (JSON true
    or the text true in any case), else END. With `filter_out`, a message
    whose filterOut flag is set ends with END everywhere.
    """
    return _deliver(accepted_messages(requests, adapters), targets, filter_out)


def _deliver(messages: DataFrame, targets: DataFrame, filter_out: bool = False) -> DataFrame:
    m = messages.withColumn(
        "_flags", F.from_json("body", "map<string,string>", {"mode": "PERMISSIVE"})
    )
    t = targets.select("target_id", "target_system", "fail_flag", F.col("topic").alias("adapter_topic"))
    d = m.join(small_side(t), "adapter_topic")
    failed = F.coalesce(F.lower(F.try_element_at(F.col("_flags"), F.col("fail_flag"))) == F.lit("true"), F.lit(False))
    filtered = body_flag("_flags", "filterOut")
    outcome = F.when(failed, F.lit("ERROR")).otherwise(F.lit("END"))
    if filter_out:
        outcome = F.when(filtered, F.lit("END")).otherwise(outcome)
    return d.select(
        "request_id", "adapter_id", "target_id", "target_system",
        F.lower("trace_id").alias("traceID"),
        outcome.alias("outcome"),
        (outcome == F.lit("END")).alias("delivered"),
        F.when(outcome == F.lit("ERROR"), F.concat(F.lit("flag "), F.col("fail_flag"))).alias("reason"),
        filtered.alias("filtered"),
        "received_at", "body", "fail_flag", "source_system", "product_id",
    )


def _span_json(trace_hex: Column, start: Column, tags: Column) -> Column:
    return F.to_json(F.struct(
        trace_id_b64(trace_hex).alias("traceId"),
        span_time_text(start).alias("startTime"),
        tags.alias("tags"),
    ))


def request_spans(requests: DataFrame, adapters: DataFrame, targets: DataFrame) -> DataFrame:
    """Span records of the span topic's shape for the source and target spans."""
    traced = accepted_messages(requests, adapters).where(F.col("trace_id").isNotNull())
    numbered = rank_by(traced, "request_id").withColumn("request_id", F.col("_rank")).drop("_rank")
    src = _start_spans(numbered).select(
        (F.col("request_id") * SEQ_STRIDE).alias("seq"),
        _span_json(F.col("traceID"), F.col("startTime"), F.col("tags")).alias("value"),
        F.lit("source").alias("origin"),
    )
    places = targets.select("target_id").distinct().withColumn("place", F.row_number().over(Window.orderBy("target_id")))
    d = _deliver(numbered, targets).join(small_side(places), "target_id")
    start = F.date_trunc("millisecond", "received_at") + F.make_interval(secs=F.col("place").cast("decimal(18,6)") / 10)
    tgt = d.select(
        (F.col("request_id") * SEQ_STRIDE + F.col("place")).alias("seq"),
        _span_json(F.col("traceID"), start,
                   F.array(_tag("stage", F.lit("END")), _tag("target-system", F.col("target_system")),
                           _tag("stage", F.col("outcome")))).alias("value"),
        F.lit("target").alias("origin"),
    )
    return src.unionByName(tgt)
