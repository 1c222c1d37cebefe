"""What went wrong in deliveries, what to send again, and what each target holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.functions import first_non_null, last_non_null


def with_error(events: DataFrame, error_tag: str = "error.stack") -> DataFrame:
    """events (with their span's tags) and `error`, the text of the last tag named error_tag in any case."""
    named = F.filter("tags", lambda t: F.lower(t["key"]) == error_tag.lower())
    return events.withColumn("error", F.try_element_at(named, F.lit(-1))["vStr"]).drop("tags")


def fill_errors(records: DataFrame, events: DataFrame) -> DataFrame:
    """Audit records with each trace's last error text by seq; events come from `with_error`."""
    last = events.where(F.col("error").isNotNull()).groupBy("traceID").agg(last_non_null("error", "seq").alias("last_error"))
    filled = records.join(last, "traceID", "left").withColumn("error", F.col("last_error"))
    return filled.select(*records.columns)


def failure_causes(events: DataFrame) -> DataFrame:
    """Failures and messages per target system and first line of the error text; events come from `with_error`.

    A failure without a target or an error text counts under null.
    """
    failed = events.where(F.upper("status") == "ERROR").select(F.lower("targetSystem").alias("target_system"), F.regexp_extract("error", r"^[^\r\n]*", 0).alias("cause"), "traceID")
    # Counted per trace first, so that a frequent cause is many small groups.
    by_trace = failed.groupBy("target_system", "cause", "traceID").agg(F.count(F.lit(1)).alias("failures"))
    return by_trace.groupBy("target_system", "cause").agg(F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("traces"))


def redeliveries(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Deliveries to repeat: the target last reported a failure, or nothing at all.

    What the target reported decides, not what the message's flags demand.
    """
    reports = events.where(F.col("status").isNotNull() & F.col("targetSystem").isNotNull())
    last = reports.groupBy("traceID", F.lower("targetSystem").alias("system")).agg(F.max_by("status", "seq").alias("last_status"))
    due = deliveries.where(F.col("traceID").isNotNull()).withColumn("system", F.lower("target_system"))
    cause = F.when(F.col("last_status").isNull(), "missing").when(F.upper("last_status") == "ERROR", "failed")
    return due.join(last, ["traceID", "system"], "left").withColumn("cause", cause).where("cause is not null").select(
        "request_id", "target_id", "target_system", "traceID", "cause", "product_id", F.col("body").alias("value"))


def target_product_state(events: DataFrame) -> DataFrame:
    """Per product and target: the message sent last, the one the target holds, and whether it holds an old one.

    A target holds the message whose END it reported with the latest time.
    """
    traces = events.groupBy("traceID").agg(first_non_null("productId", "seq").alias("productId"), F.min("startTimestamp").alias("sent_at"))
    ended = F.when(F.upper("status") == "END", F.col("spanTime"))
    reached = events.where(F.col("targetSystem").isNotNull()).groupBy("traceID", F.lower("targetSystem").alias("target_system")).agg(F.max(ended).alias("ended_at"))
    sent = reached.join(traces.where("productId is not null and sent_at is not null"), "traceID")
    newest, held = F.struct("sent_at", "traceID"), F.when(F.col("ended_at").isNotNull(), F.struct("ended_at", "sent_at", "traceID"))
    state = sent.groupBy("productId", "target_system").agg(F.count(F.lit(1)).alias("messages"), F.max(newest).alias("newest"), F.max(held).alias("held"))
    return state.select(
        "productId", "target_system", "messages",
        F.col("newest.traceID").alias("newest_traceID"), F.col("newest.sent_at").alias("newest_sent_at"),
        F.col("held.traceID").alias("held_traceID"), F.col("held.sent_at").alias("held_sent_at"),
        F.coalesce(F.col("held.sent_at") < F.col("newest.sent_at"), F.lit(True)).alias("stale"),
    )
