"""Reports over audit events and audit records.

Per-trace and per-(trace, system) summaries are partial aggregations, so a
hot trace is combined map-side. Arrays in the output are bounded by the
number of distinct target systems or product ids of one trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.functions import first_non_null, last_non_null
from spanaudit.operators.config import small_side
from spanaudit.operators.percentiles import exact_percentiles


def _ieq(c: Column | str, text: str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.upper(c) == F.lit(text.upper()), F.lit(False))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _millis_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000.0)


def _failed_systems(target_state: Column) -> Column:
    return F.transform(F.filter(target_state, lambda e: _ieq(e["state"], "ERROR")), lambda e: e["system"])


# -- over audit records -----------------------------------------------------

def hidden_failures(records: DataFrame) -> DataFrame:
    """Records reading END although some target failed."""
    failed = _failed_systems(F.col("targetState"))
    return records.where(_ieq("status", "END") & (F.size(failed) > 0)).select(
        "traceID", "productId", "sourceSystem", failed.alias("failed_targets"), "updateTimestamp")


def failed_messages(records: DataFrame) -> DataFrame:
    """Records with any ERROR target entry or an ERROR status."""
    failed = _failed_systems(F.col("targetState"))
    shows = _ieq("status", "ERROR")
    return records.where((F.size(failed) > 0) | shows).select(
        "traceID", "status", "productId", "sourceSystem", failed.alias("failed_targets"),
        shows.alias("status_shows_failure"), "startTimestamp")


def product_delivery_summary(records: DataFrame) -> DataFrame:
    """Per product id: messages, failed, cleanly ended, distinct target systems reached."""
    has_error = F.exists("targetState", lambda e: _ieq(e["state"], "ERROR"))
    per_product = records.groupBy("productId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_ieq("status", "ERROR") | has_error).alias("failed"),
        F.count_if(_ieq("status", "END") & ~has_error).alias("ended"),
    )
    reached = (
        records.select("productId", F.explode("targetState").alias("e"))
        .select("productId", F.lower("e.system").alias("lsys"))
        .where(F.col("lsys").isNotNull())
        .groupBy("productId").agg(F.count_distinct("lsys").alias("targets_reached"))
    )
    return per_product.join(reached, per_product["productId"].eqNullSafe(reached["productId"]), "left").select(
        per_product["productId"], "messages", "failed", "ended",
        F.coalesce("targets_reached", F.lit(0)).cast("bigint").alias("targets_reached"))


def status_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("traces"))


def target_outcomes(records: DataFrame) -> DataFrame:
    """Delivery states and error rate per (sourceSystem, lower-case target system)."""
    e = records.select("sourceSystem", F.explode("targetState").alias("e"))
    return (
        e.groupBy("sourceSystem", F.lower("e.system").alias("target_system"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(_ieq("e.state", "END")).alias("ended"),
            F.count_if(_ieq("e.state", "ERROR")).alias("failed"),
            F.count_if(~_ieq("e.state", "END") & ~_ieq("e.state", "ERROR")).alias("other"),
        )
        .withColumn("error_rate", F.col("failed") / F.col("deliveries"))
    )


def status_histogram(records: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Records per start-time bucket (aligned to the epoch) and status."""
    w = F.window("startTimestamp", interval)
    return (
        records.where(F.col("startTimestamp").isNotNull())
        .groupBy(w.alias("w"), "status").agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("bucket_start"), F.col("w.end").alias("bucket_end"), "status", "messages")
    )


def audit_search(records: DataFrame, start: str | None = None, end: str | None = None,
                 limit: int | None = None, **equals: str) -> DataFrame:
    """Records with startTimestamp in [start, end) and the given exact field values."""
    out = records
    if start is not None:
        out = out.where(F.col("startTimestamp") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        out = out.where(F.col("startTimestamp") < F.to_timestamp(F.lit(end)))
    for field, value in equals.items():
        out = out.where(F.col(field) == F.lit(value))
    if limit is not None:
        out = out.orderBy(F.col("startTimestamp").desc(), F.col("traceID").asc()).limit(limit)
    return out


def latency_values(records: DataFrame) -> DataFrame:
    both = F.col("startTimestamp").isNotNull() & F.col("updateTimestamp").isNotNull()
    return records.where(both).select(
        "sourceSystem", _millis_between(F.col("updateTimestamp"), F.col("startTimestamp")).alias("latency_ms"))


def delivery_latency(records: DataFrame) -> DataFrame:
    """Exact continuous percentiles of START-to-last-update latency per source system."""
    v = latency_values(records)
    totals = v.groupBy("sourceSystem").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    p = exact_percentiles(v, "sourceSystem", "latency_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    return totals.join(p, totals["sourceSystem"].eqNullSafe(p["sourceSystem"])).drop(p["sourceSystem"])


def delivery_latency_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Latency percentiles from a mergeable quantile sketch (rank error <= 1/accuracy)."""
    v = latency_values(records)
    return v.groupBy("sourceSystem").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("p"),
    ).select("sourceSystem", "messages", "mean_ms", "max_ms",
             F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms"), F.col("p")[2].alias("p99_ms"))


def pending_deliveries(records: DataFrame, adapters: DataFrame, targets: DataFrame) -> DataFrame:
    """Expected targets (by the record's adapter topic) that have not reported."""
    conf = (
        adapters.select(F.col("product_name").alias("productName"), F.col("source_system").alias("sourceSystem"), "topic")
        .join(targets.select("topic", "target_system"), "topic")
        .groupBy("productName", "sourceSystem", F.lower("target_system").alias("lsys"))
        .agg(F.min("target_system").alias("target_system"))
    )
    seen = F.transform(
        F.concat(F.transform("targetState", lambda e: e["system"]), F.array("targetSystem")),
        lambda s: F.lower(s))
    r = records.select("traceID", "productName", "sourceSystem", "status", "startTimestamp", seen.alias("seen"))
    joined = r.join(small_side(conf), ["productName", "sourceSystem"])
    return joined.where(~F.coalesce(F.array_contains("seen", F.col("lsys")), F.lit(False))).select(
        "traceID", "target_system", "sourceSystem", "productName", "status", "startTimestamp")


# -- over audit events ------------------------------------------------------

def _target_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("targetSystem").isNotNull()).withColumn("lsys", F.lower("targetSystem"))


def _first_seen_systems(target_events: DataFrame) -> DataFrame:
    """Per trace: distinct systems ignoring case, spelled and ordered as first seen."""
    return (
        target_events.groupBy("traceID", "lsys")
        .agg(F.min_by(F.struct(F.col("seq").alias("s"), F.col("targetSystem").alias("v")), "seq").alias("f"))
        .groupBy("traceID")
        .agg(F.transform(F.array_sort(F.collect_list("f")), lambda x: x["v"]).alias("targets"))
    )


def orphan_deliveries(events: DataFrame) -> DataFrame:
    """Traces with target reports and no START event."""
    per_trace = events.groupBy("traceID").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("targetSystem").isNotNull()).alias("_targets"),
        F.count_if(_ieq("status", "START")).alias("_starts"),
        F.min("spanTime").alias("first_seen"),
        last_non_null("status", "seq").alias("status"),
    ).where((F.col("_targets") > 0) & (F.col("_starts") == 0))
    systems = _first_seen_systems(_target_events(events).join(per_trace.select("traceID"), "traceID", "left_semi"))
    return per_trace.join(systems, "traceID", "left").select("traceID", "events", "targets", "first_seen", "status")


def in_flight_messages(events: DataFrame, as_of, wait_seconds: float = 900.0) -> DataFrame:
    """Started traces without any target report, started at least `wait_seconds` before `as_of`."""
    per_trace = events.groupBy("traceID").agg(
        F.min(F.when(_ieq("status", "START"), F.col("spanTime"))).alias("started_at"),
        F.count_if(_ieq("status", "START")).alias("_starts"),
        F.count_if(F.col("targetSystem").isNotNull()).alias("_targets"),
        first_non_null("productId", "seq").alias("productId"),
        first_non_null("sourceSystem", "seq").alias("sourceSystem"),
    )
    age = _seconds_between(F.lit(as_of).cast("timestamp"), F.col("started_at"))
    return per_trace.where((F.col("_starts") > 0) & (F.col("_targets") == 0) & (age >= wait_seconds)).select(
        "traceID", "productId", "sourceSystem", "started_at", age.alias("age_seconds"))


def target_delivery_times(events: DataFrame, sla_seconds: float = 5.0) -> DataFrame:
    """Per (trace, system): reports, first report, final state and SLA breach from START."""
    started = events.groupBy("traceID").agg(F.min("startTimestamp").alias("started_at"))
    pairs = _target_events(events).groupBy("traceID", "lsys").agg(
        F.min_by("targetSystem", "seq").alias("target_system"),
        F.count(F.lit(1)).alias("reports"),
        F.min("spanTime").alias("first_report"),
        F.max_by("status", "seq").alias("final_state"),
    )
    delay = _millis_between(F.col("first_report"), F.col("started_at"))
    return pairs.join(started, "traceID", "left").select(
        "traceID", "target_system", "reports", "first_report", "final_state", "started_at",
        delay.alias("delay_ms"), (delay > F.lit(sla_seconds * 1000.0)).alias("breached"))


def retry_recoveries(events: DataFrame) -> DataFrame:
    """Target deliveries that failed and later ended, with the recovery time."""
    t = _target_events(events)
    pairs = t.groupBy("traceID", "lsys").agg(
        F.min_by("targetSystem", "seq").alias("target_system"),
        F.count(F.lit(1)).alias("attempts"),
        F.min_by(F.struct(F.col("seq").alias("s"), F.col("spanTime").alias("t")),
                 F.when(_ieq("status", "ERROR"), F.col("seq"))).alias("err"),
    ).where(F.col("err").isNotNull())
    ends = t.where(_ieq("status", "END")).select("traceID", "lsys", "seq", "spanTime")
    rec = (
        ends.join(pairs.select("traceID", "lsys", F.col("err.s").alias("err_seq")), ["traceID", "lsys"])
        .where(F.col("seq") > F.col("err_seq"))
        .groupBy("traceID", "lsys")
        .agg(F.min_by(F.struct(F.col("seq").alias("s"), F.col("spanTime").alias("t")), "seq").alias("rec"))
    )
    return pairs.join(rec, ["traceID", "lsys"]).select(
        "traceID", "target_system",
        F.col("err.s").alias("first_error_seq"),
        F.col("rec.s").alias("recovered_seq"),
        "attempts",
        _seconds_between(F.col("rec.t"), F.col("err.t")).alias("recovery_seconds"))


def conflicting_product_ids(events: DataFrame) -> DataFrame:
    """Traces naming more than one product id, ordered by first occurrence."""
    counts = events.groupBy("traceID").agg(F.count(F.lit(1)).alias("events"))
    ids = (
        events.where(F.col("productId").isNotNull())
        .groupBy("traceID", "productId").agg(F.min("seq").alias("s"))
        .groupBy("traceID")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("s", "productId"))), lambda x: x["productId"]).alias("product_ids"))
        .where(F.size("product_ids") >= 2)
    )
    return ids.join(counts, "traceID").select("traceID", "product_ids", F.col("product_ids")[0].alias("kept"), "events")


def unknown_targets(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Target systems reported in spans but absent from the target configuration."""
    known = targets.select(F.lower("target_system").alias("lsys")).distinct()
    t = _target_events(events).join(small_side(known), "lsys", "left_anti")
    return t.groupBy(F.col("lsys").alias("target_system")).agg(
        F.array_sort(F.collect_set("targetSystem")).alias("spellings"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("traceID").alias("traces"),
    )


def hot_traces(events: DataFrame, k: int = 10) -> DataFrame:
    """The k traces with the most audit events (ties by traceID)."""
    per_trace = events.groupBy("traceID").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_distinct("productId").alias("products"),
        F.count_distinct(F.lower("targetSystem")).alias("targets"),
    )
    top = per_trace.orderBy(F.col("events").desc(), F.col("traceID").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("traceID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "traceID", "events", "first_seq",
                      "last_seq", "products", "targets")


def late_spans(events_with_arrival: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Events that arrived more than the threshold after they started."""
    late = _seconds_between(F.col("arrival_ts"), F.col("spanTime"))
    return events_with_arrival.where(F.col("spanTime").isNotNull() & (late > threshold_seconds)).select(
        "seq", "traceID", "status", "targetSystem", "spanTime", "arrival_ts", late.alias("lateness_seconds"))


def service_span_volume(decoded: DataFrame) -> DataFrame:
    """Spans and audit spans per service and UTC hour."""
    return (
        decoded.where(F.col("service_name").isNotNull() & F.col("span_time").isNotNull())
        .groupBy("service_name", F.date_trunc("hour", "span_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("spans"), F.count_if("is_audit").alias("audit_spans"))
    )


def approx_distinct_traces(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct traces per UTC day and source system."""
    return (
        events.where(F.col("sourceSystem").isNotNull() & F.col("spanTime").isNotNull())
        .groupBy(F.to_date("spanTime").alias("day"), "sourceSystem")
        .agg(F.approx_count_distinct("traceID", rsd).cast("double").alias("traces_approx"))
    )


def rank_top(counts: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the greatest `measure` (ties by `key`), ranked 1..k."""
    top = counts.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, measure)
