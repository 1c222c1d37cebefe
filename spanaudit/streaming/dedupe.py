"""Streaming audit that counts a span sent again by the tracer only once.

A span is identified by its (traceId, spanId) text; one without a spanId is
its own span. Every kept event is stored in the `seen` delta log. Per
micro-batch:

  * spans never seen are folded into the merge state as usual;
  * copies with a greater seq than the kept one are dropped, however late;
  * a copy with a smaller seq than the kept one (possible when files arrive
    out of order) replaces it, and only the traces concerned are recomputed
    from their stored kept events.

So the result does not depend on batch splits, file order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanaudit.operators.merge import STATE_COLUMNS, fold_events
from spanaudit.schemas import AUDIT_EVENT_COLUMNS
from spanaudit.streaming import delta_log
from spanaudit.streaming.state import previous_state

KEY = ["trace_b64", "span_key"]


def _seen_schema(events_schema: T.StructType) -> T.StructType:
    fields = [f for f in events_schema.fields if f.name in AUDIT_EVENT_COLUMNS]
    return T.StructType([T.StructField("trace_b64", T.StringType()), T.StructField("span_key", T.StringType()), *fields])


def _kept(log: DataFrame) -> DataFrame:
    cols = [c for c in log.columns if c not in KEY + ["batch_id"]]
    return log.groupBy(*KEY).agg(F.min_by(F.struct(*cols), "seq").alias("e")).select(*KEY, "e.*")


def fold_deduplicated(spark: SparkSession, events: DataFrame, batch_id: int, paths) -> DataFrame:
    """New merge-state rows for the traces touched by one micro-batch, copies removed."""
    keyed = events.withColumn(
        "span_key", F.coalesce(F.col("span_id"), F.concat(F.lit("#seq:"), F.col("seq").cast("string")))
    ).select(*KEY, *AUDIT_EVENT_COLUMNS)
    best = _kept(keyed)
    seen_before = _kept(delta_log.read_log(spark, paths.seen, _seen_schema(keyed.schema), batch_id))
    j = best.join(seen_before.select(*KEY, F.col("seq").alias("_seen_seq")), KEY, "left")
    fresh = j.where(F.col("_seen_seq").isNull()).drop("_seen_seq")
    earlier = j.where(F.col("seq") < F.col("_seen_seq")).drop("_seen_seq")
    delta_log.write_batch(fresh.unionByName(earlier), paths.seen, batch_id)

    redo = earlier.select("traceID").distinct()
    normal = fresh.join(redo, "traceID", "left_anti").select(*AUDIT_EVENT_COLUMNS)
    prev = previous_state(spark, paths, batch_id, normal.select("traceID").distinct())
    folded = fold_events(normal, prev, state_is_touched=True)

    all_kept = _kept(delta_log.read_log(spark, paths.seen, _seen_schema(keyed.schema), batch_id + 1))
    rebuilt = fold_events(all_kept.join(redo, "traceID", "left_semi").select(*AUDIT_EVENT_COLUMNS))
    return folded.join(redo, "traceID", "left_anti").select(*STATE_COLUMNS).unionByName(rebuilt.select(*STATE_COLUMNS))
