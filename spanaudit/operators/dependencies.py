"""Which service calls which, from the parent links between spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def service_calls(spans: DataFrame) -> DataFrame:
    """Calls between different services: parent_service, child_service, calls and traces.

    spans has seq, trace_b64, span_id, service_name and parents (trace_b64 and
    span_id of the spans referred to). Spans without one of the first four are
    left out, and so are references to unknown spans. A span sent again counts
    as first sent. Order of arrival doesn't matter.
    """
    named = spans.where("trace_b64 is not null and span_id is not null and service_name is not null")
    one = named.groupBy("trace_b64", "span_id").agg(F.min_by(F.struct("service_name", "parents"), "seq").alias("s")).select("trace_b64", "span_id", "s.*")
    links = one.select(F.col("trace_b64").alias("child_trace"), F.col("service_name").alias("child_service"), F.explode(F.array_distinct("parents")).alias("parent"))
    # Children are counted per parent before they meet it, so a much referenced parent is joined with a few rows.
    children = links.groupBy("parent.trace_b64", "parent.span_id", "child_service", "child_trace").agg(F.count(F.lit(1)).alias("calls"))
    calls = children.join(one.select("trace_b64", "span_id", F.col("service_name").alias("parent_service")), ["trace_b64", "span_id"]).where("parent_service <> child_service")
    by_trace = calls.groupBy("parent_service", "child_service", "child_trace").agg(F.sum("calls").alias("calls"))
    return by_trace.groupBy("parent_service", "child_service").agg(F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("traces"))
