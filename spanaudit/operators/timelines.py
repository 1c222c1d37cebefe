"""Reports on the order of events in time, per target or trace.

A few targets, or one trace, may hold most events, so no task gets a whole
one. Events are dealt out by ranges of key and time; each piece is summarised
on its own and the few summaries of a key are joined at the borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.session import new_work_dir


def in_pieces(df: DataFrame, *order: str) -> DataFrame:
    """df dealt out by ranges of `order`, with the number of each row's range as `piece`.

    The rows are stored first: range borders are sampled anew by every
    evaluation, and all readers must see the same pieces.
    """
    spark = df.sparkSession
    pieces = df.repartitionByRange(*order).withColumn("piece", F.spark_partition_id())
    path = new_work_dir(spark, "pieces")
    pieces.write.parquet(path)
    return spark.read.schema(pieces.schema).parquet(path)


def target_outages(events: DataFrame, min_traces: int = 2) -> DataFrame:
    """Unbroken series of failed deliveries per target that name at least min_traces messages.

    Only END and ERROR reports with a time count, ordered by time and seq.
    ended_at is the time of the first END after the series, null if none came.
    """
    failed = F.upper("status") == "ERROR"
    reports = events.where(F.upper("status").isin("END", "ERROR") & F.col("targetSystem").isNotNull() & F.col("spanTime").isNotNull())
    pieces = in_pieces(reports.select(F.lower("targetSystem").alias("target_system"), "spanTime", "seq", "traceID", failed.alias("failed")), "target_system", "spanTime", "seq")

    # A report belongs to the series that follows as many ENDs as came before it.
    before = Window.partitionBy("target_system", "piece").orderBy("spanTime", "seq").rowsBetween(Window.unboundedPreceding, -1)
    ends = F.count_if(~F.col("failed"))
    earlier = Window.partitionBy("target_system").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("target_system", "piece").agg(ends.alias("ends")).withColumn("offset", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
    series = pieces.withColumn("ends", ends.over(before)).join(offsets.select("target_system", "piece", "offset"), ["target_system", "piece"])
    series = series.withColumn("series", F.coalesce("ends", F.lit(0)) + F.col("offset"))

    # Messages are counted in two steps, both of which combine rows before they are shuffled.
    first = F.min(F.when(F.col("failed"), F.struct("spanTime", "seq")))
    by_trace = series.groupBy("target_system", "series", "traceID").agg(first.alias("first"), F.count_if("failed").alias("failures"), F.min(F.when(~F.col("failed"), F.col("spanTime"))).alias("ended_at"))
    outages = by_trace.groupBy("target_system", "series").agg(F.min("first").alias("first"), F.min("ended_at").alias("ended_at"), F.sum("failures").alias("failures"), F.count_if(F.col("failures") > 0).alias("traces"))
    return outages.where(F.col("traces") >= min_traces).select("target_system", F.col("first.seq").alias("first_seq"), F.col("first.spanTime").alias("started_at"), "ended_at", "failures", "traces")


def trace_gaps(events: DataFrame) -> DataFrame:
    """The longest time between neighbouring events of each trace, the earliest of equally long ones.

    Events without a time are left out. With one event all gap columns are
    null; if all its events are at one time, the gap is 0.
    """
    times = events.where(F.col("spanTime").isNotNull()).groupBy("traceID", F.col("spanTime").alias("time")).agg(F.count(F.lit(1)).alias("events"))
    pieces = in_pieces(times, "traceID", "time")

    def gap(start: str, end: str) -> F.Column:
        """Orders gaps by length, earlier ones last."""
        length = F.unix_micros(end) - F.unix_micros(start)
        return F.when(F.col(end).isNotNull(), F.struct(length.alias("length"), (-F.unix_micros(start)).alias("order"), F.col(start).alias("start"), F.col(end).alias("end")))

    inside = Window.partitionBy("traceID", "piece").orderBy("time")
    summaries = pieces.withColumn("next", F.lead("time").over(inside)).groupBy("traceID", "piece").agg(
        F.sum("events").alias("events"), F.min("time").alias("first"), F.max("time").alias("last"), F.max(gap("time", "next")).alias("inner")
    )
    summaries = summaries.withColumn("next", F.lead("first").over(Window.partitionBy("traceID").orderBy("piece")))
    traces = summaries.groupBy("traceID").agg(F.sum("events").alias("events"), F.max(F.greatest("inner", gap("last", "next"))).alias("gap"), F.min("first").alias("only"))
    several = F.col("events") > 1
    return traces.select(
        "traceID", "events",
        F.when(several, F.coalesce(F.col("gap.length"), F.lit(0)) / 1_000_000.0).alias("longest_gap_seconds"),
        F.when(several, F.coalesce("gap.start", "only")).alias("gap_start"),
        F.when(several, F.coalesce("gap.end", "only")).alias("gap_end"),
    )
