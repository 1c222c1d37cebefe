"""Exact percentiles per group, without any task that holds a whole group.

Values are counted once. Counts per range of values tell which range holds a
rank, and only the values of that range are then looked at in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a range: whole-numbered values have at most this many distinct ones in it.
RANGE_WIDTH = 1 << 16


def exact_percentiles(df: DataFrame, group: str, value: str, shares: Mapping[str, float], width: float = RANGE_WIDTH) -> DataFrame:
    """One row per group: the group, and a column per name in shares with that continuous percentile.

    The percentile p of n sorted values is the one at position 1 + p(n - 1),
    interpolated between the two nearest ranks. Null values don't count; a
    null group is a group of its own; a group without values has no row.
    A task orders either the ranges of a group or the distinct values of a
    range, so choose width near the root of the span of the values.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("range", F.floor(F.col("v") / width))
    )
    in_order = Window.partitionBy("g").orderBy("range")
    ranges = (
        counts.groupBy("g", "range").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy("g")))
    )
    # Ranks count from 0; a position between two ranks needs both.
    position = {name: F.lit(float(p)) * (F.col("total") - 1) for name, p in shares.items()}
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"), at.alias("position"), side(at).cast("long").alias("rank"))
        for name, at in position.items() for side in (F.floor, F.ceil)
    ])
    before = F.col("upto") - F.col("n")
    ranks = ranges.select(
        "g", "range", before.alias("before"),
        F.explode(F.array_distinct(F.filter(wanted, lambda w: (w["rank"] >= before) & (w["rank"] < F.col("upto"))))).alias("w"),
    ).groupBy("g", "range", "before").agg(F.collect_list("w").alias("wanted"))  # two per share at most

    c, r = counts.alias("c"), ranks.alias("r")
    inside = c.join(r, F.col("c.g").eqNullSafe(F.col("r.g")) & (F.col("c.range") == F.col("r.range"))).select("c.g", "c.range", "v", "n", "before", "wanted")
    by_value = Window.partitionBy("g", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.col("seen")
    found = inside.withColumn("seen", F.sum("n").over(by_value)).select(
        "g", "v", F.explode(F.filter("wanted", lambda w: (w["rank"] >= upto - F.col("n")) & (w["rank"] < upto))).alias("w"))
    low, high = F.min("v"), F.max("v")
    ends = found.groupBy("g", "w.name").agg((low + (high - low) * F.max(F.col("w.position") - F.floor("w.position"))).alias("p"))
    return ends.groupBy(F.col("g").alias(group)).agg(*[F.max(F.when(F.col("name") == name, F.col("p"))).alias(name) for name in shares])
