"""Distributed rank of rows by a key, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.operators.config import small_side
from spanaudit.session import new_work_dir


def rank_by(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Add `_rank` (0-based position of each row in `key` order; keys must be unique).

    Rows are range-partitioned and sorted by key; each partition numbers its
    rows in order and adds the number of rows of all earlier partitions,
    which come from a per-partition count (one small row per partition). The
    numbered rows are stored first: range borders are sampled anew by every
    evaluation, so counts and numbers must come from the same one.
    """
    spark = df.sparkSession
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (
        df.repartitionByRange(n, key).sortWithinPartitions(key)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = new_work_dir(spark, "ranked")
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(_running_by_pid()) - F.col("_n")).alias("_offset"),
    )
    return (
        ordered.join(small_side(offsets), "_pid")
        .withColumn("_rank", F.col("_mid") - F.col("_first") + F.col("_offset"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def _running_by_pid():
    from pyspark.sql import Window

    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
