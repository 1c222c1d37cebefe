"""A consumer group's reading of a topic, in runs that survive a stop at any point.

Each run writes a new folder next to the former ones:

    run-00000001/records   the records that the group still had to read
    run-00000001/commits   its new offsets, one row per partition

The commits are written last, and a run counts once their write has been
committed: output and offsets become visible in one step. What a stopped run
left is ignored, and the next run reads the same records again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanaudit import schemas
from spanaudit.sources.tables import folders_in, path_exists

SPAN_TOPIC = "tracing.spans"


def _runs(spark: SparkSession, folder: str) -> list[str]:
    return [r for r in folders_in(spark, folder) if r.startswith("run-")]


def _complete(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{r}" for r in _runs(spark, folder) if path_exists(spark, f"{folder}/{r}/commits/_SUCCESS")]


def all_commits(commits: DataFrame, folder: str) -> DataFrame:
    """The given commits and those of the complete runs in folder."""
    spark = commits.sparkSession
    own = [spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(f"{run}/commits") for run in _complete(spark, folder)]
    return reduce(DataFrame.unionByName, own, commits)


def latest_commits(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """kafka_partition and the group's latest commit on it, even if that rewinds: resume_offset, committed_at, commit_id."""
    order = F.struct("committed_at", "commit_id")
    latest = commits.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic))).groupBy("kafka_partition").agg(
        F.max_by("committed_offset", order).alias("resume_offset"), F.max(order).alias("last"))
    return latest.select("kafka_partition", "resume_offset", "last.*")


def unread(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Records at or past the resume offset of their partition, one per seq; all of a partition without a commit.

    Offsets are compared before copies are removed, so only what is still to
    be read is shuffled. latest holds one row per partition of the topic.
    """
    resume = F.broadcast(latest.select("kafka_partition", "resume_offset"))
    return (
        records.join(resume, "kafka_partition", "left")
        .where(F.col("kafka_offset") >= F.coalesce("resume_offset", F.lit(0)))
        .select(*records.columns).dropDuplicates(["seq"])
    )


def consume(records: DataFrame, commits: DataFrame, group_id: str, folder: str, topic: str = SPAN_TOPIC) -> DataFrame:
    """Writes what group_id still has to read of topic as a new run in folder, then commits its offsets; returns the run's records.

    commits holds the group's commits from elsewhere; those of earlier runs
    in folder are added. A group runs once at a time. A partition without new
    records gets no new commit.
    """
    spark = records.sparkSession
    latest = latest_commits(all_commits(commits, folder), group_id, topic)
    run = f"{folder}/run-{max((int(r.removeprefix('run-')) for r in _runs(spark, folder)), default=0) + 1:08d}"
    unread(records, latest).write.parquet(f"{run}/records")
    written = spark.read.schema(records.schema).parquet(f"{run}/records")
    ends = written.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    # A new commit is later than the last one, also where that one's clock ran ahead.
    new = ends.join(F.broadcast(latest), "kafka_partition", "left").select(
        (F.coalesce("commit_id", F.lit(0)) + 1).alias("commit_id"), F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "kafka_partition", "committed_offset",
        F.greatest(F.current_timestamp(), "committed_at").alias("committed_at"))
    new.write.parquet(f"{run}/commits")
    return written


def consumed(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all complete runs in folder."""
    return spark.read.parquet(*[f"{run}/records" for run in _complete(spark, folder)])
