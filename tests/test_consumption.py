"""A consumer group reads every record once, also after a stop between output and commit."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import DataFrameWriter

from spanaudit import schemas
from spanaudit.operators import consumption

NOON = datetime.datetime(2024, 5, 6, 12)
LATER = datetime.datetime(2999, 1, 1)


def topic(spark, offsets: dict[int, range]):
    rows = [(100 * p + o, p, o, f"record {o}", NOON) for p, part in offsets.items() for o in part]
    return spark.createDataFrame(rows + rows[:3], "seq long, kafka_partition int, kafka_offset long, value string, arrival_ts timestamp")


def commits(spark, *rows):
    """Rows of commit_id, group_id, kafka_partition, committed_offset, committed_at."""
    return spark.createDataFrame(list(rows), "commit_id long, group_id string, kafka_partition int, committed_offset long, committed_at timestamp").selectExpr("*", "'tracing.spans' topic").select(*schemas.CONSUMER_OFFSETS.names)


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_next_run_goes_on_where_the_last_one_ended(spark, tmp_path):
    # The group's last commit on partition 0 rewinds to 4, and its clock runs ahead.
    given = commits(spark, (1, "g", 0, 8, NOON), (2, "g", 0, 4, LATER), (3, "other", 1, 9, LATER))
    folder = str(tmp_path)
    assert seqs(consumption.consume(topic(spark, {0: range(10), 1: range(3)}), given, "g", folder)) == [4, 5, 6, 7, 8, 9, 100, 101, 102]
    assert seqs(consumption.consume(topic(spark, {0: range(10), 1: range(3)}), given, "g", folder)) == []
    assert seqs(consumption.consume(topic(spark, {0: range(12), 1: range(3), 2: range(1)}), given, "g", folder)) == [10, 11, 200]
    assert seqs(consumption.consumed(spark, folder)) == [4, 5, 6, 7, 8, 9, 10, 11, 100, 101, 102, 200]


def test_stop_before_the_commit_repeats_the_output_without_doubling_it(spark, tmp_path, monkeypatch):
    given, folder = commits(spark, (1, "g", 0, 2, NOON)), str(tmp_path)
    write = DataFrameWriter.parquet

    def stop_at_commits(self, path, *args, **kwargs):
        if path.endswith("/commits"):
            raise KeyboardInterrupt
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop_at_commits)
        with pytest.raises(KeyboardInterrupt):
            consumption.consume(topic(spark, {0: range(5)}), given, "g", folder)
    assert (tmp_path / "run-00000001" / "records").is_dir()
    assert seqs(consumption.consume(topic(spark, {0: range(5)}), given, "g", folder)) == [2, 3, 4]
    assert seqs(consumption.consumed(spark, folder)) == [2, 3, 4]
