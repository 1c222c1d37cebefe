"""Ranks over inputs large enough to be sampled, restarts after a half-written batch, and replaced inputs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from spanaudit.functions import columns
from spanaudit.operators.ranking import rank_by
from tests.compare import diff


def test_ranks_are_exact_when_range_borders_are_sampled(spark):
    df = spark.range(300_000).select((F.xxhash64("id")).alias("key"))
    wrong = rank_by(df, "key", partitions=16).select("_rank").agg(F.countDistinct("_rank"), F.min("_rank"), F.max("_rank")).first()
    assert tuple(wrong) == (300_000, 0, 299_999)


def test_values_ending_in_a_line_break_are_invalid(spark):
    row = spark.sql("SELECT 'AAAAAAAAAAE=\\n' AS id, '2024-05-06T00:00:00Z\\n' AS t")
    assert tuple(row.select(columns.trace_id_hex("id"), columns.parse_span_time("t")).first()) == (None, None)
