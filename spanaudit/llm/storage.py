"""Reading corpus tables, and intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spanaudit.session import new_work_dir


#: Rows of whole texts that a Python task gets at a time.
TEXTS_PER_BATCH = 2_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within it hand fewer rows at a time to Python.

    A batch is held on both sides, twice while its buffers grow, and whole
    texts are long rows. The session's own setting is back afterwards.
    """
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(TEXTS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, before)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """df written once to a fresh shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the steps
    that led to this table, and every later reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
