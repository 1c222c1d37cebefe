"""Batch and stream readers of the input tables, with declared schemas.

A table is a Parquet file or folder `<data_dir>/<name>.parquet`. On a cluster
the same readers take Kafka-shaped folders; a Kafka source produces the same
columns (`value` cast to text, `partition`/`offset` renamed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanaudit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key, of rows that are equal in it.

    Rows are dealt out by key first. Otherwise every input split would be
    sorted whole, texts included, before the shuffle as well as after it, and
    large splits would spill, though few rows are copies.
    """
    return df.repartition(key).dropDuplicates([key])


def input_stamp(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files at path, on any store; changes whenever the input does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under path, in order; none if path is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of one table as a stream with its declared schema.

    `path` is a folder that receives new files (or one file, read as a single
    micro-batch). On a cluster the same jobs take a Kafka source with the same
    columns instead.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def write_split(df: DataFrame, folder: str, by: str) -> DataFrame:
    """Appends df to a table per value of the column `by`, in folders <by>=<value>, in one pass; returns what the folder holds."""
    df.write.mode("append").partitionBy(by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
