"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = ["span_log", "product_requests", "audit_changelog", "consumer_offsets", "source_adapters", "delivery_targets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="spanaudit-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("spanaudit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
