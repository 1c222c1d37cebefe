"""Session settings and the shared work folder used for state and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All audit times are UTC; make the session read and print them so."""
    configure(spark)


def configure(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    Times are read and printed as UTC. Repeated keys in a map built from a
    list (tags, JSON bodies) keep the last value, as a later tag or key
    overwrites an earlier one. Tables split by a column of up to four values
    are written without sorting their rows by it first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster it must be set (a folder every executor and the driver can
    reach). Only a local session without it gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for state and outputs")
        root = tempfile.mkdtemp(prefix="spanaudit-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
