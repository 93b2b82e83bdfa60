"""Session settings shared by every job.

All times in the warehouse are UTC, so every job pins the session zone.  Jobs
that cut lineage or keep intermediate tables use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); a local folder is created only
when the session names none, which is the case in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and keep adaptive execution on (skew joins, coalescing); a busy key is split from 64 MB on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64m")
    return spark


class CheckpointDirMissing(RuntimeError):
    """A cluster session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder (``spark.checkpoint.dir``).

    A local folder is created only for a local-mode session that names none
    (tests, single-machine runs); a cluster session without the setting is an
    error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise CheckpointDirMissing("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's own tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Compute a frame once and read it back from Parquet files in the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
