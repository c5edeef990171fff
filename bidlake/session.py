"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date and hour arithmetic and
# adaptive execution, so partition counts and skewed joins are re-planned at
# run time.  Joins are broadcast only on proof of size: a planner estimate
# is not proof, so the static size-based broadcast is off; explicit hints
# follow a row count (dictionaries) or a fixed bound (top-k lists), and
# adaptive execution may still broadcast a side whose measured shuffle
# output is under 10 MB.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # stored tables are written once and take a third less room than with the default
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bidlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the master and memory come from spark-submit; this helper is
    for local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_conf(spark)
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Apply the session-level settings the jobs depend on."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables and stream checkpoints.

    It lives under ``spark.checkpoint.dir``, the shared folder a cluster
    names for lineage cuts, so every executor can read what another wrote.
    Where the setting is unset, a local run (or a test) gets a folder under
    the system temp area, recorded as the context's checkpoint folder; a
    cluster run stops with an error instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            # a machine-local folder is invisible to the other executors
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bidlake-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def table_path(data_dir: str, name: str) -> str:
    """Location of one stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
