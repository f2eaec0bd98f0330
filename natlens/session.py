"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables (streams, retention, partition
stores) place them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared storage on a cluster, never a
machine-local temporary directory. Each run takes a fresh sub-folder.
"""

import os
import uuid

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Hourly stores have thousands of partition folders; list them in a few
    # dozen tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "natlens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONFIG)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Raises when none is configured: writing jobs must not fall back to a
    machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # getCheckpointDir returns a per-application sub-folder; write beside it.
        root = os.path.dirname(root.rstrip("/"))
    else:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job outputs")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/natlens/{purpose}-{uuid.uuid4().hex[:12]}"
