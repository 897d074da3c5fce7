"""Spark session settings and the shared storage folder.

``build_session`` gives the settings the jobs are written for: adaptive query
execution (runtime partition coalescing and skew-join splitting), UTC session
time and ANSI mode. ``shared_dir`` names the folder where stored tables,
streaming checkpoints and lineage cuts live: the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when the session names none, as on a laptop or in tests, a fresh local folder
    is created and set as the checkpoint folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        path = current if current else None
    if not path and not spark.sparkContext.master.startswith("local["):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="tillwise-")
        spark.sparkContext.setCheckpointDir(path)
        try:
            spark.conf.set(CHECKPOINT_CONF, path)
        except Exception:
            # Some sessions refuse runtime changes of core settings; the
            # context's checkpoint folder set above is then the one read back.
            pass
    return path.rstrip("/")


def subdir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return os.path.join(shared_dir(spark), "tillwise", *parts)


def input_scope(base_dir: str) -> str:
    """A short, stable name for an input folder, so that stores built from
    different inputs never mix."""
    import hashlib

    return hashlib.sha1(os.path.abspath(base_dir).encode("utf-8")).hexdigest()[:12]
