"""Session settings and shared working folders.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``: that folder is visible to every executor, unlike a
machine-local temporary folder, so a lost executor's work can be redone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast only below
# the measured-size threshold, coalesced shuffle partitions, split skewed join
# partitions) and UTC for zone-less timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "retailstar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (adaptive execution, UTC)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_root(spark: SparkSession) -> str:
    """The shared folder job runs write under: the checkpoint folder, else the SQL warehouse folder.

    Both are settings the cluster names; neither is set here.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return base


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_root(spark), "retailstar", f"{label}-{uuid.uuid4().hex[:12]}")
