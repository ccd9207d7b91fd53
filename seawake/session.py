"""Session settings and shared work folders.

Jobs read the cluster's configuration rather than imposing their own.  Two
folders matter:

* the checkpoint folder (``spark.checkpoint.dir``), where iterative jobs cut
  their lineage with ``DataFrame.checkpoint()``;
* the work folder, where jobs that must *write* a table (the cleaned
  messages, a message store, export files) put it.  By default it lives under
  the checkpoint folder so it is shared by every executor.

Only when the session runs in local mode and no folder is configured do we
fall back to a fresh temporary folder; on a cluster an unset folder is an
error, because a machine-local path would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "seawake.work.dir"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are designed for (UTC timestamps, adaptive execution)."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "seawake") -> SparkSession:
    """A local session with the recommended settings, for tests and laptops."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if not yet set.

    Reads ``spark.checkpoint.dir``.  In local mode an unset folder falls back
    to a new temporary folder; on a cluster it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a folder "
                "shared by all executors")
        configured = tempfile.mkdtemp(prefix="seawake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for the tables one job run writes."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "seawake-work")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
