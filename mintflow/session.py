"""Spark session settings that every job relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs need for correct results: UTC days, ANSI arithmetic
# (strict casts fail, sums raise on overflow) and adaptive execution.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mintflow") -> SparkSession:
    """A local session for tests and single-machine runs (UI off).

    When no checkpoint folder is configured, a fresh scratch folder is used, as
    a local run has no shared storage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    if not _configured_checkpoint_dir(spark):
        folder = tempfile.mkdtemp(prefix="mintflow-ckpt-")
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored state of incremental and streaming jobs lives below it, so it must
    be storage every executor and a restarted driver can reach.
    """
    folder = _configured_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    return folder


def state_root(spark: SparkSession, name: str) -> str:
    """A per-job folder under the session's checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), name)
