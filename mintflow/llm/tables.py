"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from mintflow.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``.

    A local session that names no such folder gets a scratch folder of its own;
    on a cluster a missing setting is an error, as executors share no disk.
    """
    context = spark.sparkContext
    if context.master.startswith("local[") and not (
        context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    ):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="mintflow-ckpt-"))
    return f"{checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The plan of the result is a plain scan: later steps neither repeat the work
    nor depend on shuffle files that go with a lost executor.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
