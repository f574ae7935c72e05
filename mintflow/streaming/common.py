"""Stream sources, batch-keyed storage and the result-table layout shared by the stream jobs.

A batch-keyed table stores each micro-batch's rows under ``batch=<id>``.  Every
``rollup_every`` batches the rows of all earlier batches are folded into one
rollup ``upto=<id>-<tag>`` (rows of batches below ``id``), written to a fresh
folder that counts once its ``_SUCCESS`` marker exists.  A read takes the
newest complete rollup it may use plus the batch folders after it, so the
work per micro-batch stays bounded however long the stream runs; a run that
stops while writing a rollup leaves the earlier rollup and batches in use.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintflow.operators import writes
from mintflow.operators.success import successful_keys
from mintflow.sources import SOURCE_SCHEMAS, Sources, conform

FACT, KEY, FREE = "fact", "key", "free"


def read_streams(spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int | None = None) -> Sources:
    """Source tables as streams: each folder of Parquet files is read oldest file first.

    Tables are read with their declared schemas; a column stored with another type
    fails the query.  What a folder already holds must have every declared column.
    """
    frames = {}
    for name, folder in folders.items():
        conform(spark.read.option("mergeSchema", "false").parquet(folder), name)
        reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("latestFirst", "false")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames[name] = conform(reader.parquet(folder), name)
    return Sources(spark, frames=frames)


def batch_folder(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id:010d}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``; replaying the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, table, batch_id))


def read_batch(spark: SparkSession, root: str, table: str, schema: str | StructType, batch_id: int) -> DataFrame:
    """The rows of ``table`` that one micro-batch wrote."""
    return spark.read.schema(schema).parquet(batch_folder(root, table, batch_id))


def arrived(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """One micro-batch's rows, stored once under ``arrived`` and read back in the session ``spark``.

    What is behind the batch doesn't run again for each use of its rows, and ``spark`` adapts
    to the amount of data, which the session of a stream doesn't.
    """
    write_batch(batch, root, "arrived", batch_id)
    return read_batch(spark, root, "arrived", batch.schema, batch_id)


def to_join(facts: DataFrame, transactions: DataFrame, keys: Sequence[str], free: DataFrame | None = None) -> DataFrame:
    """One stream of ``facts``, the ``keys`` of successful transactions, and rows that are ``free`` of that check."""
    parts = [(FACT, facts), (KEY, successful_keys(transactions, keys)), (FREE, free)]
    marked = [df.withColumn("part", F.lit(name)) for name, df in parts if df is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marked)


def join_arrived(
    spark: SparkSession, batch: DataFrame, root: str, batch_id: int, keys: Sequence[str], rollup_every: int,
) -> DataFrame:
    """Facts whose successful transaction is known since this micro-batch of :func:`to_join`, and its free rows.

    Each fact meets each of its transactions once, in the batch that brings the later one.  All
    are stored under ``joined``, so nothing is lost however late the other one comes.  Earlier
    rows are read column by column; with ``block_height`` among the ``keys``, only the files
    that have heights of this batch.
    """
    write_batch(batch, root, "joined", batch_id)
    new = read_batch(spark, root, "joined", batch.schema, batch_id)
    old = read_batches(spark, root, "joined", batch.schema, before=batch_id)
    values = [c for c in batch.columns if c not in (*keys, "part")]

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("part") == name).select(*keys, *(values if name == FACT else []))

    old_facts, old_keys = part(old, FACT), part(old, KEY)
    if "block_height" in keys:
        height = F.col("block_height")
        ranges = {r.part: r for r in new.groupBy("part").agg(F.min(height).alias("low"), F.max(height).alias("high")).collect()}
        within = {p: height.between(ranges[p].low, ranges[p].high) if p in ranges else F.lit(False) for p in (FACT, KEY)}
        old_facts, old_keys = old_facts.where(within[KEY]), old_keys.where(within[FACT])
    upto = rollup_due(batch_id, rollup_every)
    if upto is not None:
        roll_up(spark, root, "joined", batch.schema, upto, lambda rows: rows.where(F.col("part") != FREE))
    return reduce(DataFrame.unionByName, [
        part(new, FACT).join(part(new, KEY).unionByName(old_keys), list(keys)).select(*values),
        old_facts.join(part(new, KEY), list(keys)).select(*values),
        new.where(F.col("part") == FREE).select(*values),
    ])


def _stored(spark: SparkSession, root: str, table: str) -> tuple[list[int], dict[int, str]]:
    """Batch ids stored for ``table`` and its complete rollups as ``{upto: path}``."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(root, table))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    batches: list[int] = []
    rollups: dict[int, str] = {}
    if not fs.exists(folder):
        return batches, rollups
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not status.isDirectory():
            continue
        if name.startswith("batch=") and name[6:].isdigit():
            batches.append(int(name[6:]))
        elif name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            rollups.setdefault(int(name[5:].split("-")[0]), os.path.join(root, table, name))
    return sorted(batches), rollups


def read_batches(
    spark: SparkSession, root: str, table: str, schema: str | StructType, before: int | None = None, partition_by: str | None = None,
) -> DataFrame:
    """All stored rows of ``table`` from batches before ``before`` (all batches when None).

    Reads the newest complete rollup covering no batch at or after ``before``
    and the batch folders from it on.  Folders of a table partitioned by
    ``partition_by`` are separate partitioned roots, which Spark discovers one
    at a time, so they are read one by one (at most ``rollup_every + 1``) and
    unioned.
    """
    batches, rollups = _stored(spark, root, table)
    usable = [u for u in rollups if before is None or u <= before]
    base = max(usable) if usable else 0
    paths = [rollups[base]] if usable else []
    paths += [batch_folder(root, table, b) for b in batches if b >= base and (before is None or b < before)]
    if not paths:
        return spark.createDataFrame([], schema)
    if partition_by:
        return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])
    return spark.read.schema(schema).parquet(*paths)


def roll_up(
    spark: SparkSession, root: str, table: str, schema: str | StructType, upto: int,
    fold: Callable[[DataFrame], DataFrame], partition_by: str | None = None,
) -> None:
    """Store ``fold`` of the rows of all batches before ``upto`` as one rollup (skipped when one exists).

    ``fold`` must give rows that stand for its input in every later read
    (sums of sums, distinct of distinct, minimum of minima).
    """
    if upto in _stored(spark, root, table)[1]:
        return
    rows = fold(read_batches(spark, root, table, schema, before=upto, partition_by=partition_by))
    out = os.path.join(root, table, f"upto={upto:010d}-{uuid.uuid4().hex[:12]}")
    if partition_by:
        rows.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(out)
    else:
        rows.write.mode("errorifexists").parquet(out)


def rollup_due(batch_id: int, every: int) -> int | None:
    """The ``upto`` of the rollup due after writing ``batch_id``, or None."""
    return batch_id + 1 if every > 0 and (batch_id + 1) % every == 0 else None


def publish(df: DataFrame, root: str) -> None:
    """Write the result table as of the last batch; readers take the newest complete version."""
    writes.write_table(df, os.path.join(root, "result"))


def read_result(spark: SparkSession, root: str) -> DataFrame | None:
    path = os.path.join(root, "result")
    return writes.read_table(spark, path) if writes.table_exists(spark, path) else None
