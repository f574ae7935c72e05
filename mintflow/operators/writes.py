"""Materializing results: views, full tables, partitioned tables and keyed incremental writes.

A stored table is a folder of numbered versions:

* ``{path}/_v=00000001`` is the whole table;
* ``{path}/_v=00000002.part`` holds partitions that replace those of the same value;
* ``{path}/_v=00000003.more`` holds rows that are added to partitions.

A version counts once Spark's ``_SUCCESS`` marker is in it.  Readers take each partition
from the newest version that replaced it, with what was added since.  So a write that stops
anywhere leaves the table as it was, also if some of its partitions are in place already,
and partitions that a write doesn't touch are neither copied nor read.  Versions are never
changed: a write may read the table that it brings up to date.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Partial versions that a reader puts together at most; the next write stores the whole table first.
MOST_CHANGES = 100


class DuplicateBatchKeys(ValueError):
    """A merge batch holds a key more than once."""


@dataclass(frozen=True)
class _Version:
    number: int
    kind: str  # "" for the whole table, "part" or "more"
    batch: str
    folder: str


def _files(spark: SparkSession, folder: str):
    """The file system of ``folder`` and its path object."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _found(spark: SparkSession, path: str, pattern: str) -> list[list[str]]:
    """The names below ``path`` that match ``pattern``, each split at slashes; one call for any number of them."""
    fs, folder = _files(spark, path)
    _, below = _files(spark, re.sub(r"([\\\[\]{}*?])", r"\\\1", path) + "/" + pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(below))
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)  # {path,path}
    return [name.rstrip(",}").split("/") for name in listed.split(fs.makeQualified(folder).toString() + "/")[1:]]


def _versions(spark: SparkSession, path: str, complete: bool = True) -> list[_Version]:
    """The versions at ``path`` by number; unless ``complete``, also those that stopped midway."""
    found = []
    for name, *_ in _found(spark, path, "_v=*/_SUCCESS" if complete else "_v=*"):
        number, _, rest = name.removeprefix("_v=").partition(".")
        kind, _, batch = rest.partition(".")
        found.append(_Version(int(number), kind, batch, f"{path}/{name}"))
    return sorted(found, key=lambda v: v.number)


def _current(spark: SparkSession, path: str) -> list[_Version]:
    """The complete versions that make up the table: the newest whole one, if any, and the changes since."""
    versions = _versions(spark, path)
    return versions[max((n for n, v in enumerate(versions) if not v.kind), default=0) :]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a write of the table has completed."""
    return bool(_current(spark, path))


def _schema(spark: SparkSession, version: _Version) -> T.StructType:
    fs, file = _files(spark, f"{version.folder}/_schema")
    stream = fs.open(file)
    try:
        return T.StructType.fromJson(json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def _partitions(spark: SparkSession, path: str, versions: Sequence[_Version]) -> dict[str, list[str]]:
    """Where the rows of each partition lie, by its folder's name."""
    parts: dict[str, list[str]] = {}
    for version, name in _found(spark, path, "_v=*/*=*"):
        parts.setdefault(f"{path}/{version}", []).append(name)
    lies: dict[str, list[str]] = {}
    for version in versions:
        for name in parts.get(version.folder, ()):
            before = [] if version.kind == "part" else lies.get(name, [])
            lies[name] = [*before, f"{version.folder}/{name}"]
    return lies


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_table(spark: SparkSession, path: str, newest: int | None = None) -> DataFrame:
    """The table at ``path``; with ``newest``, only that many of its partitions, the last ones by name."""
    versions = _current(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete table at {path}")
    schema = _schema(spark, versions[-1])
    if len(versions) == 1 and newest is None:
        return spark.read.schema(schema).parquet(versions[0].folder).select(*schema.names)
    lies = _partitions(spark, path, versions)
    chosen = sorted(lies)[-newest:] if newest else lies
    return _read(spark, path, schema, [folder for name in chosen for folder in lies[name]])


def read_batch(spark: SparkSession, path: str, batch: str) -> DataFrame | None:
    """The rows that a named batch has written, or None if it hasn't completed."""
    for version in _versions(spark, path):
        if version.batch == batch:
            schema = _schema(spark, version)
            return spark.read.schema(schema).parquet(version.folder).select(*schema.names)
    return None


def write_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _write(
    df: DataFrame, path: str, kind: str, partition_by: str | None, rows_per_file: int, emptied: Iterable[object] = (), batch: str = "",
    spread: bool = True,
) -> str:
    """Store ``df`` as the next version; returns its folder."""
    spark = df.sparkSession
    versions = _versions(spark, path, complete=False)
    number = versions[-1].number + 1 if versions else 1
    out = f"{path}/" + ".".join(filter(None, [f"_v={number:08d}", kind, batch]))
    fs, file = _files(spark, f"{out}/_schema")
    stream = fs.create(file)
    stream.write(df.schema.json().encode())
    stream.close()
    for value in emptied:
        fs.mkdirs(_files(spark, f"{out}/{partition_by}={value}")[1])
    if partition_by and spread:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(out)
    return out


def write_table(df: DataFrame, path: str, partition_by: str | None = None, rows_per_file: int = 0) -> DataFrame:
    """Rebuild a table in full as its next version; returns it read back.

    With ``partition_by``, a rebalance on that column groups each day into few files
    while adaptive execution splits a day that is much larger than the others.
    ``rows_per_file`` limits a file's rows; 0 sets no limit.
    """
    out = _write(df, path, "", partition_by, rows_per_file)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)


def _make_room(spark: SparkSession, path: str, partition_by: str, rows_per_file: int) -> None:
    if len(_current(spark, path)) > MOST_CHANGES:
        compact(spark, path, partition_by, rows_per_file)


def _known(spark: SparkSession, path: str, batch: str) -> bool:
    return bool(batch) and any(v.batch == batch for v in _versions(spark, path))


def replace_partitions(
    df: DataFrame, path: str, partition_by: str, rows_per_file: int = 0, emptied: Iterable[object] = (), batch: str = "",
    spread: bool = True,
) -> None:
    """Replace the stored partitions that ``df`` has rows for, all at once.

    Without ``spread`` rows are written where they are, which spares a few rows in one task a shuffle.
    Partitions of the values ``emptied`` lose their rows.  ``df`` may read the same table.
    A ``batch`` is a name without dots or slashes; one that has been stored before changes nothing.
    """
    if not _known(df.sparkSession, path, batch):
        _make_room(df.sparkSession, path, partition_by, rows_per_file)
        _write(df, path, "part", partition_by, rows_per_file, emptied, batch, spread)


def add_rows(df: DataFrame, path: str, partition_by: str, rows_per_file: int = 0, batch: str = "") -> None:
    """Add rows to the table, all at once, without a look at stored ones.

    A ``batch`` is a name without dots or slashes; one that has been stored before adds nothing.
    """
    if not _known(df.sparkSession, path, batch):
        _make_room(df.sparkSession, path, partition_by, rows_per_file)
        _write(df, path, "more", partition_by, rows_per_file, batch=batch)


def _touched(target: DataFrame, batch: DataFrame, partition_by: str) -> DataFrame:
    """All stored rows of the partitions the batch writes to."""
    return target.join(batch.select(partition_by).distinct(), partition_by, "left_semi")


def _replace_keys(scope: DataFrame, batch: DataFrame, keys: Sequence[str], predicate: Column | None) -> DataFrame:
    """Stored rows of ``scope`` minus those whose key is in the batch and meet ``predicate``, plus the batch."""
    hit = batch.select(*keys).distinct().withColumn("_in_batch", F.lit(True))
    marked = scope.join(hit, list(keys), "left")
    removed = F.col("_in_batch").isNotNull()
    if predicate is not None:
        removed = removed & F.coalesce(predicate, F.lit(False))
    kept = marked.where(~removed).drop("_in_batch").select(*scope.columns)
    return kept.unionByName(batch.select(*scope.columns))


def assert_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key occurs twice in the batch (only a count reaches the driver)."""
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateBatchKeys(f"batch repeats a key on {list(keys)}")


def write_delete_insert(
    batch: DataFrame, path: str, keys: Sequence[str], partition_by: str, predicate: Column | None = None
) -> DataFrame:
    """Delete stored rows whose key is in the batch (and that meet ``predicate``), then insert the batch.

    ``partition_by`` must be one of ``keys``.  Other rows of the same
    partitions stay.  An absent target is created from the batch.
    """
    spark = batch.sparkSession
    if partition_by not in keys:
        raise ValueError("the partition column must be part of the key")
    if not table_exists(spark, path):
        return write_table(batch, path, partition_by)
    scope = _touched(read_table(spark, path), batch, partition_by)
    replace_partitions(_replace_keys(scope, batch, keys, predicate), path, partition_by)
    return read_table(spark, path)


def write_merge(
    batch: DataFrame, path: str, keys: Sequence[str], partition_by: str, predicate: Column | None = None
) -> DataFrame:
    """Upsert: stored rows matching a batch key (and ``predicate``) take the batch values; the rest is inserted.

    A batch that repeats a key is rejected before anything is written.
    """
    assert_unique_keys(batch, keys)
    return write_delete_insert(batch, path, keys, partition_by, predicate)


def write_append_new(
    batch: DataFrame, path: str, keys: Sequence[str], partition_by: str, predicate: Column | None = None
) -> DataFrame:
    """Insert only batch rows whose key is absent from the stored rows meeting ``predicate``; never update."""
    spark = batch.sparkSession
    if not table_exists(spark, path):
        return write_table(batch, path, partition_by)
    target = read_table(spark, path)
    window = target.where(predicate) if predicate is not None else target
    add_rows(batch.join(window.select(*keys), list(keys), "left_anti").select(*target.columns), path, partition_by)
    return read_table(spark, path)


def compact(
    spark: SparkSession, path: str, partition_by: str, rows_per_file: int, changed: Column | None = None
) -> DataFrame:
    """Rewrite a partitioned table's small files into few larger ones of at most ``rows_per_file`` rows.

    Rows are unchanged (repeats kept), and readers get the new files once all are complete.
    The whole table becomes the next version, or, with ``changed``, a condition on the
    partition column, only those partitions.
    """
    table = read_table(spark, path)
    if changed is None:
        return write_table(table, path, partition_by, rows_per_file)
    replace_partitions(table.where(changed), path, partition_by, rows_per_file)
    return read_table(spark, path)


def compact_added(spark: SparkSession, path: str, partition_by: str, rows_per_file: int) -> None:
    """Put the rows of each partition together that several writes have added to; others stay as they are."""
    versions = _current(spark, path)
    scattered = [folder for folders in _partitions(spark, path, versions).values() if len(folders) > 1 for folder in folders]
    if scattered:
        _write(_read(spark, path, _schema(spark, versions[-1]), scattered), path, "part", partition_by, rows_per_file)
