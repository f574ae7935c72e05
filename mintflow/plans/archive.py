"""The home chain's source tables stored by UTC day, added to as new rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.functions.time import day
from mintflow.operators import writes
from mintflow.sources import Sources

TABLES = ("transactions", "tx_messages", "message_events", "block_events", "bridge_transfers", "cctp_transactions", "swaps")
DAY = "day"
ROWS_PER_FILE = 1_000_000


def archive_rows(arrived: Sources, root: str, batch: str) -> None:
    """Add newly arrived rows to the tables under ``root``, each to the partition of its UTC day.

    Nothing is dropped or changed, and repeated rows stay as often as they come.  Days
    without new rows aren't touched.  A batch is stored whole or not at all, and once: run
    again under the same name, it adds only the tables that a stop kept it from.
    """
    for name in TABLES:
        writes.add_rows(arrived.table(name).withColumn(DAY, day()), f"{root}/{name}", DAY, ROWS_PER_FILE, batch)


def compact_archive(spark: SparkSession, root: str) -> None:
    """Put together the files of days that several batches have added to."""
    for name in TABLES:
        writes.compact_added(spark, f"{root}/{name}", DAY, ROWS_PER_FILE)


def archived(spark: SparkSession, root: str) -> Sources:
    """The archive as sources, which read only the days that a job needs."""
    return Sources(spark, frames={name: writes.read_table(spark, f"{root}/{name}") for name in TABLES}, day_column=DAY)


def archive_summary(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, day, row_count, distinct_rows, first_timestamp, last_timestamp)`` for every stored day."""

    def summary(name: str) -> DataFrame:
        df = writes.read_table(spark, f"{root}/{name}")
        columns = [c for c in df.columns if c != DAY]
        # hashes skip nulls, so where these stand is hashed as well; two of them make copies certain
        nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns))
        row = [F.xxhash64(*columns, nulls).alias("a"), F.xxhash64(F.lit(name), nulls, *columns).alias("b")]
        once = df.groupBy(DAY, *row).agg(F.count("*").alias("rows"), F.min("block_timestamp").alias("at"))
        return once.groupBy(DAY).agg(
            F.sum("rows").alias("row_count"), F.count("*").alias("distinct_rows"), F.min("at").alias("first_timestamp"), F.max("at").alias("last_timestamp"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(summary, TABLES))
