"""Daily active, new and cumulative USDN users kept current from streams of chain facts.

Message legs are joined to successful transactions on (tx_id, block_height), in whichever
order they arrive; bridge, swap and portal legs need no join.
Each micro-batch then updates two state tables stored under its batch id:

* ``pairs``: the distinct (date, address) pairs not seen before, in order of the
  date, so the check against earlier batches reads only the range of the batch's days;
* ``first``: addresses whose first day is new or earlier than before.

From these it derives per-day deltas of active and new users (a late row that
moves an address's first day earlier gives -1 on the old day and +1 on the new
one).  The published table sums the deltas per day, with a running total.
Every ``rollup_every`` batches each of the three tables is folded into one
rollup (distinct pairs, earliest first day per address, summed deltas).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintflow.operators.daily import by_day
from mintflow.plans import users
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming.common import (
    arrived, join_arrived, publish, read_batch, read_batches, read_result, read_streams, roll_up, rollup_due, to_join, write_batch,
)

TABLES = ("bridge_transfers", "swaps", "block_events", "tx_messages", "transactions")
PAIR_SCHEMA = "address string, date date"
FIRST_SCHEMA = "address string, first_day date"
DELTA_SCHEMA = "date date, d_active bigint, d_new bigint"


def apply_batch(spark: SparkSession, batch: DataFrame, out_root: str, batch_id: int, rollup_every: int = 100) -> None:
    """Fold one micro-batch of pairs into the stored state and publish the table."""
    fresh = arrived(spark, batch.select("date", "address"), out_root, batch_id).distinct()
    first, last = fresh.agg(F.min("date"), F.max("date")).first()
    seen = read_batches(spark, out_root, "pairs", PAIR_SCHEMA, before=batch_id).where(F.col("date").between(first, last))
    write_batch(_by_date(fresh.join(seen, ["date", "address"], "left_anti")), out_root, "pairs", batch_id)
    new_pairs = read_batch(spark, out_root, "pairs", PAIR_SCHEMA, batch_id)
    new_first = new_pairs.groupBy("address").agg(F.min("date").alias("first_day"))
    known = read_batches(spark, out_root, "first", FIRST_SCHEMA, before=batch_id).join(
        new_first.select("address"), "address", "left_semi").groupBy("address").agg(F.min("first_day").alias("first_old"))
    moved = new_first.join(known, "address", "left").where(F.col("first_old").isNull() | (F.col("first_day") < F.col("first_old")))
    write_batch(moved, out_root, "first", batch_id)
    moved = read_batch(spark, out_root, "first", f"{FIRST_SCHEMA}, first_old date", batch_id)
    deltas = reduce(DataFrame.unionByName, [
        new_pairs.groupBy("date").agg(F.count(F.lit(1)).alias("d_active")).withColumn("d_new", F.lit(0).cast("bigint")),
        moved.select(F.col("first_day").alias("date"), F.lit(0).cast("bigint").alias("d_active"), F.lit(1).cast("bigint").alias("d_new")),
        moved.where(F.col("first_old").isNotNull()).select(
            F.col("first_old").alias("date"), F.lit(0).cast("bigint").alias("d_active"), F.lit(-1).cast("bigint").alias("d_new")),
    ])
    write_batch(_sum_deltas(deltas), out_root, "deltas", batch_id)
    upto = rollup_due(batch_id, rollup_every)
    if upto is not None:
        roll_up(spark, out_root, "pairs", PAIR_SCHEMA, upto, lambda d: _by_date(d.distinct()))
        roll_up(spark, out_root, "first", FIRST_SCHEMA, upto,
                lambda d: d.groupBy("address").agg(F.min("first_day").alias("first_day")))
        roll_up(spark, out_root, "deltas", DELTA_SCHEMA, upto, _sum_deltas)
    publish(_result(read_batches(spark, out_root, "deltas", DELTA_SCHEMA)), out_root)


def _by_date(pairs: DataFrame) -> DataFrame:
    """Pairs in files of good size, each in order of the date, so that a range of days is a part of each file."""
    return pairs.hint("rebalance").sortWithinPartitions("date")


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("date").agg(F.sum("d_active").cast("bigint").alias("d_active"), F.sum("d_new").cast("bigint").alias("d_new"))


def _result(deltas: DataFrame) -> DataFrame:
    daily = deltas.groupBy("date").agg(
        F.sum("d_active").cast("bigint").alias("daily_active_users"), F.sum("d_new").cast("bigint").alias("new_users"))
    daily = daily.where(F.col("daily_active_users") > 0)
    return daily.select("date", "daily_active_users", "new_users",
                        F.sum("new_users").over(by_day()).cast("bigint").alias("cumulative_users"))


def start_pairs(
    spark: SparkSession, rows: DataFrame, keys: Sequence[str], out_root: str, checkpoint: str, name: str, rollup_every: int = 100,
) -> StreamingQuery:
    """Join a stream of activity and transactions on ``keys`` and fold its pairs into the stored state after every micro-batch."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, join_arrived(spark, batch, out_root, batch_id, keys, rollup_every), out_root, batch_id, rollup_every)

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None, rollup_every: int = 100,
) -> StreamingQuery:
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    free, messages = (df.drop("channel") for df in users.usdn_activity_facts(src, spec))
    keys = ("tx_id", "block_height")
    return start_pairs(spark, to_join(messages, src.transactions, keys, free), keys, out_root, checkpoint, "usdn_dau_stream", rollup_every)


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published USDN user table, newest first."""
    df = read_result(spark, out_root)
    return df.orderBy(F.col("date").desc()) if df is not None else None
