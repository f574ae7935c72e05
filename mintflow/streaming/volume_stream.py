"""Daily volume by channel of USDC or USDN kept current from streams of chain facts.

The facts of legs that need a successful transaction are joined to
successful transactions in whichever order they arrive (no watermark: a fact
waits in storage until its transaction arrives, and a transaction that arrives
first waits for its facts).  Every matched pair counts once.  Each micro-batch sums its
pairs per (day, channel) and stores these deltas under its batch id, together
with the block-event days it saw; the published table is the deltas summed
per day on the day spine, with running totals.  Every ``rollup_every``
batches the stored deltas are summed into one rollup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintflow.functions.amounts import tokens
from mintflow.functions.time import since
from mintflow.operators.daily import channel_sums, running_total, spine_fill
from mintflow.plans import volume
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming.common import (
    join_arrived, publish, read_batches, read_result, read_streams, roll_up, rollup_due, to_join, write_batch,
)

TABLES = ("block_events", "cctp_transactions", "message_events", "bridge_transfers", "swaps", "tx_messages", "transactions")
USDN_TABLES = ("block_events", "message_events", "bridge_transfers", "swaps", "tx_messages", "transactions")
CHANNELS = ["cctp", "ibc", "swap", "send"]
USDN_CHANNELS = ["swap", "mint", "burn", "vault", "send", "bridge"]
SPINE = "spine"
DELTA_SCHEMA = "date date, channel string, amount decimal(38,6), check string"


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None, rollup_every: int = 100,
) -> StreamingQuery:
    """USDC volume: the six USDC legs, all behind the success join, on the block-event days from the USDC start."""
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    facts = reduce(DataFrame.unionByName, [b(src, spec) for b in volume.USDC_LEGS.values()])
    return _start(spark, src, facts, None, CHANNELS, spec.usdc_start, out_root, checkpoint, "usdc_daily_vol_stream", rollup_every)


def start_usdn(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None, rollup_every: int = 100,
) -> StreamingQuery:
    """USDN volume: six legs, portal mints and burns without the success join, days from the USDN volume start."""
    src = read_streams(spark, {t: folders[t] for t in USDN_TABLES}, max_files_per_trigger)
    legs = {k: b(src, spec) for k, b in volume.USDN_LEGS.items()}
    checked = reduce(DataFrame.unionByName, [df for k, df in legs.items() if k not in volume.UNCHECKED_LEGS])
    unchecked = reduce(DataFrame.unionByName, [df for k, df in legs.items() if k in volume.UNCHECKED_LEGS])
    return _start(spark, src, checked, unchecked, USDN_CHANNELS, spec.usdn_vol_start, out_root, checkpoint, "usdn_daily_vol_stream", rollup_every)


def _start(
    spark: SparkSession, src, checked: DataFrame, unchecked: DataFrame | None, channels: list[str], spine_start,
    out_root: str, checkpoint: str, name: str, rollup_every: int,
) -> StreamingQuery:
    columns = ("date", "channel", "amount", "check")
    days = src.block_events.where(since(spine_start)).select(
        F.to_date("block_timestamp").alias("date"), F.lit(SPINE).alias("channel"),
        F.lit(None).cast("decimal(38,6)").alias("amount"), F.lit(None).cast("string").alias("check"))
    free = days if unchecked is None else unchecked.select(*columns).unionByName(days)
    rows = to_join(checked.select("tx_id", *columns), src.transactions, ["tx_id"], free)

    def emit(batch: DataFrame, batch_id: int) -> None:
        amount = F.when(F.col("check").isNotNull(), F.raise_error(F.col("check"))).otherwise(F.col("amount"))
        paired = join_arrived(spark, batch, out_root, batch_id, ["tx_id"], rollup_every)
        deltas = paired.groupBy("date", "channel").agg(F.sum(amount).alias("amount")).withColumn("check", F.lit(None).cast("string"))
        write_batch(deltas, out_root, "deltas", batch_id)
        upto = rollup_due(batch_id, rollup_every)
        if upto is not None:
            roll_up(spark, out_root, "deltas", DELTA_SCHEMA, upto, _sum_deltas)
        publish(_result(read_batches(spark, out_root, "deltas", DELTA_SCHEMA), channels), out_root)

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("date", "channel").agg(F.sum("amount").alias("amount")).withColumn("check", F.lit(None).cast("string"))


def _result(deltas: DataFrame, channels: list[str]) -> DataFrame:
    spine = deltas.where(F.col("channel") == SPINE).select("date").distinct()
    daily = channel_sums(deltas.where(F.col("channel") != SPINE), channels)
    filled = spine_fill(spine, daily, channels).withColumn("total", reduce(lambda a, b: a + b, [F.col(c) for c in channels]))
    filled = filled.withColumn("cumulative", running_total("total"))
    return filled.select(
        "date", *[tokens(F.col(c)).alias(f"{c}_volume") for c in channels],
        tokens(F.col("total")).alias("total_daily_volume"), tokens(F.col("cumulative")).alias("cumulative_volume"),
    )


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published USDC volume table, newest first."""
    df = read_result(spark, out_root)
    return df.orderBy(F.col("date").desc()) if df is not None else None
