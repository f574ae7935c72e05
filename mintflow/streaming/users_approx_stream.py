"""Approximate daily active USDC users kept current from streams, with mergeable sketches.

The seven USDC legs are read as streams and joined to successful ``transactions``
in whichever order they arrive.  Each micro-batch turns its
``(date, address)`` pairs into one HyperLogLog sketch per day and stores the
sketches under its batch id.  Sketches of the same day merge by union, so
rollups union the stored sketches per day and the published table is the
estimate of each day's union: a late row only adds its address to its day's
sketch, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mintflow.operators.users import day_sketches
from mintflow.plans import users
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming.common import (
    join_arrived, publish, read_batches, read_result, read_streams, roll_up, rollup_due, to_join, write_batch,
)

TABLES = ("bridge_transfers", "cctp_transactions", "tx_messages", "swaps", "transactions")
SKETCH_SCHEMA = "date date, sketch binary"


def _merge(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))


def _result(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("daily_active_users_approx"))


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None, rollup_every: int = 100,
) -> StreamingQuery:
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    rows = to_join(users.usdc_activity_facts(src, spec).drop("channel"), src.transactions, ["tx_id"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        pairs = join_arrived(spark, batch, out_root, batch_id, ["tx_id"], rollup_every)
        write_batch(day_sketches(pairs), out_root, "sketches", batch_id)
        upto = rollup_due(batch_id, rollup_every)
        if upto is not None:
            roll_up(spark, out_root, "sketches", SKETCH_SCHEMA, upto, _merge)
        publish(_result(read_batches(spark, out_root, "sketches", SKETCH_SCHEMA)), out_root)

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .queryName("usdc_dau_approx_stream")
        .start()
    )


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published estimates, newest first."""
    df = read_result(spark, out_root)
    return df.orderBy(F.col("date").desc()) if df is not None else None
