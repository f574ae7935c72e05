"""Where funds of given addresses can have gone, through any number of later transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintflow.functions.amounts import tokens

BEFORE_ALL = "0001-01-01 00:00:00"


def _busiest_sender(moves: DataFrame) -> DataFrame:
    """The sender of most transfers; of several, the smallest text."""
    return moves.groupBy(F.col("sender").alias("address")).count().orderBy(F.desc("count"), "address").limit(1).select("address")


def usdc_fund_trace(ledger: DataFrame, seeds: Sequence[str] | None = None) -> DataFrame:
    """``(address, first_reached, direct, exposure)`` for every address that USDC of the ``seeds`` can have reached.

    Money moves on only after it has arrived: an address is reached at the earliest
    transfer from one reached strictly before.  ``direct`` tells whether a seed paid it
    itself.  ``exposure`` sums all it got from reached addresses, an upper bound, as
    funds aren't split.  Without ``seeds`` the trace starts at the busiest sender.

    Each round follows only the addresses reached, or reached earlier, in the round
    before, so a transfer meets one row at most; rounds go on until nothing changes.
    """
    moves = ledger.where("token = 'USDC' and sender <> receiver").select(
        "sender", "receiver", F.col("block_timestamp").alias("at"), "amount_micro").checkpoint()
    if seeds is None:
        start = _busiest_sender(moves).checkpoint()
    else:
        start = ledger.sparkSession.createDataFrame([(s,) for s in sorted(set(seeds))], "address string")
    reached = news = start.withColumn("since", F.lit(BEFORE_ALL).cast("timestamp_ntz"))
    while not news.isEmpty():
        arrivals = _from_reached(moves, news).groupBy(F.col("receiver").alias("address")).agg(F.min("at").alias("found"))
        news = (
            arrivals.join(reached, "address", "left").where("since is null or found < since")
            .select("address", F.col("found").alias("since")).checkpoint()
        )
        reached = reached.unionByName(news).groupBy("address").agg(F.min("since").alias("since")).checkpoint()
    is_seed = F.col("since") == F.lit(BEFORE_ALL).cast("timestamp_ntz")
    return (
        _from_reached(moves, reached).groupBy(F.col("receiver").alias("address"))
        .agg(F.min("at").alias("first_reached"), F.max(is_seed).alias("direct"), tokens(F.sum(F.col("amount_micro").cast("decimal(38,0)"))).alias("exposure"))
        .join(start, "address", "left_anti")
    )


def _from_reached(moves: DataFrame, reached: DataFrame) -> DataFrame:
    """Transfers whose sender was reached strictly before them."""
    return moves.join(reached.withColumnRenamed("address", "sender"), "sender").where("at > since")
