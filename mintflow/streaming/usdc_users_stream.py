"""Daily active, new and cumulative USDC users kept current from streams of chain facts.

The seven USDC legs read as streams give home-address ``(date, address)``
pairs; they count once their successful transaction has arrived, too.
Each micro-batch is folded into the stored pair, first-day and delta tables
exactly as for USDN users (see :mod:`mintflow.streaming.users_stream`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mintflow.plans import users
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming import users_stream
from mintflow.streaming.common import read_streams, to_join

TABLES = ("bridge_transfers", "cctp_transactions", "tx_messages", "swaps", "transactions")


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None, rollup_every: int = 100,
) -> StreamingQuery:
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    rows = to_join(users.usdc_activity_facts(src, spec).drop("channel"), src.transactions, ["tx_id"])
    return users_stream.start_pairs(spark, rows, ["tx_id"], out_root, checkpoint, "usdc_dau_stream", rollup_every)


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published USDC user table, newest first."""
    return users_stream.result(spark, out_root)
