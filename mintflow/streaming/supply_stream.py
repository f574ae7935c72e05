"""USDN daily supply kept current from streams of block and message events.

A streaming aggregation by day holds one row of micro-unit flows per day in
Spark's state store (no watermark: a late row updates its day).  Each
micro-batch hands the complete daily table, a few thousand rows at most, to
``foreachBatch``, which adds the running balance and publishes a new version
of the result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mintflow.plans import supply
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming.common import publish, read_result, read_streams

TABLES = ("block_events", "message_events")


def start_daily_supply(
    flows: DataFrame, kinds: tuple[str, ...], columns: Sequence[str], out_root: str, checkpoint: str, name: str,
) -> StreamingQuery:
    """Run a streaming daily-flow aggregation and publish the supply table after every micro-batch."""

    def emit(daily: DataFrame, batch_id: int) -> None:
        publish(supply.publish_supply(daily, kinds).select(*columns), out_root)

    return (
        flows.writeStream.outputMode("complete")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    flows = supply.daily_flows_micro(supply.usdn_flow_facts(src, spec), supply.USDN_KINDS)
    return start_daily_supply(flows, supply.USDN_KINDS, supply.USDN_SUPPLY_COLUMNS, out_root, checkpoint, "usdn_supply_stream")


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published USDN supply table, ascending by date."""
    df = read_result(spark, out_root)
    return df.orderBy("date") if df is not None else None
