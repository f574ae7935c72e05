"""USDC daily supply kept current from a stream of message events.

Mint and burn amount attributes (old and new event names) are summed per day
by a streaming aggregation that keeps one row of micro-unit flows per day in
the state store; no watermark, so a late event updates its day.  After every
micro-batch the complete daily table gets its running balance and is
published as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mintflow.plans import supply
from mintflow.spec import HUB, ChainSpec
from mintflow.streaming.common import read_result, read_streams
from mintflow.streaming.supply_stream import start_daily_supply

TABLES = ("message_events",)


def start(
    spark: SparkSession, folders: dict[str, str], out_root: str, checkpoint: str,
    spec: ChainSpec = HUB, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = read_streams(spark, {t: folders[t] for t in TABLES}, max_files_per_trigger)
    flows = supply.daily_flows_micro(supply.usdc_flow_facts(src, spec), supply.USDC_KINDS)
    return start_daily_supply(flows, supply.USDC_KINDS, supply.USDC_SUPPLY_COLUMNS, out_root, checkpoint, "usdc_supply_stream")


def result(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The latest published USDC supply table, ascending by date."""
    df = read_result(spark, out_root)
    return df.orderBy("date") if df is not None else None
