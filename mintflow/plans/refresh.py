"""Incremental refresh of the daily supply tables.

The stored table keeps the exact running balance ``total_micro`` next to the
published columns.  A ``carry`` refresh recomputes the days from the last
stored date minus a lookback and continues the balance of the last day before
them, so it always equals a full build.  A ``restart`` refresh reproduces the
literal rule: only days after the stored maximum, with a running total that
restarts from zero.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from decimal import localcontext

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mintflow.functions.time import ts_literal
from mintflow.operators import writes
from mintflow.operators.quality import report_failures
from mintflow.plans import supply
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec


@dataclass(frozen=True)
class SupplySeries:
    facts: object
    kinds: tuple[str, ...]
    columns: list[str]


USDC = SupplySeries(supply.usdc_flow_facts, supply.USDC_KINDS, supply.USDC_SUPPLY_COLUMNS)
USDN = SupplySeries(supply.usdn_flow_facts, supply.USDN_KINDS, supply.USDN_SUPPLY_COLUMNS)


def _daily_flows(src: Sources, series: SupplySeries, spec: ChainSpec) -> DataFrame:
    return supply.daily_flows_micro(series.facts(src, spec), series.kinds)


def published(stored: DataFrame, series: SupplySeries) -> DataFrame:
    """The published columns of a stored series by date; a null or repeated date gives a warning."""
    report_failures("circulating supply", stored, unique=["date"], not_null=["date"])
    return stored.select(*series.columns).orderBy("date")


def refresh_supply(
    src: Sources, target: str, series: SupplySeries, spec: ChainSpec = HUB, lookback: int = 1, mode: str = "carry"
) -> DataFrame:
    """Refresh the stored daily supply at ``target``; returns the stored table after it.

    The sources are read from the first recomputed day on (the bound reaches the scan).
    """

    def flows_from(first: dt.date | None) -> DataFrame:
        return _daily_flows(src.within(start=ts_literal(first)) if first else src, series, spec)

    def first_days(first: dt.date) -> list[Row]:
        return flows_from(first).orderBy("date").limit(lookback + 2).collect()

    _refresh(src.spark, flows_from, first_days, target, series, lookback, mode, _newest(src.spark, target, lookback))
    return writes.read_table(src.spark, target)


def _newest(spark: SparkSession, target: str, lookback: int) -> list[Row] | None:
    """The newest ``lookback + 2`` stored days, latest first; None without a table.

    They hold the last date, all stored days of the recomputed range (at most
    ``lookback + 1``) and, when there is one, the day before it.
    """
    try:
        stored = writes.read_table(spark, target, newest=lookback + 2)
    except FileNotFoundError:
        return None
    return sorted(stored.collect(), key=lambda r: r["date"], reverse=True)


def _refresh(
    spark: SparkSession, flows_from: Callable[[dt.date | None], DataFrame], first_days: Callable[[dt.date], list[Row]],
    target: str, series: SupplySeries, lookback: int, mode: str, newest: list[Row] | None, spread: bool = True,
) -> bool:
    """One refresh with the daily flows from a given day on (None: all of them); tells whether it wrote anything.

    The flows of the first recomputed days, by ``first_days``, are compared with the stored
    ones.  Only days from the first difference on are written, each a partition of its own; a
    refresh that finds nothing new writes nothing.
    """
    if not newest:
        if mode == "restart" and newest is not None:
            return False
        full = supply.publish_supply(flows_from(None), series.kinds)
        writes.write_table(full.where(F.lit(False)) if mode == "restart" else full, target, "date")
        return True
    last = newest[0]["date"]
    if mode not in ("carry", "restart"):
        raise ValueError(f"unknown refresh mode {mode!r}")
    first = last - dt.timedelta(days=lookback) if mode == "carry" else last + dt.timedelta(days=1)
    stored = {r["date"]: [r[k] for k in series.kinds] for r in newest if r["date"] >= first}
    found = {r["date"]: [r[k] for k in series.kinds] for r in first_days(first)}
    if found == stored:
        return False
    changed = min(d for d in stored.keys() | found.keys() if stored.get(d) != found.get(d))
    opening = None
    if mode == "carry":
        before = [r["total_micro"] for r in newest if r["date"] < changed]
        opening = F.lit(before[0] if before else 0).cast(supply.MICRO)
    batch = supply.publish_supply(flows_from(changed), series.kinds, opening)
    writes.replace_partitions(batch, target, "date", emptied=stored.keys() - found.keys(), spread=spread)
    return True


def _newest_after(newest: list[Row], found: list[Row]) -> list[Row]:
    """The newest stored days after a refresh that found these sums from its first day on, balances included."""
    days = [r for r in newest if r["date"] < found[0]["date"]]
    with localcontext(prec=76):
        for r in found:
            days.insert(0, Row(**r.asDict(), total_micro=(days[0]["total_micro"] if days else 0) + r["net"]))
    return days[:3]


def replay_supply(
    src: Sources, target: str, series: SupplySeries, spec: ChainSpec = HUB, start: dt.date | None = None
) -> DataFrame:
    """Backfill by one carry refresh (lookback 1) for each day, in day order, over the flows until that day's end.

    Days run from ``start`` (default: the first flow day) to the last flow day, days
    without a flow included.  The sources are read once: their sums by day, one row
    each, are checkpointed, and every refresh takes its days from there.  A refresh
    continues the balance that the one before it stored, and most write a single row: they
    run without a shuffle.  After a stop, the run resumes from the last stored date:
    refreshing a day again gives the same table.
    """
    spark = src.spark
    daily = _daily_flows(src, series, spec).coalesce(1).checkpoint()
    sums = sorted(daily.where(F.col("date").isNotNull()).collect(), key=lambda r: r["date"])  # a short row for each day
    newest = _newest(spark, target, 1)
    if sums:
        day = newest[0]["date"] if newest else start or sums[0]["date"]
        while day <= sums[-1]["date"]:
            seen = sums[: bisect_right(sums, day, key=lambda r: r["date"])]

            def flows_from(first: dt.date | None) -> DataFrame:
                return daily.where(F.col("date").between(first or sums[0]["date"], day))

            def first_days(first: dt.date) -> list[Row]:
                return seen[bisect_left(seen, first, key=lambda r: r["date"]) :]

            if _refresh(spark, flows_from, first_days, target, series, 1, "carry", newest, False):
                found = first_days(newest[0]["date"] - dt.timedelta(days=1)) if newest else seen
                newest = _newest_after(newest or [], found) if found else []
            day += dt.timedelta(days=1)
    if newest is None:
        writes.write_table(supply.publish_supply(daily, series.kinds), target, "date")
    return writes.read_table(spark, target)
