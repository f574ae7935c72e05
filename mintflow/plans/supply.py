"""Circulating supply of both stablecoins: daily flows, running balances and a snapshot.

Flows are facts ``(date, kind, amount, check)`` in micro-units; each series is
one scan per source table and one aggregation by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.functions import json
from mintflow.functions.amounts import MICRO, checked, lenient, no_error, strip_quotes, tokens
from mintflow.functions.time import day, since
from mintflow.operators.daily import by_day, with_checked_amount
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

# --- USDC: mint and burn events under both names, lenient amounts, all history.


def usdc_flow_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """``(date, kind, amount, check)`` for every USDC mint or burn amount attribute.

    The amount is the JSON field ``amount`` of the attribute's coin object;
    anything unreadable is NULL and is ignored by the sums.
    """
    me = src.message_events
    mints = (spec.mint_event_old, spec.mint_event_new)
    burns = (spec.burn_event_old, spec.burn_event_new)
    kept = me.where(F.col("event_type").isin(*mints, *burns) & (F.col("attribute_key") == "amount"))
    parsed = json.with_doc(kept, "attribute_value", ("amount",), "block_timestamp", "event_type")
    return parsed.select(
        day().alias("date"),
        F.when(F.col("event_type").isin(*mints), F.lit("mint")).otherwise(F.lit("burn")).alias("kind"),
        lenient(json.scalar(json.field("doc", "amount"))).alias("amount"),
        no_error().alias("check"),
    )


def _daily_kind(facts: DataFrame, kind: str, out: str) -> DataFrame:
    kept = facts.where(F.col("kind") == kind)
    return kept.groupBy("date").agg(tokens(F.sum(with_checked_amount(kept))).alias(out))


def usdc_daily_mints(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDC minted; NULL on a day whose every amount was unreadable."""
    return _daily_kind(usdc_flow_facts(src, spec), "mint", "usdc_minted")


def usdc_daily_burns(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDC burned; NULL on a day whose every amount was unreadable."""
    return _daily_kind(usdc_flow_facts(src, spec), "burn", "usdc_burned")


# --- USDN: portal receipts and index updates (block events), portal sends
# (message events), strict amounts from the USDN start date.


def _strict_attribute(df: DataFrame, event: str, key: str, start: dt.date, kind: str) -> DataFrame:
    kept = df.where((F.col("event_type") == event) & (F.col("attribute_key") == key) & since(start))
    amount, error = checked(strip_quotes(F.col("attribute_value")), f"{event} {key}")
    return kept.select(day().alias("date"), F.lit(kind).alias("kind"), amount.alias("amount"), error.alias("check"))


def usdn_flow_facts(src: Sources, spec: ChainSpec = HUB, start: dt.date | None = None) -> DataFrame:
    """``(date, kind, amount, check)`` for USDN mints, burns and yield from ``start``."""
    start = start or spec.usdn_start
    be = src.block_events
    return (
        _strict_attribute(be, spec.portal_in_event, "amount", start, "mint")
        .unionByName(_strict_attribute(be, spec.index_event, "yield_accrued", start, "yield"))
        .unionByName(_strict_attribute(src.message_events, spec.portal_out_event, "amount", start, "burn"))
    )


def usdn_daily_mints(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN minted through the portal; a non-numeric amount fails the job."""
    facts = _strict_attribute(src.block_events, spec.portal_in_event, "amount", spec.usdn_start, "mint")
    return _daily_kind(facts, "mint", "usdn_minted")


def usdn_daily_burns(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN burned through the portal; a non-numeric amount fails the job."""
    facts = _strict_attribute(src.message_events, spec.portal_out_event, "amount", spec.usdn_start, "burn")
    return _daily_kind(facts, "burn", "usdn_burned")


def usdn_daily_yields(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN yield accrued; a non-numeric amount fails the job."""
    facts = _strict_attribute(src.block_events, spec.index_event, "yield_accrued", spec.usdn_start, "yield")
    return _daily_kind(facts, "yield", "usdn_yield")


# --- Daily balances.

USDC_SUPPLY_COLUMNS = ["date", "daily_minted", "daily_burned", "daily_net_flow", "total_circulating"]
USDN_SUPPLY_COLUMNS = ["date", "daily_minted", "daily_burned", "daily_yield", "daily_net_flow", "total_circulating"]


def _kind_sum(facts: DataFrame, kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, with_checked_amount(facts))), F.lit(0)).alias(kind)


def daily_flows_micro(facts: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """One row per day with any flow fact: zero-filled micro-unit sums per kind and the net.

    The net is mint + yield - burn over the kinds present.
    """
    daily = facts.groupBy("date").agg(*[_kind_sum(facts, k) for k in kinds])
    net = F.lit(0)
    for k in kinds:
        net = net - F.col(k) if k == "burn" else net + F.col(k)
    return daily.withColumn("net", net)


def publish_supply(flows: DataFrame, kinds: tuple[str, ...], opening: Column | None = None) -> DataFrame:
    """Micro-unit daily flows to the published supply columns, ascending by date.

    ``total_micro`` (the exact running balance) and the exact flows by kind are kept for
    incremental refreshes; ``opening`` is the balance carried in from before the first day.
    """
    total = F.sum("net").over(by_day())
    if opening is not None:
        total = total + opening
    names = {"mint": "daily_minted", "burn": "daily_burned", "yield": "daily_yield"}
    ordered = [k for k in ("mint", "burn", "yield") if k in kinds]
    return flows.withColumn("total_micro", total).select(
        "date",
        *[tokens(F.col(k)).alias(names[k]) for k in ordered],
        tokens(F.col("net")).alias("daily_net_flow"),
        tokens(F.col("total_micro")).alias("total_circulating"),
        "total_micro", *kinds,
    ).orderBy("date")


USDC_KINDS = ("mint", "burn")
USDN_KINDS = ("mint", "burn", "yield")


def usdc_supply_state(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """The USDC daily supply with its exact running balance ``total_micro``."""
    return publish_supply(daily_flows_micro(usdc_flow_facts(src, spec), USDC_KINDS), USDC_KINDS)


def usdn_supply_state(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """The USDN daily supply with its exact running balance ``total_micro``."""
    return publish_supply(daily_flows_micro(usdn_flow_facts(src, spec), USDN_KINDS), USDN_KINDS)


def usdc_circulating_supply_daily(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDC minted, burned, net flow and running circulating supply, full build."""
    return usdc_supply_state(src, spec).select(*USDC_SUPPLY_COLUMNS)


def usdn_circulating_supply(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN minted, burned, yield, net flow and running circulating supply, full build."""
    return usdn_supply_state(src, spec).select(*USDN_SUPPLY_COLUMNS)


# --- Snapshot.


def _as_of_column(as_of: dt.datetime | None) -> Column:
    """The instant ``as_of``; without a zone it is UTC, whatever the zone of the machine."""
    if as_of is None:
        return F.current_timestamp()
    utc = as_of if as_of.tzinfo is None else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(f"{utc.isoformat(sep=' ')}+00:00").cast("timestamp")


def usdc_circulating_supply(src: Sources, spec: ChainSpec = HUB, as_of: dt.datetime | None = None) -> DataFrame:
    """One row of all-time USDC minted, burned and outstanding, stamped ``as_of`` (default now).

    One scan and four conditional sums.  The sums are not zero-filled: an era
    without a counted amount makes its total and the supply NULL.
    """
    me = src.message_events
    names = (spec.mint_event_old, spec.mint_event_new, spec.burn_event_old, spec.burn_event_new)
    kept = me.where(F.col("event_type").isin(*names) & (F.col("attribute_key") == "amount"))
    kept = json.with_doc(kept, "attribute_value", ("amount",), "event_type")
    amount = lenient(json.scalar(json.field("doc", "amount")))
    sums = kept.groupBy().agg(*[F.sum(F.when(F.col("event_type") == n, amount)).alias(f"s{i}") for i, n in enumerate(names)])
    minted = F.col("s0") + F.col("s1")
    burned = F.col("s2") + F.col("s3")
    return sums.select(
        _as_of_column(as_of).alias("updated_at"),
        tokens(minted).alias("total_minted"),
        tokens(burned).alias("total_burned"),
        tokens(minted - burned).alias("circulating_supply"),
    )


def usdc_supply_reconcile(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Snapshot supply against the last running total of the daily series.

    Both one-row results are stacked and folded by one global aggregate.
    """
    snap = usdc_circulating_supply(src, spec).select(
        F.col("circulating_supply").alias("snapshot_supply"), F.lit(None).cast("double").alias("daily_supply")
    )
    last = usdc_circulating_supply_daily(src, spec).groupBy().agg(
        F.max_by("total_circulating", "date").alias("daily_supply")
    ).select(F.lit(None).cast("double").alias("snapshot_supply"), "daily_supply")
    both = snap.unionByName(last).groupBy().agg(
        F.max("snapshot_supply").alias("snapshot_supply"), F.max("daily_supply").alias("daily_supply")
    )
    return both.withColumn("difference", F.col("snapshot_supply") - F.col("daily_supply"))
