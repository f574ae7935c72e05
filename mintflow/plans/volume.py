"""Daily volume by channel for both stablecoins.

Each leg is a set of facts ``(tx_id, date, channel, amount, check)`` in
micro-units.  A leg's own query sums its facts per day; a mart unions every
leg that needs a successful transaction, joins ``transactions`` once, sums all
channels in one aggregation and attaches the result to the block-event day
spine.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintflow.functions import json
from mintflow.functions.amounts import checked, digits_only, micro, no_error, strip_quotes, tokens
from mintflow.functions.time import between, day, since, ts_literal
from mintflow.operators.daily import channel_sums, daily_sum, running_total, spine_fill
from mintflow.operators.success import join_successful
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

FACT_COLUMNS = ["tx_id", "date", "channel", "amount", "check"]


def _facts(df: DataFrame, channel: str, amount, check=None) -> DataFrame:
    return df.select(
        F.col("tx_id"),
        day().alias("date"),
        F.lit(channel).alias("channel"),
        amount.alias("amount"),
        (check if check is not None else no_error()).alias("check"),
    )


# --- USDC legs (all need a successful transaction).


def usdc_cctp_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """CCTP transfers from the cut-over: inbound USDC or outbound token, between two domains."""
    c = src.cctp_transactions
    inbound = (F.col("dst_domain") == spec.home_domain) & (F.col("token_denom") == spec.usdc_denom)
    outbound = (F.col("src_domain") == spec.home_domain) & (F.col("token_denom") == spec.cctp_out_denom)
    kept = c.where(since(spec.cctp_cutover) & (F.col("src_domain") != F.col("dst_domain")) & (inbound | outbound))
    return _facts(kept, "cctp", micro(F.col("token_amount")))


def usdc_cctp_legacy_in_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Inbound CCTP before the cut-over, from mint-and-withdraw events whose unquoted amount is all digits."""
    me = src.message_events
    value = strip_quotes(F.col("attribute_value"))
    kept = me.where(
        (F.col("event_type") == spec.cctp_mint_event)
        & (F.col("attribute_key") == "amount")
        & between(spec.usdc_start, spec.cctp_cutover)
        & value.rlike(r"^[0-9]+\z")
    )
    return _facts(kept, "cctp", digits_only(value))


def usdc_cctp_legacy_out_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Outbound CCTP before the cut-over."""
    c = src.cctp_transactions
    kept = c.where(
        between(spec.usdc_start, spec.cctp_cutover)
        & (F.col("src_domain") == spec.home_domain)
        & (F.col("dst_domain") != spec.home_domain)
        & (F.col("token_denom") == spec.cctp_out_denom)
    )
    return _facts(kept, "cctp", micro(F.col("token_amount")))


def usdc_ibc_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """IBC transfers of USDC touching a home address; self-transfers and a NULL party drop."""
    b = src.bridge_transfers
    home = F.col("sender").startswith(spec.home_prefix) | F.col("receiver").startswith(spec.home_prefix)
    kept = b.where(
        since(spec.usdc_start)
        & (F.col("protocol") == "ibc")
        & (F.col("token_denom") == spec.usdc_denom)
        & home
        & (F.col("sender") != F.col("receiver"))
    )
    return _facts(kept, "ibc", micro(F.col("token_amount")))


def usdc_swap_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Swaps with USDC on either side, measured on the USDC side (input wins)."""
    s = src.swaps
    d = spec.usdc_denom
    kept = s.where(since(spec.usdc_start) & ((F.col("token_denom_in") == d) | (F.col("token_denom_out") == d)))
    amount = (
        F.when(F.col("token_denom_in") == d, F.col("token_amount_in"))
        .when(F.col("token_denom_out") == d, F.col("token_amount_out"))
        .otherwise(F.lit(0))
    )
    return _facts(kept, "swap", micro(amount))


def _send_messages(src: Sources, spec: ChainSpec, start: dt.date) -> DataFrame:
    m = src.tx_messages
    kept = m.where((F.col("message_type") == spec.send_msg) & since(start))
    doc = json.with_doc(kept, "message", ("from_address", "to_address", "amount"), "tx_id", "block_height", "block_timestamp")
    return doc.select(
        "tx_id",
        "block_height",
        "block_timestamp",
        json.scalar(json.field("doc", "from_address")).alias("from_address"),
        json.scalar(json.field("doc", "to_address")).alias("to_address"),
        json.items(json.field("doc", "amount")).alias("coins"),
        F.coalesce(json.is_non_array(json.field("doc", "amount")), F.lit(False)).alias("non_array"),
    )


def usdc_send_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """USDC coins of bank sends between two distinct home addresses.

    Strict: an ``amount`` that is not an array, or a USDC coin amount that is
    not a number, fails the job once the message survives the success join.
    """
    sends = _send_messages(src, spec, spec.usdc_start)
    p = spec.home_prefix
    kept = sends.where(
        F.col("from_address").startswith(p)
        & F.col("to_address").startswith(p)
        & (F.col("from_address") != F.col("to_address"))
    )
    # A non-array amount becomes one marker element, so that the failure
    # surfaces for this message after the join.
    elements = F.when(F.col("non_array"), F.array(F.lit(None).cast("variant"))).otherwise(F.col("coins"))
    coins = kept.select("tx_id", "block_timestamp", "non_array", F.explode(elements).alias("coin"))
    coins = coins.where(F.col("non_array") | (json.scalar(F.col("coin"), "$.denom") == spec.usdc_denom))
    amount, error = checked(json.scalar(F.col("coin"), "$.amount"), "bank send coin")
    check = F.when(F.col("non_array"), F.lit("bank send: amount is not an array")).otherwise(error)
    return _facts(coins, "send", amount, check)


USDC_LEGS = {
    "usdc_vol_cctp": usdc_cctp_facts,
    "usdc_vol_cctp_legacy_in": usdc_cctp_legacy_in_facts,
    "usdc_vol_cctp_legacy_out": usdc_cctp_legacy_out_facts,
    "usdc_vol_ibc": usdc_ibc_facts,
    "usdc_vol_swap": usdc_swap_facts,
    "usdc_vol_send": usdc_send_facts,
}


# --- USDN legs.


def usdn_swap_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Swaps with USDN on either side, always measured on the input amount."""
    s = src.swaps
    d = spec.usdn_denom
    kept = s.where(since(spec.usdn_vol_start) & ((F.col("token_denom_in") == d) | (F.col("token_denom_out") == d)))
    return _facts(kept, "swap", micro(F.col("token_amount_in")))


def _strict_event_facts(df: DataFrame, event: str, start: dt.date, channel: str) -> DataFrame:
    kept = df.where((F.col("event_type") == event) & (F.col("attribute_key") == "amount") & since(start))
    amount, error = checked(strip_quotes(F.col("attribute_value")), event)
    return kept.select(
        F.lit(None).cast("string").alias("tx_id"), day().alias("date"), F.lit(channel).alias("channel"),
        amount.alias("amount"), error.alias("check"),
    )


def usdn_mint_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Portal receipts (block events); no success check; strict amounts."""
    return _strict_event_facts(src.block_events, spec.portal_in_event, spec.usdn_vol_start, "mint")


def usdn_burn_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Portal sends (message events); no success check; strict amounts."""
    return _strict_event_facts(src.message_events, spec.portal_out_event, spec.usdn_vol_start, "burn")


def usdn_vault_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Vault locks and unlocks, both positive; the scalar ``amount`` is strict, a missing one ignored."""
    m = src.tx_messages
    kept = m.where(F.col("message_type").isin(spec.lock_msg, spec.unlock_msg) & since(spec.usdn_vol_start))
    kept = json.with_doc(kept, "message", ("amount",), "tx_id", "block_timestamp")
    amount, error = checked(json.scalar(json.field("doc", "amount")), "vault message")
    return _facts(kept, "vault", amount, error)


def usdn_send_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """USDN coins of bank sends, any addresses; a non-array ``amount`` gives no coin."""
    sends = _send_messages(src, spec, spec.usdn_vol_start)
    coins = sends.select("tx_id", "block_timestamp", F.explode("coins").alias("coin"))
    coins = coins.where(json.scalar(F.col("coin"), "$.denom") == spec.usdn_denom)
    amount, error = checked(json.scalar(F.col("coin"), "$.amount"), "bank send coin")
    return _facts(coins, "send", amount, error)


def usdn_bridge_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """USDN bridge transfers over any protocol, any parties."""
    b = src.bridge_transfers
    kept = b.where((F.col("token_denom") == spec.usdn_denom) & since(spec.usdn_vol_start))
    return _facts(kept, "bridge", micro(F.col("token_amount")))


USDN_LEGS = {
    "usdn_vol_swap": usdn_swap_facts,
    "usdn_vol_mint": usdn_mint_facts,
    "usdn_vol_burn": usdn_burn_facts,
    "usdn_vol_vault": usdn_vault_facts,
    "usdn_vol_send": usdn_send_facts,
    "usdn_vol_bridge": usdn_bridge_facts,
}
# Legs counted without a success check.
UNCHECKED_LEGS = {"usdn_vol_mint", "usdn_vol_burn"}


def leg_volume(src: Sources, leg: str, spec: ChainSpec = HUB) -> DataFrame:
    """One leg's ``(date, volume)``: its facts, the success join where it needs one, a daily sum."""
    builder = USDC_LEGS.get(leg) or USDN_LEGS[leg]
    facts = builder(src, spec)
    if leg not in UNCHECKED_LEGS:
        facts = join_successful(facts, src.transactions)
    return daily_sum(facts, "volume")


# --- Day spine and marts.


def block_event_days(src: Sources, start: dt.date | dt.datetime | None = None, spec: ChainSpec = HUB) -> DataFrame:
    """Distinct UTC days with at least one block event from ``start``; no calendar filling."""
    return src.days("block_events", start or spec.usdc_start)


USDC_CHANNELS = ["cctp", "ibc", "swap", "send"]
USDN_CHANNELS = ["swap", "mint", "burn", "vault", "send", "bridge"]


def volume_series(spine: DataFrame, sums: DataFrame, channels: list[str]) -> DataFrame:
    """Micro-unit ``sums(date, ...)`` by channel on the day spine, published with daily and running totals, newest first."""
    filled = spine_fill(spine, sums, channels).withColumn("total", reduce(lambda a, b: a + b, [F.col(c) for c in channels]))
    return filled.withColumn("cumulative", running_total("total")).select(
        "date", *[tokens(F.col(c)).alias(f"{c}_volume") for c in channels],
        tokens(F.col("total")).alias("total_daily_volume"), tokens(F.col("cumulative")).alias("cumulative_volume"),
    ).orderBy(F.col("date").desc())


USDC_VOLUME_COLUMNS = ["date", "cctp_volume", "ibc_volume", "swap_volume", "send_volume", "total_daily_volume", "cumulative_volume"]
USDN_VOLUME_COLUMNS = [
    "date", "swap_volume", "mint_volume", "burn_volume", "vault_volume", "send_volume", "bridge_volume",
    "total_daily_volume", "cumulative_volume",
]


def usdc_volume_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """The facts of all USDC legs, before the success check that each of them needs."""
    return reduce(DataFrame.unionByName, [b(src, spec) for b in USDC_LEGS.values()])


def usdn_volume_facts(src: Sources, spec: ChainSpec = HUB) -> tuple[DataFrame, DataFrame]:
    """The facts of the USDN legs that need a successful transaction, and of those that don't."""
    checked_legs = [b(src, spec) for k, b in USDN_LEGS.items() if k not in UNCHECKED_LEGS]
    unchecked_legs = [b(src, spec) for k, b in USDN_LEGS.items() if k in UNCHECKED_LEGS]
    return reduce(DataFrame.unionByName, checked_legs), reduce(DataFrame.unionByName, unchecked_legs)


def usdc_volume_sums(src: Sources, transactions: DataFrame, spec: ChainSpec = HUB) -> DataFrame:
    """Exact USDC volume by day and channel, for facts of successful ``transactions``."""
    return channel_sums(join_successful(usdc_volume_facts(src, spec), transactions), USDC_CHANNELS)


def usdn_volume_sums(src: Sources, transactions: DataFrame, spec: ChainSpec = HUB) -> DataFrame:
    """Exact USDN volume by day and channel; mints and burns need no transaction."""
    checked_facts, unchecked_facts = usdn_volume_facts(src, spec)
    return channel_sums(join_successful(checked_facts, transactions).select(*FACT_COLUMNS).unionByName(unchecked_facts), USDN_CHANNELS)


def usdc_daily_vol(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDC volume by channel on the block-event day spine, newest first."""
    src = src.within(start=ts_literal(spec.usdc_start))
    return volume_series(block_event_days(src, spec.usdc_start, spec), usdc_volume_sums(src, src.transactions, spec), USDC_CHANNELS)


def usdn_daily_vol(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN volume by channel on the block-event day spine from the USDN volume start, newest first."""
    src = src.within(start=ts_literal(spec.usdn_vol_start))
    return volume_series(block_event_days(src, spec.usdn_vol_start, spec), usdn_volume_sums(src, src.transactions, spec), USDN_CHANNELS)


def bank_send_coins(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Bank sends flattened to one row per coin; unreadable or non-array amounts give none."""
    m = src.tx_messages.where(F.col("message_type") == spec.send_msg)
    parsed = json.with_doc(m, "message", ("from_address", "to_address", "amount"), "tx_id", "msg_index", "block_timestamp")
    msgs = parsed.select(
        "tx_id", "msg_index", "block_timestamp",
        json.scalar(json.field("doc", "from_address")).alias("from_address"),
        json.scalar(json.field("doc", "to_address")).alias("to_address"),
        json.items(json.field("doc", "amount")).alias("coins"),
    )
    coins = msgs.select("*", F.posexplode("coins").alias("coin_index", "coin"))
    return coins.select(
        "tx_id", "msg_index", F.col("coin_index").cast("int").alias("coin_index"), "block_timestamp",
        "from_address", "to_address",
        json.text(F.col("coin"), "$.denom").alias("denom"), json.text(F.col("coin"), "$.amount").alias("amount"),
    )
