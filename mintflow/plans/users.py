"""Daily active, new and cumulative users of both stablecoins.

An activity leg yields ``(activity_date, user_address)`` rows, duplicates
kept.  The marts read each source table once (legs on the same table share a
scan through ``explode``), keep non-null addresses, join ``transactions``
once and count distinct users in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.functions import json
from mintflow.functions.amounts import strip_quotes
from mintflow.functions.time import day, since
from mintflow.operators.success import join_successful
from mintflow.operators.users import active_new_cumulative, approx_active
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec



def _home(col: str, spec: ChainSpec) -> Column:
    return F.col(col).isNotNull() & F.col(col).startswith(spec.home_prefix)


def _out(df: DataFrame, address: Column, keys: tuple[str, ...] = ("tx_id",)) -> DataFrame:
    return df.select(*keys, day().alias("date"), address.alias("address"))


def _publish(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("date").alias("activity_date"), F.col("address").alias("user_address"))


# --- Leg predicates, shared by the single-leg queries and the marts.


def _usdc_bridge(spec: ChainSpec) -> Column:
    return (F.col("token_denom") == spec.usdc_denom) & since(spec.usdc_start)


def _usdc_cctp_in(spec: ChainSpec) -> Column:
    return (F.col("dst_domain") == spec.home_domain) & (F.col("token_denom") == spec.usdc_denom) & F.col("receiver").isNotNull()


def _usdc_cctp_out(spec: ChainSpec) -> Column:
    return (F.col("src_domain") == spec.home_domain) & (F.col("token_denom") == spec.cctp_out_denom) & F.col("sender").isNotNull()


def _either_side(spec_denom: str) -> Column:
    return (F.col("token_denom_in") == spec_denom) | (F.col("token_denom_out") == spec_denom)


MESSAGE_FIELDS = ("signer", "from_address", "to_address", "amount")


def _with_doc(df: DataFrame, *keep: str) -> DataFrame:
    """Keep columns plus ``doc``: the message's fields of interest, parsed once."""
    return json.with_doc(df, "message", MESSAGE_FIELDS, *keep)


def _msg(name: str) -> Column:
    return json.scalar(json.field("doc", name))


def _first_coin_denom() -> Column:
    return json.scalar(json.field("doc", "amount"), "$[0].denom")


def _usdn_signer_types(spec: ChainSpec) -> tuple[str, ...]:
    return (spec.transfer_msg, spec.lock_msg, spec.unlock_msg, spec.claim_msg)


def _has_usdn_coins(spec: ChainSpec) -> Column:
    return F.exists(json.items(json.field("doc", "amount")), lambda c: json.scalar(c, "$.denom") == spec.usdn_denom)


# --- USDC legs (each keeps facts of successful transactions, once per matching row).


def usdc_act_bridge_sender(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.bridge_transfers.where(_usdc_bridge(spec) & _home("sender", spec))
    return _publish(join_successful(_out(kept, F.col("sender")), src.transactions))


def usdc_act_bridge_receiver(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.bridge_transfers.where(_usdc_bridge(spec) & _home("receiver", spec))
    return _publish(join_successful(_out(kept, F.col("receiver")), src.transactions))


def usdc_act_cctp_in(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.cctp_transactions.where(since(spec.usdc_start) & _usdc_cctp_in(spec))
    return _publish(join_successful(_out(kept, F.col("receiver")), src.transactions))


def usdc_act_cctp_out(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.cctp_transactions.where(since(spec.usdc_start) & _usdc_cctp_out(spec))
    return _publish(join_successful(_out(kept, F.col("sender")), src.transactions))


def usdc_act_mint_burn(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Signers of the chain's own mint and burn messages; the newer names do not count."""
    kept = src.tx_messages.where(since(spec.usdc_start) & F.col("message_type").isin(spec.mint_msg_old, spec.burn_msg_old))
    return _publish(join_successful(_out(_with_doc(kept, "tx_id", "block_timestamp"), _msg("signer")), src.transactions))


def usdc_act_send(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Senders of bank sends whose first coin is USDC."""
    kept = _with_doc(src.tx_messages.where(since(spec.usdc_start) & (F.col("message_type") == spec.send_msg)),
                     "tx_id", "block_timestamp")
    facts = kept.select("tx_id", day().alias("date"), _first_coin_denom().alias("d0"), _msg("from_address").alias("address"))
    facts = facts.where(F.col("d0") == spec.usdc_denom).drop("d0")
    return _publish(join_successful(facts, src.transactions))


def usdc_act_swap(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.swaps.where(since(spec.usdc_start) & _either_side(spec.usdc_denom) & _home("sender", spec))
    return _publish(join_successful(_out(kept, F.col("sender")), src.transactions))


# --- USDN legs.


def usdn_act_bridge_sender(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.bridge_transfers.where((F.col("token_denom") == spec.usdn_denom) & since(spec.usdn_start) & F.col("sender").isNotNull())
    return _publish(_out(kept, F.col("sender")))


def usdn_act_bridge_receiver(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.bridge_transfers.where((F.col("token_denom") == spec.usdn_denom) & since(spec.usdn_start) & F.col("receiver").isNotNull())
    return _publish(_out(kept, F.col("receiver")))


def usdn_act_swap(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    kept = src.swaps.where(since(spec.usdn_start) & _either_side(spec.usdn_denom) & F.col("sender").isNotNull())
    return _publish(_out(kept, F.col("sender")))


def usdn_act_portal(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Portal receipt recipients, quotes removed."""
    kept = src.block_events.where(
        (F.col("event_type") == spec.portal_in_event) & (F.col("attribute_key") == "recipient") & since(spec.usdn_start)
    )
    return _publish(kept.select(day().alias("date"), strip_quotes(F.col("attribute_value")).alias("address")))


_TX_HEIGHT = ("tx_id", "block_height")


def usdn_act_signer(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Signers of portal transfers, vault locks and unlocks and yield claims; success on (tx_id, block_height)."""
    kept = src.tx_messages.where(since(spec.usdn_start) & F.col("message_type").isin(*_usdn_signer_types(spec)))
    facts = _out(_with_doc(kept, *_TX_HEIGHT, "block_timestamp"), _msg("signer"), _TX_HEIGHT)
    return _publish(join_successful(facts, src.transactions, _TX_HEIGHT))


def _usdn_send_coin_rows(src: Sources, spec: ChainSpec, field: str) -> DataFrame:
    kept = _with_doc(src.tx_messages.where(since(spec.usdn_start) & (F.col("message_type") == spec.send_msg)),
                     *_TX_HEIGHT, "block_timestamp")
    msgs = kept.select(*_TX_HEIGHT, day().alias("date"), _msg(field).alias("address"), json.items(json.field("doc", "amount")).alias("coins"))
    coins = msgs.select(*_TX_HEIGHT, "date", "address", F.explode("coins").alias("coin"))
    coins = coins.where(json.scalar(F.col("coin"), "$.denom") == spec.usdn_denom).drop("coin")
    return join_successful(coins, src.transactions, _TX_HEIGHT)


def usdn_act_send_from(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Senders of bank sends, one row per USDN coin."""
    return _publish(_usdn_send_coin_rows(src, spec, "from_address"))


def usdn_act_send_to(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Receivers of bank sends, one row per USDN coin."""
    return _publish(_usdn_send_coin_rows(src, spec, "to_address"))


# --- Marts: one scan per table, one success semi join.


def _by(channel: str | Column, address: Column | str) -> Column:
    """An address and the leg by which it counts."""
    return F.struct((F.lit(channel) if isinstance(channel, str) else channel).alias("channel"), (F.col(address) if isinstance(address, str) else address).alias("address"))


def usdc_activity_facts(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """``(tx_id, date, channel, address)`` of all seven USDC legs on home addresses, before the success check."""
    bridge = src.bridge_transfers.where(_usdc_bridge(spec)).select(
        "tx_id", day().alias("date"), F.inline(F.array(_by("bridge_sender", "sender"), _by("bridge_receiver", "receiver"))))
    cctp = src.cctp_transactions.where(since(spec.usdc_start) & (_usdc_cctp_in(spec) | _usdc_cctp_out(spec))).select(
        "tx_id", day().alias("date"), F.inline(F.array(
            _by("cctp_in", F.when(_usdc_cctp_in(spec), F.col("receiver"))), _by("cctp_out", F.when(_usdc_cctp_out(spec), F.col("sender"))))))
    msgs = _with_doc(src.tx_messages.where(
        since(spec.usdc_start) & F.col("message_type").isin(spec.mint_msg_old, spec.burn_msg_old, spec.send_msg)),
        "tx_id", "block_timestamp", "message_type")
    is_send = F.col("message_type") == spec.send_msg
    messages = msgs.select(
        "tx_id", day().alias("date"), F.when(is_send, "send").otherwise("mint_burn").alias("channel"),
        F.when(~is_send, _msg("signer"))
        .when(_first_coin_denom() == spec.usdc_denom, _msg("from_address")).alias("address"))
    swaps = src.swaps.where(since(spec.usdc_start) & _either_side(spec.usdc_denom)).select(
        "tx_id", day().alias("date"), F.lit("swap").alias("channel"), F.col("sender").alias("address"))
    return reduce(DataFrame.unionByName, [bridge, cctp, messages, swaps]).where(_home("address", spec))


def usdc_activity(src: Sources, transactions: DataFrame, spec: ChainSpec = HUB) -> DataFrame:
    """``(date, channel, address)`` of all seven USDC legs: home addresses of successful ``transactions``."""
    # An inner join (not a semi join, which the optimizer would push below the
    # union, once per source) keeps one join against transactions; the distinct
    # that follows absorbs the rows a repeated transaction adds.
    return join_successful(usdc_activity_facts(src, spec), transactions).select("date", "channel", "address")


def usdc_activity_pairs(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Kept ``(date, address)`` pairs of all seven USDC legs."""
    return usdc_activity(src, src.transactions, spec).select("date", "address")


def usdn_activity_facts(src: Sources, spec: ChainSpec = HUB) -> tuple[DataFrame, DataFrame]:
    """The USDN legs on any non-null address: those without a success check as ``(date, channel, address)``, and messages.

    Messages carry ``tx_id`` and ``block_height``, on which they must match a successful transaction.
    """
    start = since(spec.usdn_start)
    bridge = src.bridge_transfers.where((F.col("token_denom") == spec.usdn_denom) & start).select(
        day().alias("date"), F.inline(F.array(_by("bridge_sender", "sender"), _by("bridge_receiver", "receiver"))))
    swaps = src.swaps.where(start & _either_side(spec.usdn_denom)).select(
        day().alias("date"), F.lit("swap").alias("channel"), F.col("sender").alias("address"))
    portal = src.block_events.where(
        (F.col("event_type") == spec.portal_in_event) & (F.col("attribute_key") == "recipient") & start
    ).select(day().alias("date"), F.lit("portal").alias("channel"), strip_quotes(F.col("attribute_value")).alias("address"))
    msgs = _with_doc(src.tx_messages.where(start & F.col("message_type").isin(*_usdn_signer_types(spec), spec.send_msg)),
                     *_TX_HEIGHT, "block_timestamp", "message_type")
    addresses = (
        F.when(F.col("message_type") != spec.send_msg, F.array(_by("signer", _msg("signer"))))
        .when(_has_usdn_coins(spec), F.array(_by("send_from", _msg("from_address")), _by("send_to", _msg("to_address"))))
    )
    messages = msgs.select(*_TX_HEIGHT, day().alias("date"), F.inline(addresses))
    pairs = reduce(DataFrame.unionByName, [bridge, swaps, portal])
    return pairs.where(F.col("address").isNotNull()), messages.where(F.col("address").isNotNull())


def usdn_activity(src: Sources, transactions: DataFrame, spec: ChainSpec = HUB) -> DataFrame:
    """``(date, channel, address)`` of all seven USDN legs: any non-null address, messages of successful ``transactions``."""
    pairs, messages = usdn_activity_facts(src, spec)
    return pairs.unionByName(join_successful(messages, transactions, _TX_HEIGHT).select("date", "channel", "address"))


def usdn_activity_pairs(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Kept ``(date, address)`` pairs of all seven USDN legs."""
    return usdn_activity(src, src.transactions, spec).select("date", "address")


def usdc_dau(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily active, new and cumulative USDC users on home addresses, newest first."""
    return active_new_cumulative(usdc_activity_pairs(src, spec))


def usdn_dau(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily active, new and cumulative USDN users from the USDN start, any prefix, newest first."""
    return active_new_cumulative(usdn_activity_pairs(src, spec))


def usdc_dau_approx(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Estimated daily active USDC users on the same days as the exact series."""
    return approx_active(usdc_activity_pairs(src, spec))


def usdn_dau_approx(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Estimated daily active USDN users on the same days as the exact series."""
    return approx_active(usdn_activity_pairs(src, spec))
