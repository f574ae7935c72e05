"""Where transferred money goes: what each outside chain holds, and how much of the volume is organic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintflow.functions.amounts import strip_quotes, tokens
from mintflow.functions.time import day, ts_literal
from mintflow.plans.ledger import in_successful, transfers
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

EXACT = "decimal(38,0)"


def _early_cctp_inflows(src: Sources, spec: ChainSpec) -> DataFrame:
    """CCTP mints before the cut-over, which only events show, with the domain that their message came from."""
    value = strip_quotes(F.col("attribute_value"))
    events = src.message_events
    minted = events.where(
        (F.col("event_type") == spec.cctp_mint_event) & (F.col("attribute_key") == "amount") & (F.col("block_timestamp") < ts_literal(spec.cctp_cutover))
    ).distinct().where(value.rlike(r"^[0-9]{1,18}\z"))
    origins = events.where((F.col("event_type") == spec.cctp_received_event) & (F.col("attribute_key") == "source_domain")).groupBy(
        "tx_id", "msg_index").agg(F.min(value).alias("domain"))
    return in_successful(minted, src).join(origins, ["tx_id", "msg_index"], "left").select(
        F.lit("USDC").alias("token"), F.lit("cctp").alias("channel"), F.coalesce("domain", F.lit("unknown")).alias("route"), day().alias("date"),
        F.lit(0).cast(EXACT).alias("outflow"), value.try_cast(EXACT).alias("inflow"))


def bridge_positions(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """What left for each outside chain, came back and is still there, for every day with a flow.

    A transfer flows out if only its sender is a home address and in if only its receiver
    is; all others are left out.  A position may be negative: coins can have left by
    another route.
    """
    leaves, enters = F.col("sender").startswith(spec.home_prefix), F.col("receiver").startswith(spec.home_prefix)
    from_events = (F.col("channel") == "cctp") & enters & (F.col("date") < F.lit(spec.cctp_cutover))
    crossing = transfers(src, spec).where(F.col("channel").isin("bridge", "cctp") & (leaves != enters) & ~from_events)
    amount, none = F.col("amount_micro").cast(EXACT), F.lit(0).cast(EXACT)
    flows = crossing.select(
        "token", "channel", "route", "date", F.when(leaves, amount).otherwise(none).alias("outflow"), F.when(enters, amount).otherwise(none).alias("inflow"),
    ).unionByName(_early_cctp_inflows(src, spec))
    route = ("token", "channel", "route")
    daily = flows.groupBy(*route, "date").agg(F.sum("outflow").alias("outflow"), F.sum("inflow").alias("inflow"))
    so_far = Window.partitionBy(*route).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return daily.select(*route, "date", tokens(F.col("outflow")).alias("outflow"), tokens(F.col("inflow")).alias("inflow"),
                        tokens(F.sum(F.col("outflow") - F.col("inflow")).over(so_far)).alias("position"))


def organic_volume(ledger: DataFrame, days: int = 30, max_transfers: int = 30) -> DataFrame:
    """Daily volume in all, by busy senders, and organic: without these and without repeated hops.

    A sender is busy on a day if it made more than ``max_transfers`` transfers of the coin
    in the ``days`` calendar days up to it.  Of the transfers of one transaction only the
    largest can be organic, among equal ones that of the smallest sender.  Transfers to
    oneself count nowhere.
    """
    group = ("token", "date", "sender")
    amount = F.col("amount_micro").cast(EXACT)
    hops = ledger.where("sender <> receiver").groupBy(*group, "tx_id").agg(
        F.count("*").alias("transfers"), F.sum(amount).alias("amount"), F.max("amount_micro").alias("largest")).checkpoint()  # read twice
    recent = Window.partitionBy("token", "sender").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)  # one row a day
    senders = hops.groupBy(*group).agg(F.sum("transfers").alias("transfers"), F.sum("amount").alias("amount")).select(
        *group, "amount", (F.sum("transfers").over(recent) > max_transfers).alias("busy"))
    first = F.min(F.struct((-F.col("largest")).alias("minus"), "sender")).alias("top")
    tops = hops.groupBy("token", "date", "tx_id").agg(first).groupBy("token", "date", F.col("top.sender").alias("sender")).agg(
        F.sum(-F.col("top.minus").cast(EXACT)).alias("top"))
    organic = ~F.col("busy") & F.col("top").isNotNull()

    def total(value: str, kept: Column) -> Column:
        return F.coalesce(tokens(F.sum(F.when(kept, F.col(value)))), F.lit(0.0))

    return senders.join(tops, list(group), "left").groupBy("token", "date").agg(
        total("amount", F.lit(True)).alias("total_volume"), total("amount", F.col("busy")).alias("busy_volume"),
        total("top", organic).alias("organic_volume"), F.count_if(organic).alias("organic_senders"))
