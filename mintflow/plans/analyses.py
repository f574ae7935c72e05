"""Audits and analyses over the chain's facts: the USDN price, retention of users, and feed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintflow.functions.amounts import strip_quotes, tokens
from mintflow.functions.time import day
from mintflow.operators.daily import with_checked_amount
from mintflow.plans import users, volume
from mintflow.plans.ledger import in_successful, without_copies
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

EXACT = "decimal(38,0)"


def usdn_peg_daily(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Daily USDN price in USDC over all swaps between the two: open, high, low, close and average."""
    gives_usdn = (F.col("token_denom_in") == spec.usdn_denom) & (F.col("token_denom_out") == spec.usdc_denom)
    takes_usdn = (F.col("token_denom_in") == spec.usdc_denom) & (F.col("token_denom_out") == spec.usdn_denom)
    swaps = src.swaps.where((gives_usdn | takes_usdn) & (F.col("token_amount_in") > 0) & (F.col("token_amount_out") > 0)).distinct()
    sides = in_successful(swaps, src).select(
        "block_timestamp", "tx_id", "pool_id",
        F.when(gives_usdn, F.col("token_amount_in")).otherwise(F.col("token_amount_out")).cast(EXACT).alias("usdn"),
        F.when(gives_usdn, F.col("token_amount_out")).otherwise(F.col("token_amount_in")).cast(EXACT).alias("usdc"),
    ).withColumn("price", F.col("usdc").cast("double") / F.col("usdn").cast("double"))
    order = F.struct("block_timestamp", "tx_id", "pool_id", "price")
    return sides.where("block_timestamp is not null").groupBy(day().alias("date")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        (F.sum("usdc").cast("double") / F.sum("usdn").cast("double")).alias("average_price"), tokens(F.sum("usdn")).alias("usdn_volume"), F.count("*").alias("swaps"),
    )


def user_retention(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """How many of each month's new users of a coin are active so many months later."""
    pairs = users.usdc_activity_pairs(src, spec).withColumn("token", F.lit("USDC")).unionByName(
        users.usdn_activity_pairs(src, spec).withColumn("token", F.lit("USDN")))
    months = pairs.select("token", "address", F.trunc("date", "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("token", "address")))
    later = F.months_between("month", "cohort_month").cast("int")
    active = cohorts.groupBy("token", "cohort_month", later.alias("months_later")).agg(F.count("*").alias("active_users"))
    last = F.max(F.add_months("cohort_month", F.col("months_later"))).over(Window.partitionBy("token"))
    # from here on there is one row per coin and pair of months
    sizes = active.withColumn("last", last).where("months_later = 0").select(
        "token", "cohort_month", F.col("active_users").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_later"),
    )
    found = F.coalesce("active_users", F.lit(0)).alias("active_users")
    return sizes.join(active, ["token", "cohort_month", "months_later"], "left").select(
        "token", "cohort_month", "months_later", "cohort_size", found, (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def cctp_feed_reconcile(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Inbound CCTP mints by day: transactions seen as events, in the transfer table, or in both with equal sums or not."""
    value = strip_quotes(F.col("attribute_value"))
    events = src.message_events.where((F.col("event_type") == spec.cctp_mint_event) & (F.col("attribute_key") == "amount")).distinct()
    table = src.cctp_transactions.where(
        (F.col("dst_domain") == spec.home_domain) & (F.col("src_domain") != spec.home_domain) & (F.col("token_denom") == spec.usdc_denom)).distinct()
    both = events.select("tx_id", "block_timestamp", F.lit("event").alias("side"), F.when(value.rlike(r"^[0-9]+\z"), value.try_cast(EXACT)).alias("amount")).unionByName(
        table.select("tx_id", "block_timestamp", F.lit("table").alias("side"), F.col("token_amount").cast(EXACT).alias("amount")))

    def of(side: str, name: str) -> list[Column]:
        own = F.col("side") == side
        return [F.coalesce(F.sum(F.when(own, F.col("amount"))), F.lit(0)).alias(f"{name}_micro"), F.count_if(own).alias(f"{name}_rows")]

    each = both.groupBy("tx_id").agg(F.min("block_timestamp").alias("block_timestamp"), *of("event", "event"), *of("table", "table"))
    status = (
        F.when(F.col("table_rows") == 0, "event_only").when(F.col("event_rows") == 0, "table_only")
        .when(F.col("event_micro") == F.col("table_micro"), "equal").otherwise("different")
    )
    return each.groupBy(day().alias("date"), status.alias("status")).agg(
        F.count("*").alias("transactions"), tokens(F.sum("event_micro")).alias("event_amount"), tokens(F.sum("table_micro")).alias("table_amount"))


def volume_audit(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Published daily volume by channel beside the volume without copies, repeats and spine gaps, and what lacks a transaction."""
    once = without_copies(src, "cctp_transactions", "message_events", "bridge_transfers", "swaps", "tx_messages", "block_events")
    usdn_checked, usdn_unchecked = volume.usdn_volume_facts(once, spec)
    checked = volume.usdc_volume_facts(once, spec).withColumn("token", F.lit("USDC")).unionByName(usdn_checked.withColumn("token", F.lit("USDN")))
    known = src.transactions.groupBy("tx_id").agg(F.max((F.col("tx_code") == 0).cast("int")).alias("done"), F.lit(True).alias("known"))
    facts = checked.join(known, "tx_id", "left").unionByName(
        usdn_unchecked.withColumns({"token": F.lit("USDN"), "done": F.lit(1), "known": F.lit(True)}))
    keys = ("date", "token", "channel")
    clean = facts.groupBy(*keys).agg(
        F.sum(F.when(F.col("done") == 1, with_checked_amount(facts))).alias("clean"), F.sum(F.when(F.col("known").isNull(), F.col("amount"))).alias("missing"))

    def published(mart: DataFrame, token: str) -> DataFrame:
        channels = [c for c in mart.columns if c.endswith("_volume") and not c.startswith(("total_", "cumulative_"))]
        values = F.explode(F.array(*(F.struct(F.lit(c.removesuffix("_volume")).alias("channel"), F.col(c).alias("published_volume")) for c in channels)))
        return mart.select("date", F.lit(token).alias("token"), values.alias("v")).select("date", "token", "v.*")

    stated = published(volume.usdc_daily_vol(src, spec), "USDC").unionByName(published(volume.usdn_daily_vol(src, spec), "USDN"))
    rows = stated.withColumns({"clean": F.lit(None).cast("decimal(38,0)"), "missing": F.lit(None).cast("decimal(38,0)")}).unionByName(
        clean.withColumn("published_volume", F.lit(None).cast("double")).select(*stated.columns, "clean", "missing"))
    zero = F.lit(0.0)
    return rows.groupBy(*keys).agg(
        F.coalesce(F.max("published_volume"), zero).alias("published_volume"),
        F.coalesce(tokens(F.max("clean")), zero).alias("clean_volume"), F.coalesce(tokens(F.max("missing")), zero).alias("missing_tx_volume"),
    ).where("published_volume <> 0 or clean_volume <> 0 or missing_tx_volume <> 0")
