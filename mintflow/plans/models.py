"""Stored daily models, brought up to date from newly arrived rows instead of the whole history.

A refresh finds the days that the new rows can change: their own, and those of older facts
whose ``transactions`` row has only come now, which an index of facts by transaction tells.
Facts of these days alone are read and summed again; running totals and first days of
users follow from what is stored.  A model's stored days are replaced only where their
values differ.  Refreshes have names, and one that stopped midway can run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.functions.amounts import tokens
from mintflow.functions.time import day
from mintflow.operators import writes
from mintflow.operators.daily import by_day, with_checked_amount
from mintflow.operators.quality import report_failures
from mintflow.plans import supply, users, volume
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

FACT_TABLES = ("tx_messages", "message_events", "bridge_transfers", "cctp_transactions", "swaps")
#: Folders that users are stored in, by a hash of the address.
USER_BUCKETS = 32

#: Daily flows by kind: the table's name, its coin and its published column.
FLOW_TABLES = {
    "usdc_daily_mints": ("USDC", "mint", "usdc_minted"), "usdc_daily_burns": ("USDC", "burn", "usdc_burned"),
    "usdn_daily_mints": ("USDN", "mint", "usdn_minted"), "usdn_daily_burns": ("USDN", "burn", "usdn_burned"),
    "usdn_daily_yields": ("USDN", "yield", "usdn_yield"),
}
SUPPLY_TABLES = {
    "usdc_circulating_supply_daily": ("USDC", supply.USDC_KINDS, supply.USDC_SUPPLY_COLUMNS),
    "usdn_circulating_supply": ("USDN", supply.USDN_KINDS, supply.USDN_SUPPLY_COLUMNS),
}
USER_TABLES = {"usdc_dau": "USDC", "usdn_dau": "USDN"}
DAILY_MODELS = (*SUPPLY_TABLES, "usdc_daily_vol", "usdn_daily_vol", *USER_TABLES)


def touched_days(src: Sources, arrived: Sources, root: str, batch: str) -> list[dt.date]:
    """The days whose figures rows of ``arrived`` can change; a few thousand at most, one for each day of history.

    The index under ``root`` keeps a hash of the transaction for each fact and day.  A
    clash of hashes only makes one more day be summed again.
    """
    path, tx = f"{root}/facts_by_transaction", F.xxhash64("tx_id").alias("tx")
    facts = [arrived.table(name).select(tx, day().alias("date")) for name in FACT_TABLES]
    writes.add_rows(reduce(DataFrame.unionByName, facts).distinct(), path, "date", batch=batch)
    done = arrived.transactions.where("tx_code = 0").select(tx).distinct()
    own = [writes.read_batch(src.spark, path, batch).select("date"), arrived.block_events.select(day().alias("date"))]
    late = writes.read_table(src.spark, path).join(done, "tx", "left_semi").select("date")
    return sorted(r.date for r in reduce(DataFrame.unionByName, [*own, late]).distinct().collect())


def store_days(df: DataFrame, path: str, days: Sequence[dt.date] | None = None) -> list[dt.date]:
    """Replace the stored days whose one row differs from that of ``df``; returns these days.

    ``df`` has one row for each day and is complete for ``days``, or for all days if None.
    """
    spark = df.sparkSession
    if not writes.table_exists(spark, path):
        writes.write_table(df, path, "date")
        return []
    df, stored = df.checkpoint(), writes.read_table(spark, path)
    if days is not None:
        stored = stored.where(F.col("date").isin(list(days)))
    values = [c for c in df.columns if c != "date"]
    both = df.select("date", F.struct(*values).alias("new")).join(stored.select("date", F.struct(*values).alias("old")), "date", "full")
    changed = {r.date: r.gone for r in both.where("not (new <=> old)").select("date", F.isnull("new").alias("gone")).collect()}
    if changed:
        writes.replace_partitions(df.where(F.col("date").isin(list(changed))), path, "date", emptied=[d for d, gone in changed.items() if gone])
    return sorted(changed)


def _refresh_flows(part: Sources, root: str, days: Sequence[dt.date], spec: ChainSpec) -> None:
    """Daily mints, burns and yield, then the supply that reads them from their tables."""
    facts = {"USDC": supply.usdc_flow_facts(part, spec), "USDN": supply.usdn_flow_facts(part, spec)}
    for name, (coin, kind, column) in FLOW_TABLES.items():
        own = facts[coin].where(F.col("kind") == kind)
        sums = own.groupBy("date").agg(F.sum(with_checked_amount(own)).alias("micro"))
        store_days(sums.select("date", tokens(F.col("micro")).alias(column), "micro"), f"{root}/{name}", days)
    for name, (coin, kinds, columns) in SUPPLY_TABLES.items():
        flows = reduce(DataFrame.unionByName, [
            writes.read_table(part.spark, f"{root}/{table}").select("date", F.lit(kind).alias("kind"), F.col("micro").alias("amount"), F.lit(None).cast("string").alias("check"))
            for table, (own, kind, _) in FLOW_TABLES.items() if own == coin])
        store_days(supply.publish_supply(supply.daily_flows_micro(flows, kinds), kinds).select(*columns), f"{root}/{name}")


def _refresh_volume(src: Sources, part: Sources, root: str, days: Sequence[dt.date], spec: ChainSpec) -> None:
    spark, spine = src.spark, f"{root}/block_event_days"
    seen = part.days("block_events", spec.usdc_start).withColumn("seen", F.lit(True))
    store_days(seen, spine, days)
    for name, sums, channels, start in (
        ("usdc_daily_vol", volume.usdc_volume_sums, volume.USDC_CHANNELS, spec.usdc_start),
        ("usdn_daily_vol", volume.usdn_volume_sums, volume.USDN_CHANNELS, spec.usdn_vol_start),
    ):
        store_days(sums(part, src.transactions, spec), f"{root}/{name}_sums", days)
        on_spine = writes.read_table(spark, spine).where(F.col("date") >= F.lit(start)).select("date")
        store_days(volume.volume_series(on_spine, writes.read_table(spark, f"{root}/{name}_sums"), channels), f"{root}/{name}")


def _refresh_activity(src: Sources, part: Sources, root: str, days: Sequence[dt.date], batch: str, spec: ChainSpec) -> None:
    """Add what the table of activity lacks: users by day and coin, with the legs they are new in."""
    path, spark = f"{root}/activity", src.spark
    if writes.read_batch(spark, path, batch) is not None:
        return
    legs = [
        legs_of(part, src.transactions, spec).withColumn("token", F.lit(token))
        for token, legs_of in (("USDC", users.usdc_activity), ("USDN", users.usdn_activity))]
    found = reduce(DataFrame.unionByName, legs).groupBy("date", "token", "address").agg(F.collect_set("channel").alias("channels"))
    found = found.withColumn("first_time", F.lit(True))
    if writes.table_exists(spark, path):
        stored = writes.read_table(spark, path).where(F.col("date").isin(list(days)))
        known = stored.groupBy("date", "token", "address").agg(F.flatten(F.collect_set("channels")).alias("known"))
        found = found.join(known, ["date", "token", "address"], "left").select(
            "date", "token", "address", F.array_except("channels", F.coalesce("known", F.array().cast("array<string>"))).alias("channels"),
            F.isnull("known").alias("first_time"),
        ).where(F.size("channels") > 0)
    writes.add_rows(found, path, "date", batch=batch)


def _refresh_registry(spark: SparkSession, root: str, batch: str) -> None:
    """Merge a batch of activity into the table of users; only folders with a changed user are written."""
    path = f"{root}/user_registry"
    new = writes.read_batch(spark, f"{root}/activity", batch).groupBy("token", "address").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count_if("first_time").alias("active_days"),
        F.flatten(F.collect_set("channels")).alias("channels"),
    ).withColumn("bucket", F.pmod(F.xxhash64("address"), F.lit(USER_BUCKETS)).cast("int"))
    merged = new
    if writes.table_exists(spark, path):
        stored = writes.read_table(spark, path)
        merged = new.unionByName(stored.join(F.broadcast(new.select("bucket").distinct()), "bucket", "left_semi"))  # USER_BUCKETS rows at most
    merged = merged.groupBy("token", "address", "bucket").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("active_days").alias("active_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("channels")))).alias("channels"))
    writes.replace_partitions(merged, path, "bucket", batch=batch)


def _refresh_users(spark: SparkSession, root: str, days: Sequence[dt.date]) -> None:
    """Daily user counts: active users of changed days, new ones by the first day of each user."""
    activity, registry = writes.read_table(spark, f"{root}/activity"), writes.read_table(spark, f"{root}/user_registry")
    for name, token in USER_TABLES.items():
        own = activity.where((F.col("token") == token) & F.col("first_time"))
        counts = own.where(F.col("date").isin(list(days))).groupBy("date").agg(F.count("*").alias("daily_active_users"))
        if writes.table_exists(spark, f"{root}/{name}"):
            stored = writes.read_table(spark, f"{root}/{name}").where(~F.col("date").isin(list(days)))
            counts = counts.unionByName(stored.select("date", "daily_active_users"))
        new = registry.where(F.col("token") == token).groupBy(F.col("first_date").alias("date")).agg(F.count("*").alias("new_users"))
        daily = counts.join(new, "date", "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)))
        store_days(daily.withColumn("cumulative_users", F.sum("new_users").over(by_day())), f"{root}/{name}")


def refresh_users(src: Sources, arrived: Sources, root: str, batch: str, spec: ChainSpec = HUB) -> DataFrame:
    """Bring activity and the registry of users under ``root`` up to date; returns the registry.

    ``(token, address, first_date, last_date, active_days, channels)``, one row for each
    user of a coin.  Arguments are those of :func:`refresh_models`.
    """
    days = touched_days(src, arrived, root, batch)
    _refresh_activity(src, src.on_days(days), root, days, batch, spec)
    _refresh_registry(src.spark, root, batch)
    return writes.read_table(src.spark, f"{root}/user_registry").drop("bucket")


def refresh_models(src: Sources, arrived: Sources, root: str, batch: str, spec: ChainSpec = HUB) -> None:
    """Bring the daily models stored under ``root`` up to date; the first refresh builds them.

    ``src`` holds all rows known by now and ``arrived`` those that came since the last
    refresh, whatever their time; rows are never taken back.  ``batch`` names the refresh: after a stop, run it
    again under the same name.  An amount that must be a number and isn't fails the job.
    """
    days = touched_days(src, arrived, root, batch)
    part = src.on_days(days)
    _refresh_flows(part, root, days, spec)
    _refresh_volume(src, part, root, days, spec)
    _refresh_activity(src, part, root, days, batch, spec)
    _refresh_registry(src.spark, root, batch)
    _refresh_users(src.spark, root, days)
    for name in DAILY_MODELS:
        report_failures(name, writes.read_table(src.spark, f"{root}/{name}"), unique=["date"], not_null=["date"])


def figures(spark: SparkSession, root: str) -> DataFrame:
    """``(model, date, metric, value)``: every figure of the stored daily models."""

    def rows(name: str) -> DataFrame:
        df = writes.read_table(spark, f"{root}/{name}")
        values = F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in df.columns if c != "date"))
        return df.select(F.lit(name).alias("model"), "date", F.inline(values))

    return reduce(DataFrame.unionByName, map(rows, DAILY_MODELS))


def backfill(src: Sources, root: str, missed: Sequence[dt.date], spec: ChainSpec = HUB) -> DataFrame:
    """Build the daily models without the days that the feed had ``missed``, then fill these; returns what changed.

    ``(model, date, metric, before, after)`` for each published figure that isn't the same
    afterwards; null where a model had, or has, no row for the date.
    """
    seen, gap = src.on_days(missed, whole=(), other=True), src.on_days(missed, whole=())
    refresh_models(seen, seen, root, "before", spec)
    before = figures(src.spark, root).withColumnRenamed("value", "before")  # versions stay, so this keeps its values
    refresh_models(src, gap, root, "after", spec)
    after = figures(src.spark, root).withColumnRenamed("value", "after")
    return before.join(after, ["model", "date", "metric"], "full").where("not (before <=> after)").select("model", "date", "metric", "before", "after")
