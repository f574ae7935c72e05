"""One daily table of supply, volume and active users of both stablecoins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.functions.amounts import tokens
from mintflow.operators.daily import by_day, with_checked_amount
from mintflow.operators.success import successful_keys
from mintflow.plans import supply, users, volume
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec


def _items(df: DataFrame, item: str | Column) -> DataFrame:
    """Facts of any kind in one layout; what a kind lacks is NULL."""
    def own(name: str, kind: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name)

    return df.select(
        own("tx_id", "string"), own("block_height", "bigint"), "date", (F.lit(item) if isinstance(item, str) else item).alias("item"),
        own("amount", supply.MICRO), own("check", "string"), own("address", "string"),
    )


def daily_overview(src: Sources, spec: ChainSpec = HUB) -> DataFrame:
    """Every date present in any of the six daily series, with one value from each; absent is NULL.

    The facts behind all series are stacked.  Those that need a successful transaction
    join ``transactions`` once; USDN messages must match its height too.  One aggregation
    by day, item and address then sums amounts and leaves one row per active user, and
    a second one by day gives every measure.
    """
    usdn_checked, usdn_unchecked = volume.usdn_volume_facts(src, spec)
    usdn_pairs, usdn_messages = users.usdn_activity_facts(src, spec)
    checked = reduce(DataFrame.unionByName, [
        _items(volume.usdc_volume_facts(src, spec), "usdc_volume"), _items(usdn_checked, "usdn_volume"),
        _items(users.usdc_activity_facts(src, spec), "usdc_user"), _items(usdn_messages, "usdn_user"),
    ])
    done = successful_keys(src.transactions, ("tx_id", "block_height")).withColumnRenamed("block_height", "tx_height")
    same_height = (F.col("item") != "usdn_user") | (F.col("block_height") == F.col("tx_height"))
    facts = reduce(DataFrame.unionByName, [
        checked.join(done, "tx_id").where(same_height).select(*checked.columns),
        _items(usdn_unchecked, "usdn_volume"), _items(usdn_pairs, "usdn_user"),
        _items(supply.usdc_flow_facts(src, spec), F.concat(F.lit("usdc_"), "kind")),
        _items(supply.usdn_flow_facts(src, spec), F.concat(F.lit("usdn_"), "kind")),
        _items(volume.block_event_days(src, spec.usdc_start, spec), "day"),
    ])
    groups = facts.groupBy("date", "item", "address").agg(F.sum(with_checked_amount(facts)).alias("amount"))

    def total(*items: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("item").isin(*items), F.col("amount"))), F.lit(0))

    def seen(*items: str) -> Column:
        return F.count_if(F.col("item").isin(*items))

    measures, published = {"days": seen("day")}, {}
    for coin, kinds in (("usdc", supply.USDC_KINDS), ("usdn", supply.USDN_KINDS)):
        added = [f"{coin}_{k}" for k in kinds if k != "burn"]
        measures |= {
            f"{coin}_flows": seen(*added, f"{coin}_burn"), f"{coin}_net": total(*added) - total(f"{coin}_burn"),
            f"{coin}_volume": total(f"{coin}_volume"), f"{coin}_users": seen(f"{coin}_user"),
        }
    for coin in ("usdc", "usdn"):
        balance = F.sum(f"{coin}_net").over(by_day())
        published[f"{coin}_total_circulating"] = F.when(F.col(f"{coin}_flows") > 0, tokens(balance))
    for coin, start in (("usdc", spec.usdc_start), ("usdn", spec.usdn_vol_start)):
        on_spine = (F.col("days") > 0) & (F.col("date") >= F.lit(start))
        published[f"{coin}_total_daily_volume"] = F.when(on_spine, tokens(F.col(f"{coin}_volume")))
    for coin in ("usdc", "usdn"):
        published[f"{coin}_daily_active_users"] = F.when(F.col(f"{coin}_users") > 0, F.col(f"{coin}_users"))

    daily = groups.groupBy("date").agg(*(m.alias(name) for name, m in measures.items()))
    rows = daily.select("date", *(c.alias(name) for name, c in published.items()))
    return rows.where(F.coalesce(*(F.col(c).cast("double") for c in published)).isNotNull()).orderBy(F.col("date").desc())
