"""Daily series: sums per UTC day, date spines and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintflow.functions.amounts import tokens


def by_day():
    """Unpartitioned running frame ordered by day.

    Only ever applied to series of one row per day, so the single task it runs
    in holds at most a few thousand rows.
    """
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_checked_amount(facts: DataFrame, amount: str = "amount", check: str = "check") -> Column:
    """The amount, or a job failure where a kept fact carries an error message."""
    return F.when(F.col(check).isNotNull(), F.raise_error(F.col(check))).otherwise(F.col(amount))


def daily_sum(facts: DataFrame, out: str = "volume") -> DataFrame:
    """Facts ``(date, amount, check)`` to ``(date, out)`` in whole tokens, one row per day."""
    return facts.groupBy("date").agg(tokens(F.sum(with_checked_amount(facts))).alias(out))


def channel_sums(facts: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Facts ``(date, channel, amount, check)`` to one micro-unit column per channel.

    One hash aggregate with a conditional sum per channel; a channel with no
    fact on a day is 0.
    """
    amount = with_checked_amount(facts)
    return facts.groupBy("date").agg(
        *[F.coalesce(F.sum(F.when(F.col("channel") == c, amount)), F.lit(0)).alias(c) for c in channels]
    )


def running_total(col: str) -> Column:
    """Sum of ``col`` over all rows up to and including this day."""
    return F.sum(col).over(by_day())


def spine_fill(spine: DataFrame, daily: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Attach per-day measures to a day spine; days without a value get 0.

    Both sides hold one row per day; days off the spine are dropped.
    """
    joined = spine.join(daily, "date", "left")
    return joined.select("date", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def distinct_days(df: DataFrame, ts: str = "block_timestamp") -> DataFrame:
    """Distinct UTC days of a timestamp column, as ``date``."""
    return df.select(F.to_date(ts).alias("date")).distinct()
