"""Transactions per block of a foreign chain, materialized five ways.

The same count feeds a view, a day-partitioned table rebuilt in full, and three
incremental tables refreshed by merge, delete+insert or append of the recent
window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.functions.time import ts_literal
from mintflow.operators import writes
from mintflow.operators.quality import report_failures
from mintflow.sources import Sources

KEYS = ("block_number", "block_date")
FULL_DAYS = 7
INCREMENTAL_DAYS = 1


def _as_of(as_of: dt.datetime | None) -> Column:
    return F.localtimestamp() if as_of is None else ts_literal(as_of)


def window_start(as_of: dt.datetime | None, days: int) -> Column:
    """The first date whose midnight is at or after ``as_of - days``."""
    bound = _as_of(as_of) - F.make_dt_interval(days=F.lit(days))
    return F.to_date(bound + F.make_dt_interval(days=F.lit(1)) - F.make_dt_interval(secs=F.lit(0.000001)))


def in_window(as_of: dt.datetime | None, days: int, col: str = "block_date") -> Column:
    return F.col(col) >= window_start(as_of, days)


def block_tx_counts(src: Sources, as_of: dt.datetime | None = None, days: int = INCREMENTAL_DAYS) -> DataFrame:
    """Rows per (block_number, block_date) with ``block_date`` in the lookback window.

    The window bound folds to a literal, so it prunes partitions and pushes into
    the scan; the count is combined map-side, so a very full block costs one
    row per map task in the shuffle.
    """
    ct = src.chain_transactions.where(in_window(as_of, days))
    return ct.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("total_tx_per_block"))


def block_tx_counts_view(src: Sources, as_of: dt.datetime | None = None, name: str = "block_tx_counts_view") -> DataFrame:
    """Publish the one-day count as a view; without ``as_of`` the window follows the clock at read time."""
    return writes.write_view(block_tx_counts(src, as_of, INCREMENTAL_DAYS), name)


def block_tx_counts_table(src: Sources, target: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild the one-day count as a table partitioned by ``block_date``."""
    return _ordered(writes.write_table(block_tx_counts(src, as_of, INCREMENTAL_DAYS), target, "block_date"))


def _ordered(df: DataFrame) -> DataFrame:
    """Stored tables put the partition column last; restore the published order."""
    return df.select(*KEYS, "total_tx_per_block")


STRATEGIES = {
    "merge": writes.write_merge,
    "delete_insert": writes.write_delete_insert,
    "append": writes.write_append_new,
}


def refresh_block_tx_counts(
    src: Sources, target: str, strategy: str, as_of: dt.datetime | None = None, full_refresh: bool = False
) -> DataFrame:
    """Refresh a stored block-count table.

    A first run (no table yet) or ``full_refresh`` rebuilds from a seven-day
    window; later runs write the one-day batch with ``strategy`` (``merge``,
    ``delete_insert`` or ``append``), whose target predicate is the same
    one-day window.  A repeated key in the stored table gives a warning.
    """
    if full_refresh or not writes.table_exists(src.spark, target):
        stored = writes.write_table(block_tx_counts(src, as_of, FULL_DAYS), target, "block_date")
    else:
        batch = block_tx_counts(src, as_of, INCREMENTAL_DAYS)
        stored = STRATEGIES[strategy](batch, target, KEYS, "block_date", in_window(as_of, INCREMENTAL_DAYS))
    return _ordered(report_failures(f"block_tx_counts_{strategy}", stored, unique=KEYS))
