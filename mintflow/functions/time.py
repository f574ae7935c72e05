"""Time: UTC days, typed literals and lookback bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, constant-folded so that it reaches the Parquet scan."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp_ntz(F.lit(value))


def day(ts: Column | str = "block_timestamp") -> Column:
    """The UTC day of a timestamp, as a DATE."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def since(start, ts: str = "block_timestamp") -> Column:
    """``ts >= start``."""
    return F.col(ts) >= ts_literal(start)


def between(start, end, ts: str = "block_timestamp") -> Column:
    """``start <= ts < end``."""
    return (F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end))
