"""Amounts: integer micro-units, summed exactly, published in whole tokens.

Text amounts are read as ``DECIMAL(38, 6)`` micro-units; numeric columns stay
``BIGINT`` until the daily sum, which ANSI mode checks for overflow.  Nets and
running totals are formed in micro-units and divided by 1e6 once, at output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO = T.DecimalType(38, 6)
TOKEN_SCALE = 1e6


def strip_quotes(col: Column) -> Column:
    """Remove every double quote."""
    return F.replace(col, F.lit('"'), F.lit(""))


def lenient(col: Column) -> Column:
    """Text to micro-units; text that is not a number gives NULL."""
    return col.try_cast(MICRO)


def checked(col: Column, what: str) -> tuple[Column, Column]:
    """Text to ``(micro-units, error)``: the error is set where non-null text is not a number.

    Jobs carry the error beside the fact and raise it only for facts that
    survive every filter and join (see ``operators.daily.with_checked_amount``).
    """
    parsed = col.try_cast(MICRO)
    error = F.when(col.isNotNull() & parsed.isNull(), F.concat(F.lit(f"{what}: amount is not a number: "), col))
    return parsed, error


def no_error() -> Column:
    """The error column of a fact that cannot fail."""
    return F.lit(None).cast("string")


def digits_only(col: Column) -> Column:
    """Micro-units of text that is one or more ASCII digits and nothing else; NULL otherwise."""
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast(MICRO))


def micro(col: Column) -> Column:
    """A numeric micro-unit column as ``DECIMAL(38, 6)``."""
    return col.cast(MICRO)


def tokens(col: Column) -> Column:
    """Micro-units to whole tokens as DOUBLE."""
    return col.cast("double") / F.lit(TOKEN_SCALE)
