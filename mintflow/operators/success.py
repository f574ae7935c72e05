"""Keeping facts of successful transactions.

``transactions`` is the one large table every leg joins, so each mart unions
the legs that need it and joins once.  Only the key columns of successful rows
take part; adaptive execution broadcasts the fact side at run time when it is
small enough, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def successful_keys(transactions: DataFrame, keys: Sequence[str] = ("tx_id",)) -> DataFrame:
    """Key columns of transactions rows with ``tx_code = 0``, repeats kept."""
    return transactions.where(F.col("tx_code") == 0).select(*keys)


def join_successful(facts: DataFrame, transactions: DataFrame, keys: Sequence[str] = ("tx_id",)) -> DataFrame:
    """Inner join: a fact counts once per successful row with the same key; orphans drop."""
    return facts.join(successful_keys(transactions, keys), list(keys), "inner")
