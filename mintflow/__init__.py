"""Stablecoin analytics on Spark.

Daily supply, volume by channel and active users of two stablecoins, computed
from the decoded tables of one Cosmos-SDK chain as DataFrame jobs, with keyed
incremental writes and data-quality checks.
"""

from mintflow.spec import HUB, ChainSpec

__all__ = ["ChainSpec", "HUB"]
