"""Data-quality profiles of the source tables and the declared tests of the outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from mintflow.operators.quality import (
    null_counts,
    test_summary,
    unique_combination_violations,
    unique_violations,
    not_null_violations,
)
from mintflow.sources import SOURCE_SCHEMAS, Sources


def dq_null_counts(src: Sources) -> DataFrame:
    """Nulls per column of every source table, one scan per table."""
    return reduce(DataFrame.unionByName, [null_counts(src.table(name), name) for name in SOURCE_SCHEMAS])


def dq_repeated_tx_ids(src: Sources) -> DataFrame:
    """Transaction ids with two or more rows; each repeat multiplies joined volume."""
    return unique_violations(src.transactions, "tx_id").select("tx_id", "n")


def dq_repeated_tx_height_pairs(src: Sources) -> DataFrame:
    """(tx_id, block_height) combinations with two or more rows, NULLs grouped together."""
    return unique_combination_violations(src.transactions, ["tx_id", "block_height"])


def declared_tests(outputs: dict[str, DataFrame]) -> DataFrame:
    """The nine declared tests over built outputs, as ``(model, test, column_names, failures)``.

    ``outputs`` maps model names to their DataFrames (or tables read back).
    """
    checks = [
        ("usdn_circulating_supply", "unique", "date", unique_violations(outputs["usdn_circulating_supply"], "date")),
        ("usdn_circulating_supply", "not_null", "date", not_null_violations(outputs["usdn_circulating_supply"], "date")),
        ("usdc_circulating_supply", "not_null", "updated_at", not_null_violations(outputs["usdc_circulating_supply"], "updated_at")),
        ("usdn_daily_mints", "not_null", "date", not_null_violations(outputs["usdn_daily_mints"], "date")),
        ("usdn_daily_burns", "not_null", "date", not_null_violations(outputs["usdn_daily_burns"], "date")),
        ("usdn_daily_yields", "not_null", "date", not_null_violations(outputs["usdn_daily_yields"], "date")),
    ]
    for model in ("block_tx_counts_merge", "block_tx_counts_delete_insert", "block_tx_counts_append"):
        checks.append(
            (model, "unique_combination", "block_number,block_date",
             unique_combination_violations(outputs[model], ["block_number", "block_date"]))
        )
    return test_summary(checks)
