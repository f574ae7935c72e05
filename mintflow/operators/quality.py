"""Data-quality checks.  Each returns the violating rows; a check passes when there are none."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring more than once, with their count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def unique_combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations occurring more than once (NULLs grouped together), with their count ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, null_rows, total_rows)`` for every column, from one scan.

    One global aggregate of ``count_if(col IS NULL)`` per column, unpivoted with
    ``stack``; empty strings are not NULL.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    totals = df.groupBy().agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_rows)"),
        "total_rows",
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``failures``: the number of rows of ``df``."""
    return df.groupBy().agg(F.count(F.lit(1)).alias("failures"))


def test_summary(results: Sequence[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Stack ``(model, test, column_names, violations)`` into one frame of failure counts.

    All counts run as one job; only one number per test reaches the driver.
    """
    rows = [
        count_rows(v).select(F.lit(m).alias("model"), F.lit(t).alias("test"), F.lit(c).alias("column_names"), "failures")
        for m, t, c, v in results
    ]
    return reduce(DataFrame.unionByName, rows)


def report_failures(model: str, df: DataFrame, unique: Sequence[str] = (), not_null: Sequence[str] = ()) -> DataFrame:
    """``df``, after a warning for each declared test that it fails.

    ``unique`` is one combination of columns, ``not_null`` holds columns tested one by one.
    """
    tests = [(model, "not_null", c, not_null_violations(df, c)) for c in not_null]
    if unique:
        tests.append((model, "unique", ",".join(unique), unique_combination_violations(df, unique)))
    for row in test_summary(tests).where("failures > 0").collect() if tests else []:
        warnings.warn(f"declared test failed: {row.model} {row.test} {row.column_names}: {row.failures}", stacklevel=2)
    return df
