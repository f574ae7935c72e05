"""Scheduled jobs: the full build of every model and the daily incremental run."""

from __future__ import annotations

import datetime as dt
import os
import uuid
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.operators import writes
from mintflow.plans import blocks, models, quality, supply, users, volume
from mintflow.plans.prepared import prepared_sources
from mintflow.sources import Sources
from mintflow.spec import HUB, ChainSpec

# Models in dependency order: daily series before the series that read them.
MODELS = [
    "usdc_daily_mints", "usdc_daily_burns", "usdc_circulating_supply_daily", "usdc_circulating_supply",
    "usdn_daily_mints", "usdn_daily_burns", "usdn_daily_yields", "usdn_circulating_supply",
    "usdc_daily_vol", "usdn_daily_vol", "usdc_dau", "usdn_dau",
    "block_tx_counts_view", "block_tx_counts_table", "block_tx_counts_merge",
    "block_tx_counts_delete_insert", "block_tx_counts_append",
]
PARTITIONED = ["block_tx_counts_table", "block_tx_counts_merge", "block_tx_counts_delete_insert", "block_tx_counts_append"]
ROWS_PER_FILE = 1_000_000
INCREMENTAL_BLOCKS = {
    "block_tx_counts_merge": "merge",
    "block_tx_counts_delete_insert": "delete_insert",
    "block_tx_counts_append": "append",
}


def model_frames(src: Sources, as_of: dt.datetime, spec: ChainSpec = HUB) -> dict[str, DataFrame]:
    """Every model's full-build result as a DataFrame (not yet written)."""
    return {
        "usdc_daily_mints": supply.usdc_daily_mints(src, spec),
        "usdc_daily_burns": supply.usdc_daily_burns(src, spec),
        "usdc_circulating_supply_daily": supply.usdc_supply_state(src, spec),
        "usdc_circulating_supply": supply.usdc_circulating_supply(src, spec, as_of),
        "usdn_daily_mints": supply.usdn_daily_mints(src, spec),
        "usdn_daily_burns": supply.usdn_daily_burns(src, spec),
        "usdn_daily_yields": supply.usdn_daily_yields(src, spec),
        "usdn_circulating_supply": supply.usdn_supply_state(src, spec),
        "usdc_daily_vol": volume.usdc_daily_vol(src, spec),
        "usdn_daily_vol": volume.usdn_daily_vol(src, spec),
        "usdc_dau": users.usdc_dau(src, spec),
        "usdn_dau": users.usdn_dau(src, spec),
        "block_tx_counts_view": blocks.block_tx_counts(src, as_of, blocks.INCREMENTAL_DAYS),
        "block_tx_counts_table": blocks.block_tx_counts(src, as_of, blocks.INCREMENTAL_DAYS),
        "block_tx_counts_merge": blocks.block_tx_counts(src, as_of, blocks.FULL_DAYS),
        "block_tx_counts_delete_insert": blocks.block_tx_counts(src, as_of, blocks.FULL_DAYS),
        "block_tx_counts_append": blocks.block_tx_counts(src, as_of, blocks.FULL_DAYS),
    }


TESTED = [
    "usdc_circulating_supply", "usdn_daily_mints", "usdn_daily_burns", "usdn_daily_yields", "usdn_circulating_supply",
    *INCREMENTAL_BLOCKS,
]


def declared_data_tests(src: Sources, out_root: str, as_of: dt.datetime, spec: ChainSpec = HUB) -> DataFrame:
    """The nine declared tests on outputs built and stored for them; failures are reported, not raised.

    The incremental tables get a first run the day before ``as_of`` and an incremental
    one at it, so that the tests see what each write strategy leaves.
    """
    frames = model_frames(src, as_of, spec)
    for name in TESTED:
        path = os.path.join(out_root, name)
        if name in INCREMENTAL_BLOCKS:
            for run in (as_of - dt.timedelta(days=1), as_of):
                blocks.refresh_block_tx_counts(src, path, INCREMENTAL_BLOCKS[name], run)
        else:
            writes.write_table(frames[name], path)
    return quality.declared_tests({n: _stored(src.spark, out_root, n) for n in TESTED})


def _stored(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.table(name) if name == "block_tx_counts_view" else writes.read_table(spark, os.path.join(out_root, name))


def _row_counts(spark: SparkSession, out_root: str, names: list[str]) -> DataFrame:
    counts = [
        _stored(spark, out_root, n).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("model"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def build_all(src: Sources, out_root: str, as_of: dt.datetime, spec: ChainSpec = HUB) -> DataFrame:
    """Full refresh of every model, in dependency order, ignoring stored state.

    Transactions and messages are first stored in the form that the models share.
    Tables are written under ``out_root``, the block counts partitioned by day and in
    files of at most ``ROWS_PER_FILE`` rows; the declared tests run on what was written.
    Returns ``(model, row_count)``; a strict-cast failure fails the job and leaves the
    tables that it didn't reach as they were.
    """
    spark = src.spark
    with prepared_sources(src, os.path.join(out_root, f"prepared-{uuid.uuid4().hex}"), spec) as own:
        frames = model_frames(own, as_of, spec)
        for name in MODELS:
            if name == "block_tx_counts_view":
                writes.write_view(frames[name], name)
            else:
                partition_by = "block_date" if name in PARTITIONED else None
                writes.write_table(frames[name], os.path.join(out_root, name), partition_by, ROWS_PER_FILE)
    tests = quality.declared_tests({n: _stored(spark, out_root, n) for n in MODELS})
    failing = [f"{r.model} {r.test}: {r.failures}" for r in tests.where(F.col("failures") > 0).collect()]
    if failing:
        warnings.warn("declared tests failed: " + "; ".join(failing), stacklevel=2)
    return _row_counts(spark, out_root, MODELS)


def daily_refresh(src: Sources, arrived: Sources, out_root: str, as_of: dt.datetime, spec: ChainSpec = HUB) -> DataFrame:
    """The scheduled daily run over tables stored under ``out_root``.

    ``src`` holds all rows known by now and ``arrived`` those that came since the last run;
    for the first run, both are the same.  Daily models are summed again for the days that
    arrived rows touch, block counts follow their write strategy, the rest is rebuilt; then
    the declared tests run.  Block counts are compacted where they changed.  Returns
    ``(model, action, row_count)`` plus one row per failing test.
    """
    spark = src.spark
    models.refresh_models(src, arrived, out_root, f"{as_of:%Y%m%dT%H%M%S}", spec)
    actions = dict.fromkeys([*models.FLOW_TABLES, *models.DAILY_MODELS], "incremental")
    for name, strategy in INCREMENTAL_BLOCKS.items():
        path = os.path.join(out_root, name)
        blocks.refresh_block_tx_counts(src, path, strategy, as_of)
        writes.compact(spark, path, "block_date", ROWS_PER_FILE, blocks.in_window(as_of, blocks.INCREMENTAL_DAYS))
        actions[name] = "incremental"
    counts = blocks.block_tx_counts(src, as_of, blocks.INCREMENTAL_DAYS)
    writes.write_view(counts, "block_tx_counts_view")
    writes.write_table(counts, os.path.join(out_root, "block_tx_counts_table"), "block_date", ROWS_PER_FILE)
    writes.write_table(supply.usdc_circulating_supply(src, spec, as_of), os.path.join(out_root, "usdc_circulating_supply"))
    actions |= {"block_tx_counts_view": "view", "block_tx_counts_table": "rebuilt", "usdc_circulating_supply": "rebuilt"}
    tests = quality.declared_tests({n: _stored(spark, out_root, n) for n in MODELS})
    counts = _row_counts(spark, out_root, MODELS)
    action_df = spark.createDataFrame([(k, v) for k, v in actions.items()], "model string, action string")
    report = counts.join(action_df, "model").select("model", "action", "row_count")
    failed = tests.where(F.col("failures") > 0).select(
        F.concat_ws(":", "model", "test").alias("model"), F.lit("test_failed").alias("action"), F.col("failures").alias("row_count"))
    return report.unionByName(failed)
