"""Physical plans: filters reach the scan, columns are pruned, no Python runs, transactions is joined once."""

import re

import pytest

from mintflow.plans import overview, supply, users, volume


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("build", [volume.usdc_daily_vol, volume.usdn_daily_vol, users.usdc_dau, users.usdn_dau,
                                   supply.usdn_circulating_supply, supply.usdc_circulating_supply_daily])
def test_no_python_and_pushed_filters(src01, build):
    plan = _plan(build(src01))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [" in plan


@pytest.mark.parametrize("build", [volume.usdc_daily_vol, volume.usdn_daily_vol, users.usdc_dau, users.usdn_dau,
                                   overview.daily_overview])
def test_transactions_joined_once(src01, build):
    plan = _plan(build(src01))
    locations = re.findall(r"Location: InMemoryFileIndex \[([^\]]*)\]", plan)
    assert len([loc for loc in locations if loc.endswith("/transactions.parquet")]) == 1


def test_scan_reads_only_needed_columns(src01):
    plan = _plan(supply.usdn_daily_mints(src01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"block_timestamp", "event_type", "attribute_key", "attribute_value"}


def test_time_bound_pushed_as_literal(src01):
    plan = _plan(volume.leg_volume(src01, "usdn_vol_bridge"))
    assert "GreaterThanOrEqual(block_timestamp,2025-03-05T00:00)" in plan


@pytest.mark.parametrize("build", [volume.usdc_daily_vol, volume.bank_send_coins, users.usdc_dau, users.usdn_dau,
                                   users.usdc_act_send, supply.usdc_circulating_supply_daily])
def test_json_parsed_once_per_scan(src01, build):
    # A filter on a parsed field must not pull the parse into the filter, once per reference.
    df = build(src01)
    locations = re.findall(r"Location: InMemoryFileIndex \[([^\]]*)\]", _plan(df))
    scans = len([loc for loc in locations if loc.endswith(("/tx_messages.parquet", "/message_events.parquet"))])
    assert 0 < df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= scans
