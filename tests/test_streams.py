"""Stream jobs run over copies of the sf0.01 tables, in two waves with a restart, against the batch queries."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mintflow.plans import supply, users
from mintflow.spec import HUB
from mintflow.streaming import usdc_supply_stream, users_approx_stream, users_stream
from tests.builders import ok, sources
from tests.conftest import assert_same_rows, data_dir
from tests.test_marts import bridge, message

D = dt.date


def _stage(spark, tables, inbox, wave):
    """Write every table's rows of one half of its days as a new file in its stream folder."""
    for t in tables:
        df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet"))
        cut = F.dayofmonth("block_timestamp") <= 15
        part = df.where(cut if wave == 0 else ~cut | F.col("block_timestamp").isNull())
        part.coalesce(1).write.mode("append").parquet(os.path.join(inbox, t))


def test_approx_users_stream_within_bound_of_exact(spark, src01, tmp_path):
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    folders = {t: os.path.join(inbox, t) for t in users_approx_stream.TABLES}
    for wave in (0, 1):
        _stage(spark, users_approx_stream.TABLES, inbox, wave)
        query = users_approx_stream.start(spark, folders, out, ckpt, max_files_per_trigger=1, rollup_every=1)
        query.processAllAvailable()
        query.stop()
    got = {r.date: r.daily_active_users_approx for r in users_approx_stream.result(spark, out).collect()}
    exact = {r.date: r.daily_active_users for r in users.usdc_dau(src01).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 2), (day, got[day], n)


def test_usdc_supply_stream_equals_full_build(spark, src01, tmp_path):
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    folders = {t: os.path.join(inbox, t) for t in usdc_supply_stream.TABLES}
    for wave in (0, 1):
        _stage(spark, usdc_supply_stream.TABLES, inbox, wave)
        query = usdc_supply_stream.start(spark, folders, out, ckpt, max_files_per_trigger=1)
        query.processAllAvailable()
        query.stop()
    got = usdc_supply_stream.result(spark, out)
    assert got.columns == supply.USDC_SUPPLY_COLUMNS
    assert_same_rows(got.collect(), supply.usdc_circulating_supply_daily(src01).collect())


def test_late_transaction_and_earlier_first_day(spark, tmp_path):
    """Made-up users: one is first seen on a later day, another's transaction arrives after its message."""
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    folders = {t: os.path.join(inbox, t) for t in users_stream.TABLES}
    claim = message(HUB.claim_msg, "2025-03-10 10:00", "t", signer="hub1late")
    waves = [
        {"bridge_transfers": [bridge("2025-03-12 10:00", "x", "uusdn", 1, "hub1a", None)], "tx_messages": [claim]},
        {"bridge_transfers": [bridge("2025-03-10 10:00", "y", "uusdn", 1, "hub1a", None)], "transactions": ok("t", height=1)},
    ]
    expected = [[(D(2025, 3, 12), 1, 1, 1)], [(D(2025, 3, 12), 1, 0, 2), (D(2025, 3, 10), 2, 2, 2)]]
    for rows, published in zip(waves, expected):
        for table, folder in folders.items():
            sources(spark, **rows).table(table).write.mode("append").parquet(folder)
        query = users_stream.start(spark, folders, out, ckpt)
        query.processAllAvailable()
        query.stop()
        assert [tuple(r) for r in users_stream.result(spark, out).collect()] == published
    assert not os.path.exists(os.path.join(ckpt, "state"))  # history is stored once, not copied between executors


def test_batch_of_many_days_is_stored_in_few_files(spark, tmp_path):
    days = [D(2025, 3, 1) + dt.timedelta(days=n) for n in range(60)]
    for batch_id, name in enumerate(("a", "b", "a")):
        pairs = spark.createDataFrame([(day, name) for day in days], "date date, address string")
        users_stream.apply_batch(spark, pairs, str(tmp_path), batch_id)
    assert len(list((tmp_path / "pairs").rglob("*.parquet"))) < 30
    found = [tuple(r) for r in users_stream.result(spark, str(tmp_path)).collect()]
    assert found == [(day, 2, 2 * (day == days[0]), 2) for day in reversed(days)]
