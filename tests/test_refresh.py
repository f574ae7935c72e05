"""Incremental supply refreshes equal full builds; the literal restart mode; the day-by-day replay."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mintflow.functions.time import ts_literal
from mintflow.operators import writes
from mintflow.plans import refresh, supply
from mintflow.spec import HUB
from tests.builders import sources
from tests.test_cases import be, me

D = dt.date


def _usdn(spark):
    return sources(spark,
                   block_events=[be(HUB.portal_in_event, "amount", '"7000000"', "2025-02-28 10:00"),
                                 be(HUB.portal_in_event, "amount", '"100000000"', "2025-03-01 10:00"),
                                 be(HUB.index_event, "yield_accrued", '"1000000"', "2025-03-02 10:00"),
                                 be(HUB.portal_in_event, "amount", '"5000000"', "2025-03-03 10:00"),
                                 be(HUB.portal_in_event, "amount", '"2500000"', "2025-03-06 10:00")],
                   message_events=[me(HUB.portal_out_event, "amount", '"30000000"', "2025-03-02 11:00")])


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_carry_and_restart(spark, tmp_path):
    src = _usdn(spark)
    cut = ts_literal(D(2025, 3, 3))
    for mode, last_total in (("carry", 78.5), ("restart", 7.5)):
        target = os.path.join(str(tmp_path), mode)
        refresh.refresh_supply(src.within(end=cut), target, refresh.USDN)
        out = refresh.published(refresh.refresh_supply(src, target, refresh.USDN, mode=mode), refresh.USDN).collect()
        assert [r.date for r in out] == [D(2025, 3, 1), D(2025, 3, 2), D(2025, 3, 3), D(2025, 3, 6)]
        assert out[-1].total_circulating == last_total


def test_restart_on_empty_table_stays_empty(spark, tmp_path):
    target = os.path.join(str(tmp_path), "t")
    out = refresh.refresh_supply(_usdn(spark), target, refresh.USDN, mode="restart")
    assert out.count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cut_day=st.integers(min_value=0, max_value=8), lookback=st.integers(min_value=0, max_value=3))
def test_incremental_equals_full_for_any_cut(spark, tmp_path_factory, cut_day, lookback):
    src = _usdn(spark)
    target = str(tmp_path_factory.mktemp("inc"))
    cut = ts_literal(D(2025, 2, 27) + dt.timedelta(days=cut_day))
    refresh.refresh_supply(src.within(end=cut), target, refresh.USDN)
    out = refresh.published(refresh.refresh_supply(src, target, refresh.USDN, lookback=lookback), refresh.USDN)
    assert _rows(out) == _rows(supply.usdn_circulating_supply(src))
    again = refresh.published(refresh.refresh_supply(src, target, refresh.USDN, lookback=lookback), refresh.USDN)
    assert _rows(again) == _rows(out)


def test_replay_refreshes_every_day_and_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    src = _usdn(spark)
    target = os.path.join(str(tmp_path), "r")
    refresh_day, days = refresh._refresh, []

    def failing_on_the_fourth_day(*args):
        days.append(args)
        if len(days) == 4:
            raise OSError("the disk is gone")
        return refresh_day(*args)

    monkeypatch.setattr(refresh, "_refresh", failing_on_the_fourth_day)
    with pytest.raises(OSError, match="the disk is gone"):
        refresh.replay_supply(src, target, refresh.USDN, start=D(2025, 2, 28))
    # no flow counts before March, so the first of the three refreshes stored an empty table
    assert sorted(r.date for r in writes.read_table(spark, target).collect()) == [D(2025, 3, 1), D(2025, 3, 2)]
    out = refresh.published(refresh.replay_supply(src, target, refresh.USDN), refresh.USDN)
    assert _rows(out) == _rows(supply.usdn_circulating_supply(src))
    # three days before the stop and the day of it, then 2 to 6 March
    assert len(days) == 4 + 5
    # an empty table and one version for each of the four days with a flow
    assert len(os.listdir(target)) == 1 + 4


def test_replay_continues_balances_without_reading_them_back(spark, tmp_path, monkeypatch):
    src, target, read = _usdn(spark), os.path.join(str(tmp_path), "r"), []
    newest = refresh._newest
    monkeypatch.setattr(refresh, "_newest", lambda *args: read.append(args) or newest(*args))
    out = refresh.published(refresh.replay_supply(src, target, refresh.USDN), refresh.USDN)
    assert _rows(out) == _rows(supply.usdn_circulating_supply(src))
    assert len(read) == 1


def test_refresh_writes_only_days_that_changed(spark, tmp_path):
    src, target = _usdn(spark), os.path.join(str(tmp_path), "t")
    refresh.refresh_supply(src.within(end=ts_literal(D(2025, 3, 4))), target, refresh.USDN)
    before = set(writes.read_table(spark, target).inputFiles())
    for _ in range(2):  # the second refresh finds nothing new
        files = set(refresh.refresh_supply(src, target, refresh.USDN).inputFiles())
        assert before < files and [f.split("date=")[1][:10] for f in files - before] == ["2025-03-06"]
        assert len(os.listdir(target)) == 2
    # a day whose rows are taken back goes, too
    fewer = src.with_frames(block_events=src.block_events.where("block_timestamp < '2025-03-06'"))
    assert refresh.refresh_supply(fewer, target, refresh.USDN).count() == 3


def test_replay_without_flows_stores_an_empty_table(spark, tmp_path):
    target = os.path.join(str(tmp_path), "r")
    assert refresh.replay_supply(sources(spark), target, refresh.USDC).count() == 0
    assert writes.read_table(spark, target).count() == 0


def test_late_row_in_lookback_is_picked_up(spark, tmp_path):
    src = _usdn(spark)
    target = os.path.join(str(tmp_path), "late")
    # The stored table missed a row of its last day; a refresh with lookback
    # recomputes that day.
    early = src.with_frames(block_events=src.block_events.where("block_timestamp < '2025-03-03 09:00'"))
    refresh.refresh_supply(early.within(end=ts_literal(D(2025, 3, 4))), target, refresh.USDN)
    out = refresh.published(refresh.refresh_supply(src, target, refresh.USDN), refresh.USDN)
    assert _rows(out) == _rows(supply.usdn_circulating_supply(src))
