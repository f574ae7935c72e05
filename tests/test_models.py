"""Models, users and the archive brought up to date by batches equal full builds.

All addresses, ids and amounts are invented for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mintflow.functions.time import ts_literal
from mintflow.operators import writes
from mintflow.plans import archive, jobs, messages, models, supply, users, volume
from mintflow.spec import HUB
from tests.builders import sources, ts
from tests.test_marts import M, bridge, cctp, coins, day_seen, event, message, swap

D = dt.date
FULL = {
    "usdc_circulating_supply_daily": supply.usdc_circulating_supply_daily, "usdn_circulating_supply": supply.usdn_circulating_supply,
    "usdc_daily_vol": volume.usdc_daily_vol, "usdn_daily_vol": volume.usdn_daily_vol, "usdc_dau": users.usdc_dau, "usdn_dau": users.usdn_dau,
}


def done(tx, when, code=0):
    return {"tx_id": tx, "tx_code": code, "block_height": 1, "block_timestamp": ts(when)}


@pytest.fixture(scope="module")
def chain(spark):
    """Four days in March 2025; the transaction of a fact of the 7th is only seen on the 9th, and once more on the 10th."""
    a, b, c, d = (f"2025-03-{n} 10:00" for n in ("07", "08", "09", "10"))
    coin = f'{{"denom":"uusdc","amount":"{9 * M}"}}'
    return sources(
        spark,
        transactions=[done("t", a), done("late", c), done("late", d), done("failed", a, 5), done("u", d)],
        block_events=day_seen(a, c, d) + [event(HUB.portal_in_event, k, v, w) for w in (a, d) for k, v in (("amount", f'"{5 * M}"'), ("recipient", '"hub1f"'))],
        message_events=[event(HUB.mint_event_new, "amount", coin, w, "t") for w in (a, b, d)] + [event(HUB.portal_out_event, "amount", f'"{M}"', b, "t")],
        bridge_transfers=[bridge(a, "late", "uusdc", 2, "hub1a", "osmo1b"), bridge(b, "t", "uusdc", 3, "hub1b", "osmo1b"), bridge(d, "u", "uusdn", 4, "hub1a", "")],
        cctp_transactions=[cctp(c, "t", "0", "4", "uusdc", 5, "0x1", "hub1a"), cctp(d, "failed", "0", "4", "uusdc", 5, "0x1", "hub1x")],
        swaps=[swap(a, "t", "uusdn", "uusdc", 3, 3, "hub1b"), swap(b, "late", "uusdn", "uatom", 3, 3, "hub1a")],
        tx_messages=[message(HUB.send_msg, a, "late", from_address="hub1c", to_address="hub1b", amount=coins(("uusdc", 6), ("uusdn", 1)))],
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def assert_current(src, root):
    for name, build in FULL.items():
        assert rows(writes.read_table(src.spark, f"{root}/{name}")) == rows(build(src)), name
    kept = users.usdc_activity(src, src.transactions).withColumn("token", F.lit("USDC")).unionByName(
        users.usdn_activity(src, src.transactions).withColumn("token", F.lit("USDN")))
    registry = kept.groupBy("token", "address").agg(F.min("date"), F.max("date"), F.count_distinct("date"), F.array_sort(F.collect_set("channel")))
    assert rows(writes.read_table(src.spark, f"{root}/user_registry").drop("bucket")) == rows(registry)


def test_batches_with_late_transactions_equal_a_full_build(chain, tmp_path):
    cuts, root = [ts_literal(dt.datetime(2025, 3, n)) for n in (9, 10)], str(tmp_path)
    seen = chain.within(end=cuts[0], whole=())
    models.refresh_models(seen, seen, root, "one")
    assert_current(seen, root)
    models.refresh_models(chain.within(end=cuts[1], whole=()), chain.within(*cuts, whole=()), root, "two")
    models.refresh_models(chain, chain.within(start=cuts[1], whole=()), root, "three")
    assert_current(chain, root)


def test_backfill_that_stops_runs_again(chain, tmp_path, monkeypatch):
    root, missed = str(tmp_path), [D(2025, 3, 9)]
    refresh_registry, calls = models._refresh_registry, []

    def failing_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("the disk is gone")
        refresh_registry(*args)

    monkeypatch.setattr(models, "_refresh_registry", failing_once)
    with pytest.raises(OSError, match="the disk is gone"):
        models.backfill(chain, root, missed)
    models.refresh_models(chain, chain.on_days(missed, whole=()), root, "after")
    assert_current(chain, root)


def test_backfill_lists_changed_figures(chain, tmp_path):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in models.backfill(chain, str(tmp_path), [D(2025, 3, 9)]).collect()}
    assert found["usdc_daily_vol", D(2025, 3, 9), "cctp_volume"] == (None, 5.0)
    # the transaction of the 7th counted once without the row that was missed, and twice with it
    assert found["usdc_daily_vol", D(2025, 3, 7), "ibc_volume"] == (2.0, 4.0)
    assert not [k for k in found if k[0].endswith("supply") or k[0].endswith("supply_daily")]
    assert all(before != after for before, after in found.values())


def test_archive_adds_each_batch_once_and_leaves_other_days(chain, spark, tmp_path):
    root, cut = str(tmp_path), ts_literal(dt.datetime(2025, 3, 8, 10))
    archive.archive_rows(chain.within(end=cut, whole=()), root, "one")
    before = set(writes.read_table(spark, f"{root}/block_events").inputFiles())
    for _ in range(2):
        archive.archive_rows(chain.within(start=cut, whole=()), root, "two")
    assert before < set(writes.read_table(spark, f"{root}/block_events").inputFiles())
    archive.compact_archive(spark, root)
    stored = archive.archived(spark, root)
    for name in archive.TABLES:
        assert rows(stored.table(name)) == rows(chain.table(name)), name
    copies = sources(spark, swaps=[swap("2025-03-07", "t", "uusdn", "uusdc", 3, 3, s) for s in ("a", "a", None)])
    archive.archive_rows(copies, f"{root}/copies", "one")
    assert [tuple(r)[:4] for r in archive.archive_summary(spark, f"{root}/copies").collect()] == [("swaps", D(2025, 3, 7), 3, 2)]


def test_archive_is_read_by_day(chain, spark, tmp_path):
    archive.archive_rows(chain, str(tmp_path), "one")
    stored = archive.archived(spark, str(tmp_path))
    assert rows(volume.usdc_daily_vol(stored)) == rows(volume.usdc_daily_vol(chain))

    def plan(df):
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # long paths would be cut
        try:
            return df._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.maxMetadataStringLength")

    scans = [line for line in plan(volume.usdn_daily_vol(stored)).splitlines() if "FileScan" in line and "swaps" in line]
    assert scans and all("PartitionFilters: [isnotnull(day" in line and "2025-03-05" in line for line in scans)
    days = volume.block_event_days(stored)
    assert "ReadSchema: struct<>" in plan(days)
    assert sorted(r.date for r in days.collect()) == [D(2025, 3, 7), D(2025, 3, 9), D(2025, 3, 10)]


def test_messages_are_decoded_once_and_learn_of_late_transactions(spark, tmp_path):
    a, b = "2025-03-07 10:00", "2025-03-09 10:00"
    bodies = ['{"signer":"s","amount":"5"}', '{"from_address":{},"to_address":" T ","amount":[{"denom":"uusdn","amount":7},{"amount":[1]},3]}',
              '{"amount":{"denom":"x"}}', '{"amount":null}', "{broken", ""]
    sent = [message("/kind", a, "late", height=2) | {"msg_index": n, "message": body} for n, body in enumerate(bodies)]
    src = sources(spark, tx_messages=[*sent, sent[0], message("/kind", b, "t", signer="u")],
                  transactions=[done("t", a), done("late", b), done("late", b), done("late", b) | {"block_height": 2}, done("late", b, 5)])
    cut, path = ts_literal(dt.datetime(2025, 3, 8)), str(tmp_path)
    seen = src.within(end=cut, whole=())
    messages.refresh_messages(seen, seen, path, "one")
    for _ in range(2):
        found = messages.refresh_messages(src, src.within(start=cut, whole=()), path, "two")
    assert rows(found) == rows(messages.refresh_messages(src, src, f"{path}/full", "one"))
    late = found.where("tx_id = 'late'").orderBy("msg_index").collect()
    assert [(r.signer, r.from_address, r.to_address, r.coins and [tuple(c) for c in r.coins], r.copies) for r in late] == [
        ("s", None, None, [(None, "5")], 2), (None, None, " T ", [("uusdn", "7"), (None, None), (None, "3")], 1), (None, None, None, [("x", None)], 1),
        *[(None, None, None, None, 1)] * 3]
    assert {(r.successes, r.successes_at_height) for r in late} == {(3, 1)}


def test_daily_runs_and_full_build_agree(chain, tmp_path):
    as_of = dt.datetime(2025, 3, 11, 8)
    daily, full, cut = str(tmp_path / "daily"), str(tmp_path / "full"), ts_literal(dt.datetime(2025, 3, 10))
    seen = chain.within(end=cut, whole=())
    jobs.daily_refresh(seen, seen, daily, as_of - dt.timedelta(days=1))
    report = jobs.daily_refresh(chain, chain.within(start=cut, whole=()), daily, as_of)
    assert {r.model for r in report.collect()} == set(jobs.MODELS)
    assert_current(chain, daily)
    jobs.build_all(chain, full, as_of)
    for name, build in FULL.items():
        stored = writes.read_table(chain.spark, f"{full}/{name}")
        assert rows(stored.select(*build(chain).columns)) == rows(build(chain)), name
    assert rows(writes.read_table(chain.spark, f"{full}/usdc_circulating_supply")) == rows(
        writes.read_table(chain.spark, f"{daily}/usdc_circulating_supply"))
