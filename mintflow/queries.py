"""Entry points: each query as a function of ``(spark, root)``.

``root`` is the folder holding the source tables as ``{name}.parquet``.  Each
function reads the whole tables.  The daily series and the snapshot are written
as tables, tested and read back; other queries return a DataFrame that has not
run yet.  Stored tables lie under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintflow.functions.time import ts_literal
from mintflow.operators.quality import report_failures
from mintflow.operators.writes import write_table
from mintflow.plans import analyses, archive, blocks, flows, jobs, messages, models, overview, quality, refresh, supply, trace, users, volume
from mintflow.session import state_root
from mintflow.sources import Sources, load_sources as _load_sources
from mintflow.spec import HUB


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return state_root(spark, f"{name}-{uuid.uuid4().hex}")


def _published(name: str, df: DataFrame, order: Column | None = None, **tests: list[str]) -> DataFrame:
    """``df`` written as a table and read back, after the tests declared for it."""
    stored = write_table(df, _fresh_folder(df.sparkSession, name))
    report_failures(name, stored, **tests)
    return stored if order is None else stored.orderBy(order)


# Supply.
def usdc_daily_mints(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdc_daily_mints", supply.usdc_daily_mints(_src(spark, root)))


def usdc_daily_burns(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdc_daily_burns", supply.usdc_daily_burns(_src(spark, root)))


def usdn_daily_mints(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_daily_mints", supply.usdn_daily_mints(_src(spark, root)), not_null=["date"])


def usdn_daily_burns(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_daily_burns", supply.usdn_daily_burns(_src(spark, root)), not_null=["date"])


def usdn_daily_yields(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_daily_yields", supply.usdn_daily_yields(_src(spark, root)), not_null=["date"])


def usdc_circulating_supply_daily(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdc_circulating_supply_daily", supply.usdc_circulating_supply_daily(_src(spark, root)), F.asc("date"))


def usdn_circulating_supply(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_circulating_supply", supply.usdn_circulating_supply(_src(spark, root)), F.asc("date"), unique=["date"], not_null=["date"])


def usdc_circulating_supply(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot stamped with the run clock (see ``run_clock``)."""
    src = _src(spark, root)
    return _published("usdc_circulating_supply", supply.usdc_circulating_supply(src, as_of=run_clock(src)), not_null=["updated_at"])


def usdc_supply_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return supply.usdc_supply_reconcile(_src(spark, root))


# Volume legs and marts.
def usdc_vol_cctp(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_cctp")


def usdc_vol_cctp_legacy_in(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_cctp_legacy_in")


def usdc_vol_cctp_legacy_out(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_cctp_legacy_out")


def usdc_vol_ibc(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_ibc")


def usdc_vol_swap(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_swap")


def usdc_vol_send(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdc_vol_send")


def usdn_vol_swap(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_swap")


def usdn_vol_mint(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_mint")


def usdn_vol_burn(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_burn")


def usdn_vol_vault(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_vault")


def usdn_vol_send(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_send")


def usdn_vol_bridge(spark: SparkSession, root: str) -> DataFrame:
    return volume.leg_volume(_src(spark, root), "usdn_vol_bridge")


def usdc_daily_vol(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdc_daily_vol", volume.usdc_daily_vol(_src(spark, root)), F.desc("date"))


def usdn_daily_vol(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_daily_vol", volume.usdn_daily_vol(_src(spark, root)), F.desc("date"))


def block_event_days(spark: SparkSession, root: str) -> DataFrame:
    return volume.block_event_days(_src(spark, root))


def bank_send_coins(spark: SparkSession, root: str) -> DataFrame:
    return volume.bank_send_coins(_src(spark, root))


# Users.
def usdc_act_bridge_sender(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_bridge_sender(_src(spark, root))


def usdc_act_bridge_receiver(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_bridge_receiver(_src(spark, root))


def usdc_act_cctp_in(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_cctp_in(_src(spark, root))


def usdc_act_cctp_out(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_cctp_out(_src(spark, root))


def usdc_act_mint_burn(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_mint_burn(_src(spark, root))


def usdc_act_send(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_send(_src(spark, root))


def usdc_act_swap(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_act_swap(_src(spark, root))


def usdn_act_bridge_sender(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_bridge_sender(_src(spark, root))


def usdn_act_bridge_receiver(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_bridge_receiver(_src(spark, root))


def usdn_act_swap(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_swap(_src(spark, root))


def usdn_act_portal(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_portal(_src(spark, root))


def usdn_act_signer(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_signer(_src(spark, root))


def usdn_act_send_from(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_send_from(_src(spark, root))


def usdn_act_send_to(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_act_send_to(_src(spark, root))


def usdc_dau(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdc_dau", users.usdc_dau(_src(spark, root)), F.desc("date"))


def usdn_dau(spark: SparkSession, root: str) -> DataFrame:
    return _published("usdn_dau", users.usdn_dau(_src(spark, root)), F.desc("date"))


def usdc_dau_approx(spark: SparkSession, root: str) -> DataFrame:
    return users.usdc_dau_approx(_src(spark, root))


def usdn_dau_approx(spark: SparkSession, root: str) -> DataFrame:
    return users.usdn_dau_approx(_src(spark, root))


# Sources.
def load_sources(spark: SparkSession, root: str) -> DataFrame:
    return _load_sources(_src(spark, root))


# Run clock of the scheduled jobs: 08:00 UTC on the last day with foreign-chain
# blocks, the morning run that sees that day.  Derived from the data, so that
# the lookback windows hold rows whatever the wall clock says.
def run_clock(src: Sources) -> dt.datetime:
    last = src.chain_transactions.agg(F.max("block_date")).first()[0]
    return dt.datetime.combine(last, dt.time(8, 0))


def daily_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview.daily_overview(_src(spark, root))


# Block counts: the view and the rebuilt table at the run clock; the three
# incremental tables after a full first run the day before and an incremental
# second run at the run clock.
def block_tx_counts_view(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return blocks.block_tx_counts_view(src, run_clock(src))


def block_tx_counts_table(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return blocks.block_tx_counts_table(src, _fresh_folder(spark, "block_tx_counts_table"), run_clock(src))


def _two_runs(spark: SparkSession, root: str, strategy: str) -> DataFrame:
    src = _src(spark, root)
    second = run_clock(src)
    target = _fresh_folder(spark, f"block_tx_counts_{strategy}")
    blocks.refresh_block_tx_counts(src, target, strategy, second - dt.timedelta(days=1))
    return blocks.refresh_block_tx_counts(src, target, strategy, second)


def block_tx_counts_merge(spark: SparkSession, root: str) -> DataFrame:
    return _two_runs(spark, root, "merge")


def block_tx_counts_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    return _two_runs(spark, root, "delete_insert")


def block_tx_counts_append(spark: SparkSession, root: str) -> DataFrame:
    return _two_runs(spark, root, "append")


# Quality.
def dq_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_null_counts(_src(spark, root))


def dq_repeated_tx_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_repeated_tx_ids(_src(spark, root))


def dq_repeated_tx_height_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_repeated_tx_height_pairs(_src(spark, root))


def declared_data_tests(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return jobs.declared_data_tests(src, _fresh_folder(spark, "declared_data_tests"), run_clock(src))


# Scheduled jobs, writing under a fresh folder of the checkpoint storage.
def build_all(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    return jobs.build_all(src, _fresh_folder(spark, "build_all"), run_clock(src))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Two scheduled mornings: the first one builds from what the chain had by then, the second meets a new day."""
    src = _src(spark, root)
    clock = run_clock(src)
    before = clock - dt.timedelta(days=1)
    out = _fresh_folder(spark, "daily_refresh")
    seen = src.within(end=ts_literal(before), whole=())
    jobs.daily_refresh(seen, seen, out, before)
    return jobs.daily_refresh(src, src.within(start=ts_literal(before), whole=()), out, clock)


# Backfills.
def usdc_supply_replay(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    stored = refresh.replay_supply(src, _fresh_folder(spark, "usdc_supply_replay"), refresh.USDC)
    return refresh.published(stored, refresh.USDC)


def usdn_supply_replay(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root)
    stored = refresh.replay_supply(src, _fresh_folder(spark, "usdn_supply_replay"), refresh.USDN, start=HUB.usdn_start)
    return refresh.published(stored, refresh.USDN)


def bridge_positions(spark: SparkSession, root: str) -> DataFrame:
    return flows.bridge_positions(_src(spark, root))


def usdn_peg_daily(spark: SparkSession, root: str) -> DataFrame:
    return analyses.usdn_peg_daily(_src(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return analyses.user_retention(_src(spark, root))


def cctp_feed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return analyses.cctp_feed_reconcile(_src(spark, root))


def volume_audit(spark: SparkSession, root: str) -> DataFrame:
    return analyses.volume_audit(_src(spark, root))


# Tables kept current from newly arrived rows, in two batches: until the middle of the chain's span, and the rest.
def _middle(src: Sources) -> Column:
    first, last = src.tx_messages.agg(F.min("block_timestamp"), F.max("block_timestamp")).first()
    return ts_literal(first + (last - first) / 2 if first else dt.datetime(2024, 1, 1))


def archive_sources(spark: SparkSession, root: str) -> DataFrame:
    """The seven chain tables stored by UTC day, and what each day holds."""
    src, folder = _src(spark, root), _fresh_folder(spark, "archive")
    cut = _middle(src)
    archive.archive_rows(src.within(end=cut, whole=()), folder, "first")
    archive.archive_rows(src.within(start=cut, whole=()), folder, "second")
    archive.compact_archive(spark, folder)
    return archive.archive_summary(spark, folder)


def user_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row for each user of each coin, built from the first batch and updated from the second."""
    src, folder = _src(spark, root), _fresh_folder(spark, "user_registry")
    cut = _middle(src)
    seen = src.within(end=cut, whole=())
    models.refresh_users(seen, seen, folder, "first")
    return models.refresh_users(src, src.within(start=cut, whole=()), folder, "second")


def gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """What changes in the published daily figures when a week that the feed had missed is filled in."""
    missed = [dt.date(2025, 3, 10) + dt.timedelta(days=n) for n in range(7)]
    return models.backfill(_src(spark, root), _fresh_folder(spark, "gap_backfill"), missed)


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded once, with the success of its transaction; the second batch decodes only what is new."""
    src, folder = _src(spark, root), _fresh_folder(spark, "decoded_messages")
    cut = _middle(src)
    seen = src.within(end=cut, whole=())
    messages.refresh_messages(seen, seen, folder, "first")
    return messages.refresh_messages(src, src.within(start=cut, whole=()), folder, "second")
