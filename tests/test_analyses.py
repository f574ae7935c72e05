"""The transfer ledger and the analyses on a few made-up facts whose results are worked out by hand.

All addresses, ids and amounts are invented for the tests.
"""

import datetime as dt

import pytest
from mintflow.plans import analyses
from mintflow.spec import HUB
from tests.builders import ok, sources, ts
from tests.test_marts import bridge, cctp, coins, day_seen, event, message, swap

D = dt.date
M = 1_000_000


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def facts(spark):
    one, two = "2025-03-07 10:00", "2025-03-08 10:00"
    sent = message(HUB.send_msg, one, "t", from_address="hub1a", to_address="hub1b", amount=coins(("uusdn", 6), ("uatom", 1)))
    return sources(
        spark,
        transactions=ok("t", "t") + ok("failed", code=5),
        tx_messages=[sent, sent],
        bridge_transfers=[bridge(two, "t", "uusdc", 2, "hub1c", "osmo1b"), bridge(two, "t", "uusdn", 2, "hub1b", None), bridge(two, "failed", "uusdc", 9, "a", "b")],
        cctp_transactions=[cctp(one, "t", "0", "4", "uusdc", 5, "0x1", "hub1c"), cctp(two, "t", "0", "4", "uusdc", 7, "0x1", "hub1c")],
    )


def test_peg_takes_prices_in_order_of_time(spark):
    trades = [swap("2025-03-07 12:00", "t", "uusdn", "uusdc", 10, 9), swap("2025-03-07 10:00", "t", "uusdc", "uusdn", 11, 10),
              swap("2025-03-07 11:00", "t", "uusdn", "uusdc", 20, 20), swap("2025-03-07 11:00", "none", "uusdn", "uusdc", 1, 50)]
    src = sources(spark, transactions=ok("t", "t"), swaps=trades + trades[:1])
    assert rows(analyses.usdn_peg_daily(src)) == [(D(2025, 3, 7), 1.1, 1.1, 0.9, 0.9, 1.0, 40.0, 3)]


def test_retention_fills_idle_months(spark):
    moves = [("2025-03-07", "a"), ("2025-03-09", "b"), ("2025-05-01", "a"), ("2025-05-02", "c")]
    src = sources(spark, bridge_transfers=[bridge(d, None, "uusdn", 1, a, a) for d, a in moves])
    assert rows(analyses.user_retention(src)) == [
        ("USDN", D(2025, 3, 1), 0, 2, 2, 1.0), ("USDN", D(2025, 3, 1), 1, 2, 0, 0.0), ("USDN", D(2025, 3, 1), 2, 2, 1, 0.5), ("USDN", D(2025, 5, 1), 0, 1, 1, 1.0)]


def test_feeds_are_reconciled_by_transaction(spark):
    when = "2024-12-01 12:00"
    minted = [event(HUB.cctp_mint_event, "amount", v, when, t) for t, v in (("both", '"5000000"'), ("off", '"1000000"'), ("event", "x"))]
    src = sources(spark, message_events=minted + minted[:1], cctp_transactions=[cctp(when, t, "0", "4", "uusdc", 5) for t in ("both", "off", "table")])
    day = D(2024, 12, 1)
    assert rows(analyses.cctp_feed_reconcile(src)) == [
        (day, "different", 1, 1.0, 5.0), (day, "equal", 1, 5.0, 5.0), (day, "event_only", 1, 0.0, 0.0), (day, "table_only", 1, 0.0, 5.0)]


def test_audit_shows_copies_repeats_gaps_and_missing_transactions(spark):
    seen, unseen = "2025-03-07 10:00", "2025-03-08 10:00"
    moved = bridge(seen, "t", "uusdn", 5, "a", "b")
    src = sources(spark, transactions=ok("t", "t"), block_events=day_seen(seen),
                  bridge_transfers=[moved, moved, bridge(unseen, "t", "uusdn", 3, "a", "b"), bridge(seen, "none", "uusdn", 2, "a", "b")])
    assert rows(analyses.volume_audit(src)) == [(D(2025, 3, 7), "USDN", "bridge", 20.0, 5.0, 2.0), (D(2025, 3, 8), "USDN", "bridge", 0.0, 3.0, 0.0)]
