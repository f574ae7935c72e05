"""Volume, user, reconciliation and overview jobs on a few made-up facts whose results are worked out by hand.

All addresses, ids and amounts are invented for the tests.
"""

import datetime as dt
import json

import pytest

from mintflow.functions.json import field, parse, scalar
from mintflow.plans import overview, supply, users, volume
from mintflow.spec import HUB
from tests.builders import ok, sources, ts

D = dt.date
M = 1_000_000


def event(kind, key, value, when, tx=None):
    return {"event_type": kind, "attribute_key": key, "attribute_value": value, "block_timestamp": ts(when), "tx_id": tx}


def day_seen(*days):
    return [event("rewards", "amount", "1", d) for d in days]


def message(kind, when, tx, height=1, **body):
    return {"tx_id": tx, "block_height": height, "block_timestamp": ts(when), "msg_index": 0, "message_type": kind, "message": json.dumps(body)}


def coins(*pairs):
    return [{"denom": d, "amount": str(a * M)} for d, a in pairs]


def bridge(when, tx, denom, amount, sender, receiver, protocol="ibc"):
    return {"tx_id": tx, "block_timestamp": ts(when), "protocol": protocol, "token_denom": denom, "token_amount": amount * M,
            "sender": sender, "receiver": receiver}


def cctp(when, tx, src, dst, denom, amount, sender=None, receiver=None):
    return {"tx_id": tx, "block_timestamp": ts(when), "src_domain": src, "dst_domain": dst, "token_denom": denom,
            "token_amount": amount * M, "sender": sender, "receiver": receiver}


def swap(when, tx, given, taken, amount_in, amount_out, sender="hub1s"):
    return {"tx_id": tx, "block_timestamp": ts(when), "sender": sender, "token_denom_in": given, "token_denom_out": taken,
            "token_amount_in": amount_in * M, "token_amount_out": amount_out * M}


def test_usdc_volume_by_channel(spark):
    old, new, unseen = "2024-03-01 12:00", "2024-12-01 12:00", "2024-12-02 12:00"
    src = sources(
        spark,
        transactions=ok("t") + ok("failed", code=5),
        block_events=day_seen(old, "2024-03-02", new),
        message_events=[event(HUB.cctp_mint_event, "amount", '"7000000"', old, "t"), event(HUB.cctp_mint_event, "amount", '"7x"', old, "t")],
        cctp_transactions=[
            cctp(old, "t", "4", "0", HUB.cctp_out_denom, 1), cctp(old, "t", "0", "4", "uusdc", 100),
            cctp(new, "t", "0", "4", "uusdc", 5), cctp(new, "t", "4", "4", "uusdc", 100), cctp(new, "failed", "0", "4", "uusdc", 100),
        ],
        bridge_transfers=[
            bridge(new, "t", "uusdc", 2, "hub1a", "osmo1b"), bridge(new, "t", "uusdc", 100, "hub1a", "hub1a"),
            bridge(new, "t", "uusdc", 100, "x", "y"), bridge(unseen, "t", "uusdc", 100, "hub1a", "osmo1b"),
        ],
        swaps=[swap(new, "t", "uusdc", "uatom", 3, 100), swap(new, "t", "uatom", "uusdc", 100, 4)],
        tx_messages=[
            message(HUB.send_msg, new, "t", from_address="hub1a", to_address="hub1b", amount=coins(("uusdc", 6), ("uatom", 100), ("uusdc", 1))),
            message(HUB.send_msg, new, "t", from_address="hub1a", to_address="osmo1b", amount=coins(("uusdc", 100))),
        ],
    )
    assert [tuple(r) for r in volume.usdc_daily_vol(src).collect()] == [
        (D(2024, 12, 1), 5.0, 2.0, 7.0, 7.0, 21.0, 29.0),
        (D(2024, 3, 2), 0.0, 0.0, 0.0, 0.0, 0.0, 8.0),
        (D(2024, 3, 1), 8.0, 0.0, 0.0, 0.0, 8.0, 8.0),
    ]
    assert [tuple(r) for r in volume.leg_volume(src, "usdc_vol_cctp_legacy_out").collect()] == [(D(2024, 3, 1), 1.0)]


def test_usdn_volume_by_channel(spark):
    early, day = "2025-03-04 23:59", "2025-03-06 01:00"
    src = sources(
        spark,
        transactions=ok("t"),
        block_events=day_seen(early, day) + [event(HUB.portal_in_event, "amount", '"10000000"', d) for d in (early, day)],
        message_events=[event(HUB.portal_out_event, "amount", '"4000000"', day, "no such transaction")],
        swaps=[swap(day, "t", "uusdc", "uusdn", 3, 100)],
        bridge_transfers=[bridge(day, "t", "uusdn", 8, "a", "a", "hyperlane"), bridge(day, "none", "uusdn", 100, "a", "b")],
        tx_messages=[
            message(HUB.lock_msg, day, "t", signer="hub1a", amount=str(5 * M)), message(HUB.unlock_msg, day, "t", signer="hub1a", amount=str(2 * M)),
            message(HUB.send_msg, day, "t", from_address="x", to_address="x", amount=coins(("uusdn", 6))),
        ],
    )
    assert [tuple(r) for r in volume.usdn_daily_vol(src).collect()] == [(D(2025, 3, 6), 3.0, 10.0, 4.0, 7.0, 6.0, 8.0, 38.0, 38.0)]
    for leg, amount in (("mint", 10), ("burn", 4), ("vault", 7), ("bridge", 8)):
        assert [tuple(r) for r in volume.leg_volume(src, f"usdn_vol_{leg}").collect()] == [(D(2025, 3, 6), float(amount))]


@pytest.fixture(scope="module")
def active(spark):
    day = "2025-03-07 10:00"
    return sources(
        spark,
        transactions=ok("t", height=1),
        bridge_transfers=[
            bridge(day, "t", "uusdc", 1, "hub1a", "osmo1b"), bridge(day, "t", "uusdc", 1, "osmo1b", "hub1b", "hyperlane"),
            bridge(day, "none", "uusdc", 1, "hub1x", "hub1x"), bridge(day, "none", "uusdn", 1, "0xa", None),
        ],
        cctp_transactions=[
            cctp(day, "t", "0", "4", "uusdc", 1, "0x1", "hub1c"), cctp(day, "t", "4", "0", HUB.cctp_out_denom, 1, "hub1d", "0x2"),
            cctp(day, "t", "4", "0", "uusdc", 1, "hub1x", "0x2"),
        ],
        swaps=[swap(day, "none", "uusdn", "uatom", 1, 1, "hub1e"), swap(day, "none", "uusdn", "uatom", 1, 1, None)],
        block_events=[event(HUB.portal_in_event, "recipient", '"hub1f"', day), event(HUB.portal_in_event, "nonce", '"1"', day)],
    )


@pytest.mark.parametrize("leg, expected", [
    ("usdc_act_bridge_sender", ["hub1a"]), ("usdc_act_bridge_receiver", ["hub1b"]), ("usdc_act_cctp_in", ["hub1c"]),
    ("usdc_act_cctp_out", ["hub1d"]), ("usdn_act_bridge_sender", ["0xa"]), ("usdn_act_bridge_receiver", []),
    ("usdn_act_swap", ["hub1e"]), ("usdn_act_portal", ["hub1f"]),
])
def test_activity_legs(active, leg, expected):
    assert [tuple(r) for r in getattr(users, leg)(active).collect()] == [(D(2025, 3, 7), a) for a in expected]


def test_overview_takes_one_value_from_each_series(active):
    # USDC moved by one IBC transfer and two CCTP ones; users are the addresses of the legs above
    assert [tuple(r) for r in overview.daily_overview(active).collect()] == [(D(2025, 3, 7), None, None, 3.0, 0.0, 4, 3)]


def test_sends_flatten_to_coins(spark):
    when = "2025-03-07 10:00"
    src = sources(spark, tx_messages=[
        message(HUB.send_msg, when, "t", from_address="a", to_address="b", amount=coins(("uusdc", 1), ("uatom", 2))),
        message(HUB.send_msg, when, "u", from_address="a", to_address="b", amount="5"), message(HUB.lock_msg, when, "v", amount=coins(("uusdc", 1))),
    ])
    assert [tuple(r) for r in volume.bank_send_coins(src).orderBy("coin_index").collect()] == [
        ("t", 0, 0, ts(when), "a", "b", "uusdc", "1000000"), ("t", 0, 1, ts(when), "a", "b", "uatom", "2000000")]


def test_snapshot_agrees_with_the_last_daily_total(spark):
    flows = ((HUB.mint_event_old, 9), (HUB.mint_event_new, 5), (HUB.burn_event_old, 2), (HUB.burn_event_new, 1))
    src = sources(spark, message_events=[
        event(kind, "amount", json.dumps({"denom": "uusdc", "amount": str(n * M)}), f"2024-01-0{i + 1}", "t") for i, (kind, n) in enumerate(flows)])
    assert [tuple(r) for r in supply.usdc_supply_reconcile(src).collect()] == [(11.0, 11.0, 0.0)]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_snapshot_time_is_utc_on_any_machine(spark, monkeypatch, zone):
    import time

    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        stamp = supply.usdc_circulating_supply(sources(spark), as_of=dt.datetime(2025, 6, 30, 8)).selectExpr("cast(updated_at as string)")
        assert stamp.first()[0] == "2025-06-30 08:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("body, amount", [
    ('{"amount":"5"}', "5"), (' {"a":[{}], "amount" : "5"} ', "5"), ('{"amount":"5"} junk', None), ('{"amount":"5"}{"amount":"6"}', None),
    ('{"amount":"5"},{"amount":"6"}', None), ("{'amount':'5'}", None), ('{"amount":"5"', None), ('{"amount":"5"} ] [', None), ("", None), (None, None),
])
def test_only_one_valid_json_object_is_read(spark, body, amount):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(scalar(field(parse("body", "amount"), "amount"))).first()[0] == amount
