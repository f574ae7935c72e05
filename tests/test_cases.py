"""Worked cases for the semantic traps of supply, volume and user counts.

All addresses, ids and amounts below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from mintflow.plans import supply, users, volume
from mintflow.spec import HUB
from tests.builders import ok, sources, ts

D = dt.date


def be(event, key, value, when):
    return {"event_type": event, "attribute_key": key, "attribute_value": value, "block_timestamp": ts(when), "block_height": 1, "event_index": 0}


def me(event, key, value, when, tx="t0"):
    return {"tx_id": tx, "event_type": event, "attribute_key": key, "attribute_value": value, "block_timestamp": ts(when),
            "block_height": 1, "msg_index": 0, "event_index": 0}


def test_usdn_supply_start_date_and_running_total(spark):
    src = sources(spark,
                  block_events=[be(HUB.portal_in_event, "amount", '"7000000"', "2025-02-28 10:00"),
                                be(HUB.portal_in_event, "amount", '"100000000"', "2025-03-01 10:00"),
                                be(HUB.index_event, "yield_accrued", '"1000000"', "2025-03-02 10:00"),
                                be(HUB.portal_in_event, "amount", '"5000000"', "2025-03-03 10:00")],
                  message_events=[me(HUB.portal_out_event, "amount", '"30000000"', "2025-03-02 11:00")])
    rows = supply.usdn_circulating_supply(src).collect()
    assert [(r.date, r.daily_net_flow, r.total_circulating) for r in rows] == [
        (D(2025, 3, 1), 100.0, 100.0), (D(2025, 3, 2), -29.0, 71.0), (D(2025, 3, 3), 5.0, 76.0)]


def _coin(amount):
    return '{"denom":"uusdc","amount":"%s"}' % amount


def test_usdc_snapshot_without_zero_fill(spark):
    rows = [me(HUB.mint_event_old, "amount", _coin(10000000), "2024-01-01"),
            me(HUB.mint_event_new, "amount", _coin(5000000), "2024-10-01"),
            me(HUB.burn_event_old, "amount", _coin(3000000), "2024-01-02")]
    full = sources(spark, message_events=rows + [me(HUB.burn_event_new, "amount", _coin(1000000), "2024-10-02")])
    snap = supply.usdc_circulating_supply(full, as_of=dt.datetime(2025, 1, 1)).first()
    assert (snap.total_minted, snap.total_burned, snap.circulating_supply) == (15.0, 4.0, 11.0)
    partial = sources(spark, message_events=rows)
    snap = supply.usdc_circulating_supply(partial, as_of=dt.datetime(2025, 1, 1)).first()
    assert (snap.total_minted, snap.total_burned, snap.circulating_supply) == (15.0, None, None)
    assert supply.usdc_circulating_supply_daily(partial).collect()[-1].total_circulating == 12.0


def test_lenient_mint_amounts_are_ignored(spark):
    src = sources(spark, message_events=[
        me(HUB.mint_event_old, "amount", _coin("n/a"), "2024-01-01"),
        me(HUB.mint_event_old, "amount", '{"denom":"uusdc","amount":""}', "2024-01-01"),
        me(HUB.mint_event_old, "amount", None, "2024-01-02"),
        me(HUB.mint_event_old, "amount", '{"denom":"uusdc","amount":"3', "2024-01-02"),
        me(HUB.mint_event_old, "amount", _coin(2000000), "2024-01-02")])
    got = {r.date: r.usdc_minted for r in supply.usdc_daily_mints(src).collect()}
    assert got == {D(2024, 1, 1): None, D(2024, 1, 2): 2.0}


def test_strict_usdn_amount_fails(spark):
    src = sources(spark, block_events=[be(HUB.portal_in_event, "amount", '"n/a"', "2025-03-02 10:00")])
    with pytest.raises(PySparkException):
        supply.usdn_daily_mints(src).collect()


def swap(tx, when, din, ain, dout, aout, sender="hub1s"):
    return {"tx_id": tx, "block_timestamp": ts(when), "token_denom_in": din, "token_amount_in": ain,
            "token_denom_out": dout, "token_amount_out": aout, "sender": sender, "pool_id": 1}


def test_swap_sides(spark):
    src = sources(spark, swaps=[swap("s1", "2025-03-10", "uusdc", 10000000, "uusdn", 9000000),
                                swap("s2", "2025-03-10", "uusdn", 4000000, "uusdc", 3000000)],
                  transactions=ok("s1", "s2"))
    assert volume.leg_volume(src, "usdc_vol_swap").first().volume == 13.0
    assert volume.leg_volume(src, "usdn_vol_swap").first().volume == 14.0


def send(tx, frm, to, coins, when="2025-03-10 12:00", height=5):
    body = '{"from_address":"%s","to_address":"%s","amount":[%s]}' % (
        frm, to, ",".join('{"denom":"%s","amount":"%s"}' % c for c in coins))
    return {"tx_id": tx, "block_height": height, "block_timestamp": ts(when), "msg_index": 0,
            "message_type": HUB.send_msg, "message": body}


@pytest.mark.parametrize("to,usdc_vol,usdn_vol,usdn_users", [("hub1b", 3.0, 2.0, 2), ("hub1a", None, 2.0, 1)])
def test_sends(spark, to, usdc_vol, usdn_vol, usdn_users):
    src = sources(spark, tx_messages=[send("m1", "hub1a", to, [("uusdn", 2000000), ("uusdc", 3000000)])],
                  transactions=ok("m1", height=5))
    usdc = volume.leg_volume(src, "usdc_vol_send").collect()
    assert (usdc[0].volume if usdc else None) == usdc_vol
    assert volume.leg_volume(src, "usdn_vol_send").first().volume == usdn_vol
    assert users.usdc_dau(src).count() == 0
    assert users.usdn_dau(src).first().daily_active_users == usdn_users


def test_send_amount_object_fails_usdc_but_is_skipped_for_usdn(spark):
    bad = {"tx_id": "m2", "block_height": 5, "block_timestamp": ts("2025-03-10"), "msg_index": 0, "message_type": HUB.send_msg,
           "message": '{"from_address":"hub1a","to_address":"hub1b","amount":{"denom":"uusdn","amount":"1"}}'}
    src = sources(spark, tx_messages=[bad], transactions=ok("m2", height=5))
    with pytest.raises(PySparkException):
        volume.leg_volume(src, "usdc_vol_send").collect()
    assert volume.leg_volume(src, "usdn_vol_send").count() == 0


def cctp(tx, when, src_domain, dst_domain, denom, amount):
    return {"tx_id": tx, "block_timestamp": ts(when), "src_domain": src_domain, "dst_domain": dst_domain,
            "token_denom": denom, "token_amount": amount, "nonce": 1, "sender": "0xabc", "receiver": "hub1r"}


def test_cctp_eras_and_spine(spark):
    facts = dict(
        cctp_transactions=[cctp("c1", "2024-10-31 23:59:59", "0", "4", "uusdc", 5000000),
                           cctp("c2", "2024-11-01 00:00:00", "0", "4", "uusdc", 6000000)],
        message_events=[me(HUB.cctp_mint_event, "amount", '"7000000"', "2024-10-31 23:59:59", "e1"),
                        me(HUB.cctp_mint_event, "amount", '"7000000"', "2024-11-01 00:00:00", "e2")],
        transactions=ok("c1", "c2", "e1", "e2"))
    both = sources(spark, block_events=[be("commission", "amount", "1", "2024-10-31 01:00"), be("commission", "amount", "1", "2024-11-01 01:00")], **facts)
    rows = {r.date: (r.cctp_volume, r.cumulative_volume) for r in volume.usdc_daily_vol(both).collect()}
    assert rows == {D(2024, 10, 31): (7.0, 7.0), D(2024, 11, 1): (6.0, 13.0)}
    gap = sources(spark, block_events=[be("commission", "amount", "1", "2024-11-01 01:00")], **facts)
    rows = {r.date: (r.cctp_volume, r.cumulative_volume) for r in volume.usdc_daily_vol(gap).collect()}
    assert rows == {D(2024, 11, 1): (6.0, 6.0)}


def bridge(tx, amount, sender="hub1a", receiver="osmo1b", denom="uusdc", protocol="ibc", when="2024-05-05"):
    return {"tx_id": tx, "block_timestamp": ts(when), "protocol": protocol, "token_denom": denom,
            "token_amount": amount, "sender": sender, "receiver": receiver}


def test_success_join_rules(spark):
    src = sources(spark,
                  bridge_transfers=[bridge("f", 1000000), bridge("missing", 2000000), bridge("nullrecv", 4000000, receiver=None),
                                    bridge("twice", 8000000), bridge("self", 16000000, receiver="hub1a")],
                  transactions=ok("f", code=5) + ok("nullrecv", "twice", "twice", "self"))
    assert volume.leg_volume(src, "usdc_vol_ibc").first().volume == 16.0


def act(tx, when, sender):
    return swap(tx, when, "uusdc", 1, "uatom", 1, sender=sender)


def test_active_new_cumulative(spark):
    rows = [act("a1", "2024-01-01", "hub1a"), act("a2", "2024-01-01", "hub1b"), act("a3", "2024-01-02", "hub1b"),
            act("a4", "2024-01-02", "hub1c"), act("a5", "2024-01-02", "hub1c"), act("a6", "2024-01-04", "hub1a"),
            act("a7", "2024-01-04", "HUB1a"), act("a8", "2024-01-04", None)]
    src = sources(spark, swaps=rows, transactions=ok(*[r["tx_id"] for r in rows]))
    got = [(r.date, r.daily_active_users, r.new_users, r.cumulative_users) for r in users.usdc_dau(src).collect()]
    assert got == [(D(2024, 1, 4), 1, 0, 3), (D(2024, 1, 2), 2, 1, 3), (D(2024, 1, 1), 2, 2, 2)]


def test_usdn_users_need_matching_height(spark):
    msg = {"tx_id": "m", "block_height": 7, "block_timestamp": ts("2025-03-10"), "msg_index": 0,
           "message_type": HUB.lock_msg, "message": '{"signer":"osmo1madeup","amount":"5"}'}
    assert users.usdn_dau(sources(spark, tx_messages=[msg], transactions=ok("m", height=8))).count() == 0
    assert users.usdn_dau(sources(spark, tx_messages=[msg], transactions=ok("m", height=7))).first().daily_active_users == 1


def test_malformed_json_gives_no_address(spark):
    msg = {"tx_id": "m", "block_height": 7, "block_timestamp": ts("2024-03-10"), "msg_index": 0,
           "message_type": HUB.mint_msg_old, "message": '{"signer":"hub1zz","amount":{"denom"'}
    rows = users.usdc_act_mint_burn(sources(spark, tx_messages=[msg], transactions=ok("m"))).collect()
    assert [r.user_address for r in rows] == [None]
