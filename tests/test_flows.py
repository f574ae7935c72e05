"""Bridge positions and organic volume on made-up transfers."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from mintflow.plans import flows
from mintflow.spec import HUB
from tests.builders import ok, sources
from tests.test_marts import bridge, cctp, event

D = dt.date
M = 1_000_000


def test_positions_by_chain_with_early_mints_from_events(spark):
    early, one, two = "2024-10-25 10:00", "2024-12-01 10:00", "2024-12-02 10:00"
    minted = event(HUB.cctp_mint_event, "amount", '"3000000"', early, "t") | {"msg_index": 0}
    origin = event(HUB.cctp_received_event, "source_domain", '"0"', early, "t") | {"msg_index": 0}
    src = sources(
        spark, transactions=ok("t", "t") + ok("failed", code=5),
        message_events=[minted, minted, origin, minted | {"msg_index": 1}, minted | {"tx_id": "failed"}, minted | {"attribute_value": '"x"'}],
        cctp_transactions=[cctp(early, "t", "0", "4", "uusdc", 9, "0x1", "hub1a"), cctp(two, "t", "0", "4", "uusdc", 2, "0x1", "hub1a")],
        bridge_transfers=[bridge(one, "t", "uusdn", 5, "hub1a", "osmo1"), bridge(two, "t", "uusdn", 7, "osmo1", "hub1a"), bridge(two, "t", "uusdn", 1, "hub1a", "hub1b")])
    assert sorted(tuple(r) for r in flows.bridge_positions(src).collect()) == [
        ("USDC", "cctp", "0", D(2024, 10, 25), 0.0, 3.0, -3.0), ("USDC", "cctp", "0", D(2024, 12, 2), 0.0, 2.0, -5.0),
        ("USDC", "cctp", "unknown", D(2024, 10, 25), 0.0, 3.0, -3.0),
        ("USDN", "bridge", "ibc", D(2024, 12, 1), 5.0, 0.0, 5.0), ("USDN", "bridge", "ibc", D(2024, 12, 2), 0.0, 7.0, -2.0)]


def expected_volume(moves, days, most):
    moves = [m for m in moves if m[3] != m[4]]
    made, found = defaultdict(int), {}
    for date, _, token, sender, _, _ in moves:
        for n in range(days):
            made[token, sender, date + dt.timedelta(n)] += 1
    for token, date in {(m[2], m[0]) for m in moves}:
        today = [m for m in moves if (m[2], m[0]) == (token, date)]
        busy = {m[3] for m in today if made[token, m[3], date] > most}
        tops = [min((-m[5], m[3]) for m in today if m[1] == tx) for tx in {m[1] for m in today}]
        organic = [(-minus, sender) for minus, sender in tops if sender not in busy]
        found[token, date] = (sum(m[5] for m in today) / M, sum(m[5] for m in today if m[3] in busy) / M, sum(a for a, _ in organic) / M, len({s for _, s in organic}))
    return found


@pytest.mark.parametrize("days, most", [(30, 30), (3, 2), (1, 0)])
def test_volume_equals_a_plain_count(spark, days, most):
    rng = random.Random(days)
    moves = [(D(2025, 3, 1) + dt.timedelta(rng.randrange(50)), f"t{rng.randrange(150)}", rng.choice(["USDC", "USDN"]),
              "hot" if rng.random() < 0.33 else f"a{rng.randrange(30)}", f"a{rng.randrange(30)}", rng.randrange(4) * M) for _ in range(500)]
    df = spark.createDataFrame(moves, "date date, tx_id string, token string, sender string, receiver string, amount_micro long")
    found = {(r.token, r.date): tuple(r)[2:] for r in flows.organic_volume(df, days, most).collect()}
    assert found == expected_volume(moves, days, most)
    assert flows.organic_volume(df.limit(0)).count() == 0
