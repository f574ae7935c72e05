"""The fund trace on made-up transfers: a case worked by hand, and random ones against a plain search in time order."""

import datetime as dt
import random

import pytest

from mintflow.plans.trace import usdc_fund_trace

START = dt.datetime(2025, 3, 1)
SCHEMA = "token string, sender string, receiver string, block_timestamp timestamp_ntz, amount_micro bigint"


def ledger(spark, moves):
    """Transfers ``(hour, sender, receiver, tokens)``."""
    rows = [("USDC", a, b, START + dt.timedelta(hours=h), n * 1_000_000) for h, a, b, n in moves]
    return spark.createDataFrame([*rows, ("USDN", "a", "other coin", START, 1)], SCHEMA)


def traced(df):
    return {r.address: ((r.first_reached - START) // dt.timedelta(hours=1), r.direct, r.exposure) for r in df.collect()}


def searched(moves, seeds):
    """In time order; the transfers of one hour see only what was reached before it."""
    since, found = dict.fromkeys(seeds, -1), {}
    for h, a, b, n in sorted(moves):
        if a != b and since.get(a, h) < h:
            since.setdefault(b, h)
            if b not in seeds:
                first, direct, total = found.get(b, (h, False, 0.0))
                found[b] = (first, direct or a in seeds, total + n)
    return found


def test_money_moves_on_only_after_it_arrived(spark):
    moves = [(1, "b", "early", 1), (2, "a", "b", 5), (2, "b", "same hour", 1), (3, "b", "c", 2), (4, "c", "d", 1), (5, "a", "c", 4),
             (6, "d", "a", 1), (7, "a", "a", 9), (8, "a", "b", 1)]
    want = {"b": (2, True, 6.0), "c": (3, True, 6.0), "d": (4, False, 1.0)}
    assert searched(moves, {"a"}) == want
    # a sends most often, so the trace starts there by itself
    assert traced(usdc_fund_trace(ledger(spark, moves))) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_search_in_time_order(spark, seed):
    rng = random.Random(seed)
    moves = [(rng.randrange(30), f"n{rng.randrange(25)}", f"n{rng.randrange(25)}", rng.randrange(9)) for _ in range(60)]
    assert traced(usdc_fund_trace(ledger(spark, moves), ["n1", "n2", "unknown"])) == searched(moves, {"n1", "n2", "unknown"})


def test_empty_ledger(spark):
    assert traced(usdc_fund_trace(ledger(spark, []))) == {}
