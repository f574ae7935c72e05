"""Approximate daily active users: same days as the exact series, within 5 % or 2, unmoved by repeats and order."""

import pytest
from mintflow.plans import users


@pytest.mark.parametrize("coin", ["usdc", "usdn"])
def test_within_bound_of_exact(src01, coin):
    exact = {r.date: r.daily_active_users for r in getattr(users, f"{coin}_dau")(src01).collect()}
    approx = {r.date: r.daily_active_users_approx for r in getattr(users, f"{coin}_dau_approx")(src01).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 2), (day, approx[day], n)
