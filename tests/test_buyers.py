"""Estimated buyers of any period against exact counts."""

from __future__ import annotations

import pytest

from salesmart.plans import buyers
from salesmart.sources.schemas import SOURCE_SCHEMAS
from shop_compare import data_dir, duck, odd_dir


@pytest.mark.parametrize("source", [data_dir("sf0.001"), data_dir("sf0.01"), odd_dir()], ids=["small", "larger", "odd"])
def test_estimates_are_close_for_every_day(spark, source):
    estimates = buyers.active_buyers_trailing(spark, source).collect()
    exact = {(day, days): n for day, days, n in duck(source).execute(buyers.ACTIVE_BUYERS_SQL).fetchall()}
    assert len(estimates) == len(exact)
    for r in estimates:
        n = exact[r["day"], r["window_days"]]
        assert abs(r["buyers_estimate"] - n) <= max(0.02 * n, 1), r


def test_no_orders_no_days(spark):
    headers = spark.createDataFrame([], SOURCE_SCHEMAS["order_headers"])
    assert buyers.active_buyers(buyers.build_daily_buyers(headers)).isEmpty()
