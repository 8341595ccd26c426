"""Unusual sales days and price elasticity."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesmart.operators.fixed_effects import two_way_slope
from salesmart.plans import demand
from salesmart.sources.shop import read_shop
from shop_compare import assert_same, data_dir, duck, odd_dir

SOURCES = pytest.mark.parametrize("source", [data_dir("sf0.001"), odd_dir()], ids=["small", "odd"])


def fit_with_dummies(rows):
    """Slope of y on x with a column for every unit and period; None if x depends on these columns."""
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.array([[u == r[0] for u in units] + [p == r[1] for p in periods] for r in rows], dtype=float)
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    left = x - effects @ np.linalg.lstsq(effects, x, rcond=None)[0]
    return None if left @ left < 1e-12 * (x @ x) else (left @ y) / (left @ left)


def test_slope_matches_a_fit_with_a_column_for_every_effect(spark):
    draw = random.Random(5)
    rows = []
    for group, units in (("a", 30), ("b", 4), ("single", 1), (None, 12)):
        for unit in range(units):
            for month in range(9):
                if draw.random() < 0.7:
                    x = draw.gauss(3, 0.2)
                    rows.append((group, unit, month, x, unit + month % 4 - 1.5 * x + draw.gauss(0, 0.1)))
    rows += [("constant", u, m, 2.0, draw.random()) for u in range(3) for m in range(3)]
    # Two sets of units that no period connects.
    rows += [("apart", u, m + 5 * (u % 2), draw.random(), draw.random()) for u in range(6) for m in range(4)]
    got = two_way_slope(spark.createDataFrame(rows, "g string, u int, m int, x double, y double"), "g", "u", "m", "x", "y")
    found = {r["g"]: (r["n"], r["slope"]) for r in got.collect()}
    assert set(found) == {r[0] for r in rows}
    for group, (n, slope) in found.items():
        mine = [r[1:] for r in rows if r[0] == group]
        want = fit_with_dummies(mine)
        assert n == len(mine) and (slope is None if want is None else slope == pytest.approx(want)), group
    assert found["single"][1] is None and found["constant"][1] is None
    assert found["a"][1] == pytest.approx(-1.5, abs=0.15)
    assert two_way_slope(got.selectExpr("g", "n AS u", "n AS m", "slope AS x", "slope AS y").limit(0), "g", "u", "m", "x", "y").count() == 0


@SOURCES
def test_price_elasticity_matches_a_plain_fit(spark, source):
    panel = demand.monthly_demand(read_shop(spark, source)).collect()
    got = {r["category"]: r for r in demand.price_elasticity(spark, source).collect()}
    assert set(got) == {r["category"] for r in panel}
    for category, r in got.items():
        mine = [(p["product_id"], p["month"], p["price"], p["units"]) for p in panel if p["category"] == category]
        want = fit_with_dummies(mine)
        assert r["product_months"] == len(mine)
        assert r["elasticity"] is None if want is None else r["elasticity"] == pytest.approx(want, rel=1e-5), category


@SOURCES
def test_unusual_sales_days_match_sql(spark, source):
    assert_same(demand.unusual_sales_days(spark, source), duck(source), demand.UNUSUAL_SALES_DAYS_SQL)
