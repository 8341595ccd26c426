"""Approximate figures stay within their stated error of the exact values."""

from __future__ import annotations

import pytest

from shop_compare import data_dir, duck, odd_dir
from salesmart.plans import approx

PLACES = ["sf0.001", "sf0.01", "odd"]


def source_of(where):
    return odd_dir() if where == "odd" else data_dir(where)


@pytest.mark.parametrize("where", PLACES)
def test_distinct_buyers_within_five_percent(spark, where):
    source = source_of(where)
    got = {r["month"]: r["buyers_estimate"] for r in approx.approx_distinct_buyers_month(spark, source).collect()}
    exact = dict(duck(source).execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) FROM order_headers "
        "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n, (month, got[month], n)
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


@pytest.mark.parametrize("where", PLACES)
def test_quantiles_within_one_percent_rank(spark, where):
    source = source_of(where)
    got = {r["quantile"]: r["value"] for r in approx.approx_order_value_quantiles(spark, source).collect()}
    values = sorted(v for (v,) in duck(source).execute(
        "SELECT CAST(total_amount AS DOUBLE) FROM order_headers WHERE total_amount IS NOT NULL").fetchall())
    n = len(values)
    assert sorted(got) == approx.QUANTILES
    for q, v in got.items():
        lo = values[max(0, int((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((q + 0.01) * n))]
        assert lo <= v <= hi, (q, v, lo, hi)


@pytest.mark.parametrize("where", PLACES)
def test_top_products_bounds(spark, where):
    source = source_of(where)
    got = {r["product_id"]: r["lines_estimate"] for r in approx.approx_top_products(spark, source).collect()}
    rows = duck(source).execute(
        "SELECT product_id, count(*) FROM (SELECT DISTINCT item_id, product_id FROM order_items "
        "WHERE product_id IS NOT NULL) GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    total = sum(exact.values())
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got, p
        if c < 0.005 * total:
            assert p not in got, p
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.005 * total
