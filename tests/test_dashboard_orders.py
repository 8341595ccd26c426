"""Dashboard views under one filter, the order funnel, load outcomes and stored generated shops."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import dashboard, generate, metrics, orders
from shop_compare import assert_same, data_dir, duck, odd_dir


def test_views_agree_with_each_other_and_with_the_headline_figures(spark):
    rows = dashboard.filtered_dashboard(spark, data_dir("sf0.01")).collect()
    sums, by_view = defaultdict(Decimal), defaultdict(list)
    for r in rows:
        sums[r["view"]] += r["revenue"]
        by_view[r["view"]].append(r)
    assert set(by_view) == {"kpis", "trend", "segments", "customers", "products", "volume", "profit"}
    assert len(set(sums.values())) == 1 and sums["kpis"] > 0
    kpis = by_view["kpis"][0]

    t = metrics.read_shop(spark, data_dir("sf0.01"))
    headline = metrics.build_filtered_kpis(t, dashboard.FROM, dashboard.TO, dashboard.SEGMENTS, dashboard.CATEGORIES).first()
    assert (kpis["revenue"], kpis["orders"], kpis["profit"]) == (headline["revenue"], headline["orders"], headline["profit"])
    for r in by_view["products"]:
        higher = sum(o["category"] == r["category"] and o["revenue"] > r["revenue"] for o in by_view["products"])
        assert r["category_rank"] == 1 + higher
    trend = sorted(by_view["trend"], key=lambda r: r["month"])
    assert [r["prev_revenue"] for r in trend] == [None, *[r["revenue"] for r in trend[:-1]]]
    assert all(r["total_spent"] > 500 for r in by_view["customers"])


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_order_funnel_matches_sql(spark, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    assert_same(orders.order_status_funnel(spark, source), duck(source), orders.ORDER_STATUS_FUNNEL_SQL)


def test_every_delivered_line_has_an_outcome(spark):
    source = data_dir("sf0.01")
    assert_same(orders.load_reconciliation(spark, source), duck(source), orders.LOAD_RECONCILIATION_SQL)


def test_generated_shop_is_stored_whole(spark):
    source = data_dir("sf0.001")
    lines = generate.generated_shop_store(spark, source).cache()
    n, heads = lines.count(), metrics.read_shop(spark, source).headers.count()
    assert lines.select(F.min("item_id"), F.max("item_id"), F.count_distinct("item_id")).first()[:] == (1, n, n)
    assert lines.select("order_id").distinct().count() == heads
    totals = lines.groupBy("order_id").agg(F.max("total_amount").alias("a"), F.sum(F.col("quantity") * F.col("unit_price")).alias("b"))
    assert totals.where("a <> b").count() == 0
    assert lines.dropna().count() == n
    assert lines.exceptAll(generate.generated_shop_store(spark, source)).count() == 0


def test_draws_reach_beyond_32_bits(spark):
    drawn = spark.range(50).select(generate.draw(1, "x", 3 * 10**11, F.col("id")).alias("d"))
    assert drawn.where("d > 2147483647").count() > 40
