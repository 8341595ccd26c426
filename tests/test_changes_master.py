"""Restated revenue, drivers of change, merged accounts and recommendations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from salesmart.plans import changes, master, recommendations
from salesmart.sources import storage
from salesmart.sources.shop import read_shop
from shop_compare import assert_same, data_dir, duck, odd_dir


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (changes.revenue_restatement, changes.REVENUE_RESTATEMENT_SQL),
        (changes.revenue_change_drivers, changes.REVENUE_CHANGE_DRIVERS_SQL),
        (master.customer_master, master.CUSTOMER_MASTER_SQL),
    ],
)
def test_matches_sql(spark, query, sql, where):
    assert_same(query(spark, data_dir(where)), duck(data_dir(where)), sql)


def test_effects_explain_the_whole_change(spark):
    for r in changes.revenue_change_drivers(spark, odd_dir()).collect():
        explained = r["volume_effect"] + r["price_effect"] + r["range_effect"]
        assert explained == pytest.approx(float(r["revenue"] - r["prev_revenue"]), abs=0.005)


def test_every_customer_id_is_mapped_once(spark):
    source = data_dir("sf0.001")
    master.customer_master(spark, source)
    stored = storage.read_current(spark, storage.job_root(spark, "customer_master", source), "customer_identity")
    t = read_shop(spark, source)
    ids = {r[0] for r in t.customers.select("customer_id").union(t.headers.select("customer_id")).distinct().collect()} - {None}
    assert sorted(r["customer_id"] for r in stored.collect()) == sorted(ids)


def test_recommendations_are_new_to_the_buyer_and_find_later_purchases(spark):
    source = data_dir("sf0.01")
    rows = defaultdict(list)
    for r in recommendations.product_recommendations(spark, source).orderBy("customer_id", "rank").collect():
        rows[r["customer_id"]].append(r)
    con = duck(source)
    con.execute(
        f"""CREATE TABLE bought AS SELECT DISTINCT customer_id, product_id, order_date < '{recommendations.LEARN_BEFORE}' AS early
        FROM order_items JOIN order_headers USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"""
    )
    early, late, buyers = defaultdict(set), set(), defaultdict(int)
    for customer, product, is_early in con.execute("SELECT * FROM bought").fetchall():
        if is_early:
            early[customer].add(product)
            buyers[product] += 1
        else:
            late.add((customer, product))
    catalogue = {p for (p,) in con.execute("SELECT product_id FROM products").fetchall()}
    popular = sorted(catalogue, key=lambda p: (-buyers[p], p))
    assert set(rows) == {c for c, own in early.items() if catalogue - own}
    hits = plain = 0
    for customer, given in rows.items():
        products = [r["product_id"] for r in given]
        assert [r["rank"] for r in given] == list(range(1, min(10, len(catalogue - early[customer])) + 1))
        assert len(set(products)) == len(products) and set(products) <= catalogue - early[customer]
        assert [r["score"] for r in given] == sorted((r["score"] for r in given), reverse=True)
        hits += sum((customer, p) in late for p in products)
        plain += sum((customer, p) in late for p in [p for p in popular if p not in early[customer]][:10])
    assert hits >= 0.8 * plain > 0


def test_without_early_lines_nothing_is_recommended(spark):
    t = read_shop(spark, data_dir("sf0.001"))
    assert recommendations.build_recommendations(t, before=date(2000, 1, 1)).count() == 0
    assert recommendations.build_recommendations(read_shop(spark, odd_dir())).count() > 0


@pytest.mark.parametrize("first_places", [1000, 2])
def test_recommendations_are_the_first_places_not_owned(spark, monkeypatch, first_places):
    """Also past the places that are broadcast, for products owned twice and for buyers of unknown products only."""
    monkeypatch.setattr(recommendations, "FIRST_PLACES", first_places)
    rankings = spark.createDataFrame([(t, 10 * p, p) for t in ("a", "b") for p in range(1, 9)], "taste string, product_id long, place long")
    tastes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "b")], "customer_id long, taste string")
    owned = spark.createDataFrame(
        [(1, 10), (1, 30), (1, 30), (1, 40), (1, 80), (2, 20), (3, 999), *((4, 10 * p) for p in range(1, 7))], "customer_id long, product_id long"
    )
    found = recommendations.first_not_owned(owned, tastes, rankings.withColumn("score", 1 / F.col("place")), 3)
    products = {}
    for r in found.orderBy("customer_id", "rank").collect():
        products.setdefault(r["customer_id"], []).append((r["rank"], r["product_id"]))
    assert products == {
        1: [(1, 20), (2, 50), (3, 60)], 2: [(1, 10), (2, 30), (3, 40)], 3: [(1, 10), (2, 20), (3, 30)], 4: [(1, 70), (2, 80)],
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
