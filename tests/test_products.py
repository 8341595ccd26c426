"""Product measures on rows built here."""

from __future__ import annotations

from salesmart.plans.products import build_repeat_product_purchases
from salesmart.sources.shop import ShopTables


def test_repeat_purchases_need_no_line_numbers(spark):
    headers = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "order_id long, customer_id long").selectExpr("*", "date'2025-01-01' AS order_date")
    # Buyer 7 has product 5 in two orders, buyer 8 twice in one.
    lines = [(1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 3, 5)]
    items = spark.createDataFrame(lines, "item_id long, order_id long, product_id long").checkpoint()
    found = build_repeat_product_purchases(ShopTables(None, None, headers, items))
    assert [tuple(r) for r in found.collect()] == [(5, 2, 1, 0.5)]
    # Lines are told apart by order and product only, which keeps a task's rows few and narrow.
    assert "item_id" not in found._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
