"""Generated shops: repeatable for a seed at any partitioning, in range, and consistent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shop_compare import data_dir
from salesmart.plans import generate, quality
from salesmart.sources.shop import read_shop

SHAPE = generate.ShopShape(customers=300, products=40, orders=900, first_day=date(2024, 1, 1), last_day=date(2025, 12, 31))


def categories(spark):
    return spark.createDataFrame([("garden",), ("toys",), ("audio & video",)], "category string")


def test_same_seed_same_rows_at_any_partitioning(spark):
    a = generate.generate_shop(spark, SHAPE, categories(spark), seed=5, partitions=1)
    b = generate.generate_shop(spark, SHAPE, categories(spark), seed=5, partitions=7)
    c = generate.generate_shop(spark, SHAPE, categories(spark), seed=6, partitions=7)
    for name in ["customers", "products", "order_headers", "order_items"]:
        x, y = a.as_dict()[name], b.as_dict()[name]
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    assert a.items.exceptAll(c.items).count() > 0


def test_values_in_range_and_tables_consistent(spark):
    t = generate.generate_shop(spark, SHAPE, categories(spark), seed=11)
    items = t.items.agg(
        F.min("quantity"), F.max("quantity"), F.min("unit_price"), F.max("unit_price"), F.count(F.lit(1)), F.max("item_id")
    ).first()
    assert 1 <= items[0] and items[1] <= 3 and items[2] >= 10 and items[3] <= 200
    assert items[4] == items[5]  # item ids run 1..N without gaps
    per_order = t.items.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert per_order[0] >= 1 and per_order[1] <= 5
    span = t.headers.agg(F.min("order_date"), F.max("order_date")).first()
    assert SHAPE.first_day <= span[0] and span[1] <= SHAPE.last_day
    assert t.products.where(~F.col("category").isin("garden", "toys", "audio & video")).count() == 0
    assert quality.build_primary_key_violations(t).count() == 0
    assert quality.build_foreign_key_orphans(t).count() == 0
    assert quality.build_header_line_mismatch(t).count() == 0
    assert quality.build_orders_without_lines(t).count() == 0


def test_generation_follows_a_given_shop(spark):
    given = read_shop(spark, data_dir("sf0.001"))
    out = {r["table_name"]: (r["rows"], r["keys"]) for r in generate.shop_data_generation(spark, data_dir("sf0.001")).collect()}
    assert out["customers"] == (given.customers.count(),) * 2
    assert out["order_headers"] == (given.headers.count(),) * 2
    assert out["order_items"][0] == out["order_items"][1] > out["order_headers"][0]
