"""A small shop with every edge case, and the star it must produce.

The rows are made up for the test: spends exactly on the segment thresholds,
a customer whose only order has no lines, one without orders, a NULL name
part, ISO weeks that belong to the neighbouring year, a leap day, a weekend,
a half-cent profit tie, a repeated line, a NULL product and a NULL order.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.plans import enrich, metrics, quality, refresh, warehouse
from salesmart.sources import storage
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.shop import ShopTables

TS = datetime(2025, 1, 1, 0, 0, 0)


def shop(spark, extra: dict | None = None) -> ShopTables:
    rows = {
        "customers": [
            (1, "Ada", "Stone", "c1@example.com", "Lyon", date(2020, 1, 1), TS),
            (2, "Ben", "Ruiz", "c2@example.com", "Porto", date(2020, 1, 2), TS),
            (3, "Cy", "Novak", "c3@example.com", "Brno", date(2020, 1, 3), TS),
            (4, "Di", "Okafor", "c4@example.com", "Lagos", date(2020, 1, 4), TS),
            (5, "Eli", "Marsh", "c5@example.com", "Leeds", date(2020, 1, 5), TS),
            (6, "Fay", "Ito", "c6@example.com", "Kobe", date(2020, 1, 6), TS),
            (7, "Gus", None, "c7@example.com", "Turin", date(2020, 1, 7), TS),
        ],
        "products": [
            (10, "Books Product 10", "Books", D("19.99"), TS),
            (20, "Sports Product 20", "Sports", D("250.00"), TS),
            (30, "Beauty Product 30", "Beauty", D("45.50"), TS),
        ],
        "order_headers": [
            (1, 1, date(2021, 1, 1), D("600.00"), "completed", TS),
            (2, 1, date(2024, 12, 30), D("400.01"), "pending", TS),
            (3, 2, date(2024, 2, 29), D("1000.00"), "shipped", TS),
            (4, 3, date(2024, 3, 30), D("500.01"), "completed", TS),
            (5, 4, date(2023, 1, 1), D("500.00"), "completed", TS),
            (6, 5, date(2024, 6, 15), D("75.00"), "pending", TS),
            (7, 7, date(2024, 4, 1), None, "shipped", TS),
            (8, None, date(2024, 4, 1), D("20.00"), "completed", TS),
        ],
        "order_items": [
            (1, 1, 10, 3, D("100.00"), TS),
            (2, 1, 10, 3, D("100.00"), TS),
            (3, 2, 20, 1, D("400.01"), TS),
            (4, 3, 20, 2, D("500.00"), TS),
            (5, 4, 10, 3, D("166.67"), TS),
            (6, 5, 20, 2, D("250.00"), TS),
            (7, 7, 10, 1, D("10.25"), TS),
            (8, 8, None, 2, D("10.00"), TS),
            (9, None, 10, 1, D("99.00"), TS),
        ],
    }
    for table, more in (extra or {}).items():
        rows[table] = rows[table] + more
    frames = {name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in rows.items()}
    return ShopTables(frames["customers"], frames["products"], frames["order_headers"], frames["order_items"])


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_dim_customer(spark):
    got = rows(warehouse.build_dim_customer(shop(spark)), "customer_key")
    assert got == [
        (1, 1, "Ada Stone", "Lyon", "Premium", D("1000.01")),
        (2, 2, "Ben Ruiz", "Porto", "Gold", D("1000.00")),
        (3, 3, "Cy Novak", "Brno", "Gold", D("500.01")),
        (4, 4, "Di Okafor", "Lagos", "Standard", D("500.00")),
        (5, 5, None, None, "Standard", D("75.00")),
        (6, 7, None, "Turin", "Standard", D("0.00")),
    ]


def test_dim_product(spark):
    assert rows(warehouse.build_dim_product(shop(spark)), "product_key") == [
        (1, 10, "Books Product 10", "Books", D("19.99")),
        (2, 20, "Sports Product 20", "Sports", D("250.00")),
        (3, 30, "Beauty Product 30", "Beauty", D("45.50")),
    ]


def test_dim_date(spark):
    assert rows(warehouse.build_dim_date(shop(spark)), "date_key") == [
        (20210101, date(2021, 1, 1), 1, 1, 2021, 1, 53, "Friday", False),
        (20230101, date(2023, 1, 1), 1, 1, 2023, 1, 52, "Sunday", True),
        (20240229, date(2024, 2, 29), 29, 2, 2024, 1, 9, "Thursday", False),
        (20240330, date(2024, 3, 30), 30, 3, 2024, 1, 13, "Saturday", True),
        (20240401, date(2024, 4, 1), 1, 4, 2024, 2, 14, "Monday", False),
        (20241230, date(2024, 12, 30), 30, 12, 2024, 4, 1, "Monday", False),
    ]


def test_fact_sales(spark):
    assert rows(warehouse.build_fact_sales(shop(spark)), "sales_key") == [
        (1, 20210101, 1, 1, 1, 3, D("100.00"), D("90.00"), D("300.00")),
        (2, 20210101, 1, 1, 1, 3, D("100.00"), D("90.00"), D("300.00")),
        (3, 20241230, 1, 2, 2, 1, D("400.01"), D("120.00"), D("400.01")),
        (4, 20240229, 2, 2, 3, 2, D("500.00"), D("300.00"), D("1000.00")),
        (5, 20240330, 3, 1, 4, 3, D("166.67"), D("150.00"), D("500.01")),
        (6, 20230101, 4, 2, 5, 2, D("250.00"), D("150.00"), D("500.00")),
        (7, 20240401, 6, 1, 7, 1, D("10.25"), D("3.08"), D("10.25")),
        (8, 20240401, None, None, 8, 2, D("10.00"), D("6.00"), D("20.00")),
    ]


def test_totals(spark):
    row = metrics.build_kpis(shop(spark)).first()
    assert (row["revenue"], row["orders"], row["profit"]) == (D("3030.27"), 7, D("909.08"))
    assert round(row["avg_order_value"], 2) == 432.90


def test_sales_detail_keeps_repeated_values_and_drops_orphan_order(spark):
    detail = enrich.build_sales_detail(shop(spark))
    assert sorted(r["item_id"] for r in detail.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize(
    "extra,check,expected",
    [
        ({"products": [(10, "Books Product 10 again", "Books", D("1.00"), TS)]}, "pk", [("products", 10, 2)]),
        ({"order_items": [(10, 1, 99, 1, D("5.00"), TS)]}, "fk", [("order_items", "product_id", 10, 99)]),
        ({"customers": [(8, "Hal", "Ek", "c8@example.com", "x" * 51, None, TS)]}, "length", [("customers", "city", 8, 51)]),
    ],
    ids=["duplicate-product", "orphan-product", "long-city"],
)
def test_faults_are_reported(spark, extra, check, expected):
    t = shop(spark, extra)
    builder = {
        "pk": quality.build_primary_key_violations,
        "fk": quality.build_foreign_key_orphans,
        "length": quality.build_length_violations,
    }[check]
    assert [tuple(r) for r in builder(t).collect()] == expected


def test_empty_inputs_give_empty_tables(spark, tmp_path):
    empty = ShopTables(*[spark.createDataFrame([], SOURCE_SCHEMAS[n]) for n in SOURCE_SCHEMAS])
    root = str(tmp_path / "wh")
    counts = {r["table_name"]: r["row_count"] for r in refresh.build_warehouse(spark, empty, root).collect()}
    assert counts == {"dim_customer": 0, "dim_product": 0, "dim_date": 0, "fact_sales": 0}
    fact = storage.read_current(spark, root, "fact_sales")
    assert fact.columns[:9] == ["sales_key", "date_key", "customer_key", "product_key", "order_id", "quantity", "amount", "profit", "line_total"]
    assert metrics.build_kpis(empty).select(F.col("revenue").cast("string")).first()[0] == "0.00"
