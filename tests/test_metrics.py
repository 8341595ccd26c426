"""Dashboard measures against their SQL statements."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shop_compare import assert_same, data_dir, duck, odd_dir
from salesmart.plans import metrics
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.shop import ShopTables

NAMES = [
    "monthly_category_segment", "kpis", "revenue_trend_monthly", "revenue_trend_weekly",
    "segment_summary", "lifetime_value_top", "product_performance", "order_volume_by_weekday",
    "order_volume_by_month", "profit_by_category_month", "filtered_kpis", "revenue_by_city",
    "category_mix_by_segment", "category_share_trend", "category_quarter_pivot",
    "category_segment_rollup", "basket_value_by_segment_month", "weekend_vs_weekday",
    "running_revenue_ytd", "revenue_moving_average_7d", "revenue_yoy_month",
    "order_size_distribution", "status_by_month", "top_products_per_month",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_sql(spark, name, where):
    source = odd_dir() if where == "odd" else data_dir(where)
    job = getattr(metrics, name)
    sql = getattr(metrics, name.upper() + "_SQL")
    assert_same(job(spark, source), duck(source), sql)


def test_an_order_counts_once_in_every_group(spark):
    """Also if it has several lines in a group, or two headers whose customers are in different segments."""

    def table(name, columns, *rows):
        return spark.createDataFrame([dict(zip(columns.split(), r)) for r in rows], SOURCE_SCHEMAS[name])

    day, later = date(2025, 1, 5), date(2025, 2, 1)
    shop = ShopTables(
        spark.createDataFrame([], SOURCE_SCHEMAS["customers"]),
        table("products", "product_id category", (1, "Toys "), (2, "toys"), (3, None)),
        table(
            "order_headers", "order_id customer_id order_date total_amount",
            (1, 1, day, Decimal("1200.00")), (1, 2, day, Decimal("10.00")), (2, None, later, None),
        ),
        table(
            "order_items", "item_id order_id product_id quantity unit_price",
            (1, 1, 1, 1, Decimal("10.00")), (2, 1, 2, 1, Decimal("5.00")), (3, 1, 3, 2, Decimal("1.00")),
            (4, 2, 3, 1, Decimal("3.00")), (4, 2, 3, 1, Decimal("3.00")),
        ),
    )
    rolled = {tuple(r)[:3]: (float(r["revenue"]), r["orders"]) for r in metrics.build_category_segment_rollup(shop).collect()}
    assert rolled == {
        (0, "toys", "Premium"): (15, 1), (0, "toys", "Standard"): (15, 1),
        (0, None, "Premium"): (2, 1), (0, None, "Standard"): (2, 1), (0, None, None): (3, 1),
        (1, "toys", None): (30, 1), (1, None, None): (7, 2), (2, None, None): (37, 2),
    }
    monthly = {tuple(r)[1:3]: (r["month"].month, float(r["revenue"]), r["orders"]) for r in metrics.build_monthly_category_segment(shop).collect()}
    assert monthly == {
        ("toys", "Premium"): (1, 15, 1), ("toys", "Standard"): (1, 15, 1),
        (None, "Premium"): (1, 2, 1), (None, "Standard"): (1, 2, 1), (None, None): (2, 3, 1),
    }
