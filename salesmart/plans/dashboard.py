"""Every dashboard view under one filter, computed from the published star."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum
from salesmart.functions.text import text_key
from salesmart.operators.global_order import in_global_order
from salesmart.plans.refresh import build_warehouse
from salesmart.sources import storage
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import read_shop

FROM, TO = date(2024, 3, 1), date(2024, 8, 31)
SEGMENTS = ("Gold", "Premium")
CATEGORIES = ("garden", "toys")

COLUMNS = {
    "view": "string", "month": "date", "customer_segment": "string", "customer_id": "bigint", "category": "string",
    "product_id": "bigint", "iso_weekday": "int", "buyers": "bigint", "orders": "bigint", "units": "bigint",
    "revenue": "decimal(18,2)", "profit": "decimal(18,2)", "avg_order_value": "double", "revenue_share": "double",
    "first_date": "date", "last_date": "date", "prev_revenue": "decimal(18,2)", "total_spent": "decimal(18,2)",
    "category_rank": "int",
}


def filtered_sales(
    star: dict[str, DataFrame], first: date, last: date, segments: tuple[str, ...], categories: tuple[str, ...]
) -> DataFrame:
    """Fact lines between two order dates (inclusive) of customers in ``segments`` and products in ``categories``.

    The dates are compared as date keys, so the range reaches the scan of the
    fact. Lines without a customer, product or category never match.
    """
    keys = [int(d.strftime("%Y%m%d")) for d in (first, last)]
    customers = star["dim_customer"].where(F.col("customer_segment").isin(*segments))
    products = star["dim_product"].select("product_key", "product_id", text_key("category").alias("category"))
    return (
        star["fact_sales"]
        .where(F.col("date_key").between(*keys))
        .select("date_key", "customer_key", "product_key", "order_id", "quantity", "line_total", "profit")
        .join(customers.select("customer_key", "customer_id", "customer_segment", "total_spent"), "customer_key")
        .join(products.where(F.col("category").isin(*categories)), "product_key")
        .join(star["dim_date"].select("date_key", "full_date"), "date_key")
        .withColumns({"month": F.trunc("full_date", "month"), "iso_weekday": F.weekday("full_date") + 1})
    )


def dashboard_views(sales: DataFrame) -> DataFrame:
    """All views over lines from :func:`filtered_sales`: one row per view and group, in the columns of ``COLUMNS``."""
    sales = sales.checkpoint()
    total = sales.agg(money_sum("line_total")).first()[0]

    def view(name: str, *groups: str, **more: Column) -> DataFrame:
        measures = sales.groupBy(*groups).agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            money_sum("line_total").alias("revenue"),
            money_sum("profit").alias("profit"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            *[column.alias(c) for c, column in more.items()],
        )
        return measures.withColumn("view", F.lit(name))

    products = view("products", "category", "product_id")
    # A product's rank in its category is its global rank less that of the category's first product.
    ranked = in_global_order(products, ["category", F.negative("revenue")], rank="_rank")
    starts = ranked.groupBy("category").agg(F.min("_rank").alias("_start"))
    products = ranked.join(starts, "category").withColumn("category_rank", F.col("_rank") - F.col("_start") + 1)
    trend = view("trend", "month").withColumn("prev_revenue", F.lag("revenue").over(Window.orderBy("month")))
    views = [
        view("kpis"),
        trend,
        view("segments", "customer_segment"),
        view("customers", "customer_id", total_spent=F.max("total_spent")),
        products.drop("_rank", "_start"),
        view("volume", "iso_weekday"),
        view("profit", "month", "category"),
    ]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v, allowMissingColumns=True)
    ratio = lambda a, b: F.try_divide(a.cast("double"), b.cast("double"))
    out = out.withColumns(
        {
            "avg_order_value": ratio(F.col("revenue"), F.col("orders")),
            "revenue_share": ratio(F.col("revenue"), F.lit(total).cast(MONEY)),
        }
    )
    return out.select(*[F.col(c).cast(kind).alias(c) for c, kind in COLUMNS.items()])


def filtered_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star of the current extracts and compute all dashboard views under the default filter."""
    root = storage.job_root(spark, "dashboard", source_dir)
    build_warehouse(spark, read_shop(spark, source_dir), root)
    names = ("fact_sales", "dim_customer", "dim_product", "dim_date")
    star = {name: storage.read_current(spark, root, name) for name in names}
    return dashboard_views(filtered_sales(star, FROM, TO, SEGMENTS, CATEGORIES))
