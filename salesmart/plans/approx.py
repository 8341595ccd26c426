"""Approximate dashboard figures with stated error, in one bounded pass.

* ``approx_distinct_buyers_month`` - distinct buyers per month, within 5%
  (HLL with lg_k = 14: standard error about 0.8%; small months are counted
  exactly by the sketch's coupon mode)
* ``approx_order_value_quantiles`` - median, 90th and 99th percentile of
  stated order totals within a 1% rank error (run at 0.01%)
* ``approx_top_products`` - products on at least 1% of lines, with counts
  within 0.5% of all lines (Spark's top-k sketch, tracking up to 10,000 products)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.operators.sketches import distinct_estimate, quantiles
from salesmart.sources.shop import ShopTables, read_shop

QUANTILES = [0.5, 0.9, 0.99]
TOP_SHARE = 0.01
COUNTERS = 10_000


def build_approx_distinct_buyers_month(t: ShopTables) -> DataFrame:
    heads = t.headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return heads.groupBy(cal.month_start("order_date").alias("month")).agg(
        distinct_estimate("customer_id").alias("buyers_estimate")
    )


def build_approx_order_value_quantiles(t: ShopTables) -> DataFrame:
    return quantiles(t.headers.where(F.col("total_amount").isNotNull()), "total_amount", QUANTILES)


def build_approx_top_products(t: ShopTables, share: float = TOP_SHARE) -> DataFrame:
    lines = t.items.where(F.col("product_id").isNotNull()).select("item_id", "product_id").distinct()
    # At most 2 / share products can be on half the share of lines or more.
    top = F.expr(f"approx_top_k(product_id, {int(2 / share)}, {COUNTERS})")
    counts = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    # Estimates are off by far less than a quarter of the share, so this limit separates the two.
    return counts.where(F.col("count") >= F.lit(0.75 * share) * F.col("total")).select(
        F.col("item").alias("product_id"), F.col("count").cast("double").alias("lines_estimate")
    )


def approx_distinct_buyers_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month (within 5%)."""
    return build_approx_distinct_buyers_month(read_shop(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of stated order totals."""
    return build_approx_order_value_quantiles(read_shop(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines, with estimated line counts."""
    return build_approx_top_products(read_shop(spark, source_dir))
