"""Questions of time: what a customer was when they bought, and when they buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum, zero
from salesmart.functions.segments import spend_segment
from salesmart.operators.asof_join import asof_join
from salesmart.operators.global_order import in_global_order
from salesmart.operators.survival import kaplan_meier
from salesmart.plans.enrich import customer_spend, fact_lines
from salesmart.plans.shared_sql import FACT_LINES, SPEND
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import ShopTables, read_shop


def running_spend(headers: DataFrame) -> DataFrame:
    """What each customer had spent after each moment at which an order of theirs arrived.

    Columns: customer_id, created_at, spend. Orders of one moment are summed first, so the
    running sum, taken over all customers in one order, has one row per moment.
    """
    moments = (
        headers.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("customer_id", "created_at")
        .agg(money_sum("total_amount").alias("amount"))
    )
    summed = in_global_order(moments, ["customer_id", "created_at"], sum_before=("amount", "before"))
    starts = summed.groupBy("customer_id").agg(F.min_by("before", "created_at").alias("start"))
    spend = (F.col("before") - F.col("start") + F.col("amount")).cast(MONEY)
    return summed.join(starts, "customer_id").select("customer_id", "created_at", spend.alias("spend"))


def build_segment_at_sale(t: ShopTables) -> DataFrame:
    """Every fact line with its customer's segment when the order arrived, and their segment now.

    Only orders that arrived earlier count: an order does not lift its own segment. Guest
    orders have no segment.
    """
    headers = t.headers.select("order_id", "customer_id", "order_date", "created_at")
    spent = asof_join(headers, running_spend(t.headers), "customer_id", "created_at", ["spend"], strict=True)
    now = customer_spend(t.headers).select("customer_id", F.col("customer_segment").alias("segment_now"))
    before = F.when(F.col("customer_id").isNotNull(), F.coalesce("spend", zero())).cast(MONEY)
    known = spent.withColumn("spend_before", before).join(now, "customer_id", "left")
    at_sale = F.when(F.col("customer_id").isNotNull(), spend_segment("spend_before"))
    added = ["spend_before", "segment_at_sale", "segment_now"]
    lines = fact_lines(
        known.withColumn("segment_at_sale", at_sale), t.items, item_cols=["item_id"], header_cols=["order_id", "customer_id", *added]
    )
    return lines.select("item_id", "order_id", "customer_id", *added)


def purchase_waits(headers: DataFrame) -> DataFrame:
    """The days from each purchase to the customer's next, open for the last one until the newest order of all.

    Columns: customer_id, length, ended. Orders of one customer and day are one purchase, so a
    customer has at most one row per calendar day, however often they order.
    """
    bought = headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = bought.select("customer_id", "order_date").distinct()
    newest = bought.agg(F.max("order_date").alias("newest"))  # one row
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (
        days.withColumn("next", following)
        .join(F.broadcast(newest))
        .select(
            "customer_id",
            F.date_diff(F.coalesce("next", "newest"), "order_date").alias("length"),
            F.col("next").isNotNull().alias("ended"),
        )
    )


def build_time_to_next_purchase(t: ShopTables) -> DataFrame:
    """The estimated share of purchases not followed by another, by days since the purchase."""
    return kaplan_meier(purchase_waits(t.headers)).select(
        F.col("length").alias("days"),
        F.col("at_risk").alias("waiting"),
        F.col("events").alias("bought"),
        F.col("survival").alias("still_waiting"),
    )


def segment_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the spend segment their customer had when the order arrived."""
    return build_segment_at_sale(read_shop(spark, source_dir))


def time_to_next_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long buyers take to buy again, those who still wait included."""
    return build_time_to_next_purchase(read_shop(spark, source_dir))


SEGMENT_AT_SALE_SQL = f"""
WITH {SPEND.strip()},{FACT_LINES.strip()},
prior AS (
  SELECT h.order_id, CAST(coalesce(sum(e.total_amount), 0) AS DECIMAL(18,2)) AS spend_before
  FROM order_headers h
  LEFT JOIN order_headers e ON e.customer_id = h.customer_id AND e.created_at < h.created_at
  WHERE h.customer_id IS NOT NULL GROUP BY h.order_id
)
SELECT f.item_id, f.order_id, f.customer_id, p.spend_before,
       CASE WHEN p.spend_before > 1000 THEN 'Premium' WHEN p.spend_before > 500 THEN 'Gold'
            WHEN p.spend_before IS NOT NULL THEN 'Standard' END AS segment_at_sale,
       s.customer_segment AS segment_now
FROM fact f LEFT JOIN prior p ON p.order_id = f.order_id LEFT JOIN spend s ON s.customer_id = f.customer_id
"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH used AS (SELECT DISTINCT customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
waits AS (
  SELECT lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next,
         coalesce(next, (SELECT max(order_date) FROM used)) - order_date AS length FROM used
),
steps AS (
  SELECT w.length AS days, count(*) AS bought, (SELECT count(*) FROM waits v WHERE v.length >= w.length) AS waiting
  FROM waits w WHERE w.next IS NOT NULL GROUP BY w.length
)
SELECT CAST(days AS INTEGER) AS days, waiting, bought,
       (SELECT product(1 - e.bought / e.waiting) FROM steps e WHERE e.days <= s.days) AS still_waiting
FROM steps s
"""
