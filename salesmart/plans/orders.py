"""How far orders get, and where delivered order lines end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.money import line_total, money_sum, ratio
from salesmart.functions.text import text_key
from salesmart.plans.refresh import build_warehouse
from salesmart.plans.shared_sql import text_key_sql
from salesmart.sources import storage
from salesmart.sources.shop import ShopTables, read_shop


def build_order_status_funnel(t: ShopTables) -> DataFrame:
    """Orders per cohort and month, and the shares that were shipped and completed (completed ones were shipped)."""
    heads = t.headers.where(F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("month"), text_key("status").alias("status")
    )
    # Headers are counted per customer and month first, so the busiest customer is a few rows in the join.
    shipped, completed = F.col("status").isin("shipped", "completed"), F.col("status") == "completed"
    per_month = heads.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(shipped).alias("shipped"), F.count_if(completed).alias("completed")
    )
    cohorts = per_month.where("customer_id is not null").groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (
        per_month.join(cohorts, "customer_id", "left")
        .groupBy("cohort_month", "month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("shipped").alias("shipped_orders"),
            F.sum("completed").alias("completed_orders"),
        )
        .withColumn("shipped_share", ratio(F.col("shipped_orders"), F.col("orders")))
        .withColumn("completed_share", ratio(F.col("completed_orders"), F.col("orders")))
    )


def build_line_outcomes(t: ShopTables) -> DataFrame:
    """Delivered lines and their amount per arrival date and outcome of the load; every line has one outcome."""
    lines = t.items.groupBy(*t.items.columns).agg(F.count(F.lit(1)).alias("copies"))
    heads = t.headers.groupBy("order_id").agg(F.max("order_date").alias("order_date"), F.lit(True).alias("known"))
    outcome = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("known").isNull(), "unknown_order")
        .when(F.col("order_date").isNull(), "undated_order")
        .otherwise("loaded")
    )
    ends = F.array(
        F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("line_rows")),
        F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("line_rows")),
    )
    return (
        lines.join(heads, "order_id", "left")
        .select(
            F.to_date(F.to_utc_timestamp("created_at", F.current_timezone())).alias("arrival_date"),
            line_total().alias("total"),
            F.explode(ends).alias("end"),
        )
        .where("end.line_rows > 0")
        .groupBy("arrival_date", "end.outcome")
        .agg(F.sum("end.line_rows").alias("line_rows"), F.sum(F.col("total") * F.col("end.line_rows")).alias("amount"))
        .withColumn("amount", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)"))
    )


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of orders shipped and completed, by month and by month of the customer's first order."""
    return build_order_status_funnel(read_shop(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse and account for every delivered line; fails if the fact holds other lines or money."""
    t = read_shop(spark, source_dir)
    root = storage.job_root(spark, "load_reconciliation", source_dir)
    build_warehouse(spark, t, root)
    outcomes = build_line_outcomes(t).checkpoint()
    loaded = outcomes.where("outcome = 'loaded'").agg(F.coalesce(F.sum("line_rows"), F.lit(0)), money_sum("amount")).first()
    stored = storage.read_current(spark, root, "fact_sales").agg(F.count(F.lit(1)), money_sum("line_total")).first()
    if tuple(loaded) != tuple(stored):
        raise ValueError(f"lines and amount expected in the fact: {tuple(loaded)}; found: {tuple(stored)}")
    return outcomes


ORDER_STATUS_FUNNEL_SQL = f"""
WITH h AS (SELECT customer_id, date_trunc('month', order_date) AS month, {text_key_sql('status')} AS status,
                  date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS first_month
           FROM order_headers WHERE order_date IS NOT NULL)
SELECT CAST(CASE WHEN customer_id IS NOT NULL THEN first_month END AS DATE) AS cohort_month, CAST(month AS DATE) AS month,
       count(*) AS orders, count(*) FILTER (WHERE status IN ('shipped', 'completed')) AS shipped_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       CAST(count(*) FILTER (WHERE status IN ('shipped', 'completed')) AS DOUBLE) / count(*) AS shipped_share,
       CAST(count(*) FILTER (WHERE status = 'completed') AS DOUBLE) / count(*) AS completed_share
FROM h GROUP BY 1, 2
"""

LOAD_RECONCILIATION_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY created_at) AS n FROM order_items)
SELECT CAST(timezone('UTC', l.created_at) AS DATE) AS arrival_date,
       CASE WHEN n > 1 THEN 'repeat' WHEN l.order_id IS NULL THEN 'no_order_id' WHEN h.order_id IS NULL THEN 'unknown_order'
            WHEN h.order_date IS NULL THEN 'undated_order' ELSE 'loaded' END AS outcome,
       count(*) AS line_rows, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(18,2)) AS amount
FROM l LEFT JOIN order_headers h ON h.order_id = l.order_id GROUP BY 1, 2
"""
