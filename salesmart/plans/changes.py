"""Why revenue changed: late arrivals that restate a month, and what drove a category from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start, utc_date
from salesmart.functions.money import money_sum, ratio
from salesmart.plans.enrich import fact_lines, product_categories
from salesmart.plans.shared_sql import FACT_LINES, PRODUCT_CATEGORY
from salesmart.sources.schemas import MONEY
from salesmart.sources.shop import ShopTables, read_shop


def build_revenue_restatement(t: ShopTables) -> DataFrame:
    """Per sales month and month of arrival: lines and revenue that became known, and the share known by then.

    A line is known once both it and its order header have arrived.
    """
    lines = fact_lines(
        t.headers.withColumnRenamed("created_at", "header_at"),
        t.items,
        item_cols=["item_id", "quantity", "unit_price", "created_at"],
        header_cols=["order_date", "header_at"],
    )
    known = month_start(utc_date(F.greatest("created_at", "header_at")))
    added = lines.groupBy("month", known.alias("known_month")).agg(
        F.count(F.lit(1)).alias("added_lines"), money_sum("line_total").alias("added_revenue")
    )
    # The windows hold one row per month of arrival.
    month = Window.partitionBy("month")
    so_far = month.orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("known_revenue", F.sum("added_revenue").over(so_far).cast(MONEY)).withColumn(
        "known_share", ratio(F.col("known_revenue"), F.sum("added_revenue").over(month))
    )


def build_revenue_change_drivers(t: ShopTables) -> DataFrame:
    """Revenue per quarter and category beside the year before, split into volume, price and range effects.

    A product sold in both quarters changes revenue by its units (at the old
    price) and its price (at the new units); one that came or went changes the range.
    """
    priced = t.items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    lines = fact_lines(
        t.headers, priced, item_cols=["item_id", "product_id", "quantity", "unit_price"], header_cols=["order_date"]
    )
    sold = lines.groupBy(F.trunc("order_date", "quarter").alias("quarter"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )
    # Every figure counts for its own quarter and as the past of the quarter a year later.
    roles = F.explode(
        F.array(
            F.struct(F.col("quarter").alias("q"), F.lit(1).alias("now")),
            F.struct(F.add_months("quarter", 12).alias("q"), F.lit(0).alias("now")),
        )
    )
    placed = sold.select("product_id", "units", "revenue", roles.alias("role")).select(
        F.col("role.q").alias("quarter"), "role.now", "product_id", "units", "revenue"
    )
    compared = placed.groupBy("quarter").agg(F.count_distinct("now").alias("years")).where("years = 2")
    figure = lambda name, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(name))), F.lit(0))
    per_product = (
        placed.join(compared.select("quarter"), "quarter")
        .groupBy("quarter", "product_id")
        .agg(
            figure("units", 0).alias("u0"), figure("units", 1).alias("u1"),
            figure("revenue", 0).alias("r0"), figure("revenue", 1).alias("r1"),
        )
    )
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    old_price = F.try_divide(F.col("r0").cast("double"), F.col("u0"))
    volume = F.when(both, (F.col("u1") - F.col("u0")) * old_price).otherwise(0.0)
    price = F.when(both, F.col("r1").cast("double") - F.col("u1") * old_price).otherwise(0.0)
    gone_or_new = F.when(both, 0.0).otherwise((F.col("r1") - F.col("r0")).cast("double"))
    return (
        per_product.join(product_categories(t.products), "product_id", "left")
        .groupBy("quarter", "category")
        .agg(
            money_sum("r0").alias("prev_revenue"),
            money_sum("r1").alias("revenue"),
            F.sum(volume).alias("volume_effect"),
            F.sum(price).alias("price_effect"),
            F.sum(gone_or_new).alias("range_effect"),
        )
    )


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue grew after the month ended, to tell when its figures can be trusted."""
    return build_revenue_restatement(read_shop(spark, source_dir))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's quarterly revenue change from a year earlier, by units, prices and range."""
    return build_revenue_change_drivers(read_shop(spark, source_dir))


REVENUE_RESTATEMENT_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, quantity, unit_price, created_at FROM order_items),
k AS (SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month,
             CAST(date_trunc('month', timezone('UTC', greatest(l.created_at, h.created_at))) AS DATE) AS known_month,
             quantity * unit_price AS total
      FROM l JOIN order_headers h ON h.order_id = l.order_id WHERE h.order_date IS NOT NULL),
a AS (SELECT month, known_month, count(*) AS added_lines, CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS added_revenue
      FROM k GROUP BY 1, 2),
s AS (SELECT a.*, (SELECT sum(b.added_revenue) FROM a b WHERE b.month = a.month AND b.known_month <= a.known_month) AS known_revenue,
             (SELECT sum(b.added_revenue) FROM a b WHERE b.month = a.month) AS final_revenue FROM a)
SELECT month, known_month, added_lines, added_revenue, CAST(known_revenue AS DECIMAL(18,2)) AS known_revenue,
       CAST(known_revenue AS DOUBLE) / nullif(CAST(final_revenue AS DOUBLE), 0) AS known_share
FROM s
"""

REVENUE_CHANGE_DRIVERS_SQL = f"WITH {FACT_LINES}, {PRODUCT_CATEGORY}" + """,
s AS (SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, coalesce(product_id, -1) AS product_id,
             CAST(sum(quantity) AS DOUBLE) AS u, sum(line_total) AS r
      FROM fact WHERE line_total IS NOT NULL GROUP BY 1, 2),
q AS (SELECT DISTINCT a.quarter, b.quarter AS past FROM s a JOIN s b ON b.quarter = a.quarter - INTERVAL 1 YEAR),
n AS (SELECT q.quarter, s.* EXCLUDE (quarter) FROM q JOIN s ON s.quarter = q.quarter),
o AS (SELECT q.quarter, s.* EXCLUDE (quarter) FROM q JOIN s ON s.quarter = q.past),
j AS (SELECT quarter, product_id, coalesce(o.u, 0) AS u0, coalesce(n.u, 0) AS u1, coalesce(o.r, 0) AS r0, coalesce(n.r, 0) AS r1
      FROM n FULL JOIN o USING (quarter, product_id))
SELECT j.quarter, category, CAST(sum(r0) AS DECIMAL(18,2)) AS prev_revenue, CAST(sum(r1) AS DECIMAL(18,2)) AS revenue,
       sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * (r0 / u0) ELSE 0 END) AS volume_effect,
       sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (r1 / u1 - r0 / u0) * u1 ELSE 0 END) AS price_effect,
       sum(CASE WHEN u0 > 0 AND u1 > 0 THEN 0 ELSE CAST(r1 - r0 AS DOUBLE) END) AS range_effect
FROM j LEFT JOIN pcat ON pcat.product_id = j.product_id GROUP BY 1, 2
"""
