"""How demand moves: days that sold unusually much or little, and how units follow prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum, zero
from salesmart.operators.fixed_effects import two_way_slope
from salesmart.plans.enrich import fact_lines, with_category
from salesmart.plans.shared_sql import FACT_LINES, PRODUCT_CATEGORY
from salesmart.sources.shop import ShopTables, read_shop

# Days on either side of a day that make up its trend.
TREND_REACH = 14
# A day is unusual if it is off by this share and by this many times the category's usual deviation.
LEAST_DEVIATION = 0.1
TIMES_USUAL = 6


def daily_category_revenue(t: ShopTables) -> DataFrame:
    """Revenue of each category (NULL: unknown) on every day from the first sale of all to the last."""
    lines = fact_lines(t.headers, t.items, header_cols=["order_id", "order_date"])
    # Summed per product first, so that the catalogue is joined to few rows.
    sold = lines.groupBy("product_id", F.col("order_date").alias("day")).agg(money_sum("line_total").alias("revenue"))
    daily = with_category(sold, t.products).groupBy("category", "day").agg(money_sum("revenue").alias("revenue")).checkpoint()
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))  # one row
    days = daily.select("category").distinct().join(F.broadcast(span)).select(
        "category", F.explode(F.sequence("first", "last")).alias("day"), zero().alias("revenue")
    )
    return daily.unionByName(days).groupBy("category", "day").agg(money_sum("revenue").alias("revenue"))


def _median_nearby(value: Column, window: Window) -> Column:
    """The median over a sliding window, for which Spark's own median is not allowed."""
    ordered = F.array_sort(F.collect_list(value).over(window))
    size = F.size(ordered)
    lower, upper = F.get(ordered, F.floor((size - 1) / 2).cast("int")), F.get(ordered, F.floor(size / 2).cast("int"))
    return (lower + upper) / 2


def build_unusual_sales_days(t: ShopTables) -> DataFrame:
    """Every category and day with its expected revenue, and whether the day is far off.

    Medians make up the trend (the days around), the weekday's part of it and the usual
    deviation, so the very days that are looked for do not move what is expected.
    """
    around = Window.partitionBy("category").orderBy("day").rowsBetween(-TREND_REACH, TREND_REACH)
    revenue = F.col("revenue").cast("double")
    share = F.when(F.col("trend") > 0, revenue / F.col("trend"))
    weekday = Window.partitionBy("category", F.weekday("day"))
    size = F.abs("deviation")
    return (
        daily_category_revenue(t)
        .withColumn("trend", _median_nearby(revenue, around))
        .withColumn("expected", F.col("trend") * F.coalesce(F.median(share).over(weekday), F.lit(0.0)))
        .withColumn("deviation", F.when(F.col("expected") > 0, (revenue - F.col("expected")) / F.col("expected")))
        .withColumn("usual", F.median(size).over(Window.partitionBy("category")))
        .select(
            "day", "category", "revenue", "expected", "deviation",
            F.coalesce((size > LEAST_DEVIATION) & (size > TIMES_USUAL * F.col("usual")), F.lit(False)).alias("unusual"),
        )
    )


def monthly_demand(t: ShopTables) -> DataFrame:
    """Per product and month with sales: logarithm of the units sold and mean logarithm of the price charged."""
    lines = fact_lines(t.headers, t.items, header_cols=["order_id", "order_date"])
    sold = lines.where("product_id IS NOT NULL AND quantity > 0 AND unit_price > 0")
    monthly = sold.groupBy("product_id", "month").agg(
        F.log(F.sum("quantity")).alias("units"), F.avg(F.log("unit_price")).alias("price")
    )
    return with_category(monthly, t.products)


def build_price_elasticity(t: ShopTables) -> DataFrame:
    """Per category: by how many percent units change when the price rises by one percent.

    Effects for each product and each month take out popularity and season. NULL where the
    sales do not tell, as in a category with one product.
    """
    fitted = two_way_slope(monthly_demand(t), "category", "product_id", "month", "price", "units")
    return fitted.select("category", F.col("n").alias("product_months"), F.col("slope").alias("elasticity"))


def unusual_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a category sold far more or less than trend and weekday suggest."""
    return build_unusual_sales_days(read_shop(spark, source_dir))


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How units sold follow the price charged, per category."""
    return build_price_elasticity(read_shop(spark, source_dir))


UNUSUAL_SALES_DAYS_SQL = f"""
WITH {FACT_LINES.strip()},{PRODUCT_CATEGORY},
sold AS (
  SELECT f.order_date AS day, c.category, f.line_total FROM fact f LEFT JOIN pcat c ON c.product_id = f.product_id
),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM sold), (SELECT max(day) FROM sold), INTERVAL 1 DAY)) AS DATE) AS day
),
daily AS (
  SELECT d.day, c.category, CAST(coalesce(sum(s.line_total), 0) AS DECIMAL(18,2)) AS revenue
  FROM days d CROSS JOIN (SELECT DISTINCT category FROM sold) c
  LEFT JOIN sold s ON s.day = d.day AND s.category IS NOT DISTINCT FROM c.category
  GROUP BY d.day, c.category
),
trends AS (
  SELECT *, median(CAST(revenue AS DOUBLE)) OVER (
    PARTITION BY category ORDER BY day ROWS BETWEEN {TREND_REACH} PRECEDING AND {TREND_REACH} FOLLOWING) AS trend
  FROM daily
),
factors AS (
  SELECT category, isodow(day) AS weekday, median(revenue / trend) FILTER (trend > 0) AS factor FROM trends GROUP BY ALL
),
expectations AS (
  SELECT t.day, t.category, t.revenue, t.trend * coalesce(f.factor, 0) AS expected,
         CASE WHEN expected > 0 THEN (t.revenue - expected) / expected END AS deviation
  FROM trends t JOIN factors f ON f.category IS NOT DISTINCT FROM t.category AND f.weekday = isodow(t.day)
)
SELECT day, category, revenue, expected, deviation,
       coalesce(abs(deviation) > {LEAST_DEVIATION}
                AND abs(deviation) > {TIMES_USUAL} * median(abs(deviation)) OVER (PARTITION BY category), false) AS unusual
FROM expectations
"""
